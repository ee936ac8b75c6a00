"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors.

A ``doc_id`` may be null or duplicated, so results are joined back to rows on ``DOCUMENT_KEY``:
the id together with a hash of the text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.functions.text import ColumnOrName, as_column
from tallyshelf.llm.arrays import ROW_OVERHEAD_BYTES
from tallyshelf.operators.joins import BROADCAST_KEYS, lookup
from tallyshelf.session import output_folder

DOCUMENT_KEY = ("doc_id", "text_key")

BROADCAST_BYTES = 32 << 20

_SMALL_INPUT_BYTES_PER_CORE = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def sanitize_text(column: ColumnOrName = "text") -> Column:
    """Normalize text for all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(column).cast("string"), F.lit("")))


def document_key() -> list[Column]:
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(sanitize_text()).alias("text_key"),
    ]


def select_keyed_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text_key``, ``text`` and ``extra_cols``, prepared for Python UDFs."""
    return prepare_for_udf(
        documents.select(*document_key(), sanitize_text().alias("text"), *extra_cols)
    )


def wrap_documents(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the key and nest the full row in a ``document`` struct to avoid name collisions."""
    return documents.select(
        *document_key(), *extra_cols, F.struct("*").alias("document")
    )


def prepare_for_udf(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batch size and repartition a small ``df`` across all cores."""
    limit_arrow_batch_size(df.sparkSession)
    return repartition_if_small(df)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is already configured. Results are unaffected.

    The default suits narrow rows. With texts, every task would hold hundreds of megabytes of
    off-heap memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores; larger ones are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    is_small = (
        0 < len(df.inputFiles()) < cores
        and size_bytes < cores * _SMALL_INPUT_BYTES_PER_CORE
    )
    return df.repartition(cores) if is_small else df


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that it survives executor loss."""
    path = output_folder(df.sparkSession, None, name)
    df.write.options(compression="zstd", **{"parquet.block.size": 16 << 20}).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_total_bytes(df: DataFrame, column: str) -> int:
    """Return the total size of ``column`` in bytes, plus a fixed overhead per row."""
    return (
        df.agg(
            F.sum(F.zeroifnull(F.octet_length(column)) + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )


def compute_bucket_count(df: DataFrame, total_size: int, bucket_size: int) -> int:
    """Return the number of buckets needed to bound their size and keep every core busy."""
    return max(
        -(-total_size // bucket_size),
        2 * df.sparkSession.sparkContext.defaultParallelism,
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join a wide ``df`` to a narrow, materialized lookup table using null-safe equality.

    The lookup table is measured first. If it has at most ``BROADCAST_KEYS`` rows and ``max_bytes``
    in total, it is broadcast to avoid shuffling the texts; otherwise a shuffle join is used.
    """
    variable_width_cols = (
        name
        for name, dtype in lookup_df.dtypes
        if dtype.startswith(("string", "binary"))
    )
    lengths = (F.zeroifnull(F.octet_length(name)) for name in variable_width_cols)
    size = F.zeroifnull(F.sum(sum(lengths, F.lit(8 * len(lookup_df.columns)))))
    is_small = lookup_df.agg(
        (F.count("*") <= BROADCAST_KEYS) & (size <= max_bytes)
    ).first()[0]
    return lookup(
        df,
        F.broadcast(lookup_df) if is_small else lookup_df,
        join_keys,
        how,
        nulls_match=True,
    )


def exclude_documents(
    documents: DataFrame, rejected_df: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Anti-join ``documents`` with ``rejected_df`` on the document key and any ``extra_cols``."""
    rejected_df = materialize(rejected_df.distinct(), "rejected")
    filtered_df = join_lookup(
        wrap_documents(documents, *extra_cols),
        rejected_df,
        rejected_df.columns,
        "left_anti",
    )
    return filtered_df.select("document.*")


def hash_fraction(*columns: ColumnOrName) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1), stable across runs and retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
