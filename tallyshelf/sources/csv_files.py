"""Read directories of CSV files whose values may contain commas, quotes and line breaks."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyshelf.operators.columns import with_column_evaluated_once
from tallyshelf.session import checkpoint
from tallyshelf.sources.csv_lines import (
    summarize_blocks,
    read_lines,
    assemble_records,
    with_fixed_splits,
)

# RFC 4180 quoting, a header line, and timestamps with microsecond precision.
CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Splitting a file costs about 10x the work per byte, so it only pays off with more tasks than that.
_MIN_BLOCKS_TO_SPLIT = 16

# File extensions of non-splittable compression codecs.
_COMPRESSED_SUFFIX = r"\.(deflate|gz|gzip|lz4|snappy|zst|zstd)$"

_BROADCAST_HEADER_BYTES = 64 << 20


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    encoding: str = "UTF-8",
    split_bytes: int | None = None,
) -> DataFrame:
    """Read CSV files with a header into a typed DataFrame.

    Types are inferred if no ``schema`` is given. Empty values become null. A header or value that
    does not match the schema fails the read. Encodings other than Unicode and Latin-1 require the
    session setting ``spark.sql.legacy.javaCharsets``.

    Spark reads each multiline CSV file in a single task. Files larger than ``split_bytes``
    (default: 16 times ``spark.sql.files.maxPartitionBytes``) are therefore read in parallel blocks,
    with the same result. They must use LF or CRLF line endings and have no unclosed quotes. Files
    that are compressed, in UTF-16 or UTF-32, or in ``name=value`` partitions are never split.
    """
    df = spark.read.options(**CSV_DIALECT).csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        encoding=encoding,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    if split_bytes is None:
        block_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        split_bytes = _MIN_BLOCKS_TO_SPLIT * block_bytes

    def should_split(path_col: str, size_col: str) -> Column:
        return (F.col(size_col) > split_bytes) & ~F.col(path_col).rlike(
            _COMPRESSED_SUFFIX
        )

    is_large = should_split("_metadata.file_path", "_metadata.file_size")
    is_wide_encoding = encoding.upper().startswith(("UTF-16", "UTF-32"))
    if (
        is_wide_encoding
        or df.filter(is_large).isEmpty()
        or len(spark.read.text(path).columns) > 1
    ):
        return df
    lines = read_lines(with_fixed_splits(spark), path, "\n").filter(
        should_split("path", "size")
    )
    records = _decode_records(assemble_records(lines), encoding)
    return (
        df.filter(~is_large).select("*").union(_parse_typed_records(records, df.schema))
    )


def read_csv_cells(
    spark: SparkSession, folder: str, encoding: str = "UTF-8"
) -> tuple[DataFrame, DataFrame]:
    """Return the headers and data rows of a folder's CSV files, both as ``path`` and ``cells``.

    Files may have different columns. One line scan extracts the headers and checks for unclosed
    quotes, and the rows are then parsed once. The encoding must be ASCII-compatible.
    """
    header_blocks = summarize_blocks(read_lines(spark, folder)).filter("has_header")
    headers = header_blocks.select("path", F.col("header").alias("record"))
    if (stats := _compute_header_stats(headers)).any_cut:
        headers = assemble_records(read_lines(with_fixed_splits(spark), folder)).filter(
            "is_header"
        )
        stats = _compute_header_stats(headers := checkpoint(headers))

    schema = _string_schema(stats.commas + 1)
    reader = spark.read.options(**CSV_DIALECT).option("columnPruning", False)
    rows = reader.csv(folder, schema, encoding=encoding, multiLine=True)
    rows = rows.withColumn("path", F.col("_metadata.file_path"))
    headers = _decode_records(headers, encoding)
    headers = headers.select("path", F.inline(F.array(_parse_record("record", schema))))
    headers, rows = (
        df.withColumn("cells", F.array(*schema.names)).drop(*schema.names)
        for df in (headers, rows)
    )
    return (
        F.broadcast(headers) if stats.size <= _BROADCAST_HEADER_BYTES else headers
    ), rows


def _compute_header_stats(headers: DataFrame) -> Row:
    return headers.selectExpr(
        "zeroifnull(max(length(record) - octet_length(replace(string(record), ',')))) AS commas",
        "zeroifnull(sum(octet_length(path) + length(record))) AS size",
        "any(record IS NULL) AS any_cut",
    ).first()


def _decode_records(records: DataFrame, encoding: str) -> DataFrame:
    """Decode records, normalizing CRLF to LF in CRLF-terminated ones to match Spark's reader."""
    is_utf8 = encoding.upper() == "UTF-8"
    text = F.col("record").cast("string") if is_utf8 else F.decode("record", encoding)
    normalized = F.replace(
        F.left("record", F.length("record") - 1), F.lit("\r\n"), F.lit("\n")
    )
    record = F.when(F.col("record").endswith("\r"), normalized).otherwise(
        F.col("record")
    )
    return records.withColumn("record", text).withColumn("record", record)


def _parse_typed_records(records: DataFrame, schema: StructType) -> DataFrame:
    header_schema = _string_schema(len(schema) + 1)
    expected = F.struct(
        *(F.lit(name.lower()) for name in schema.names), F.lit(None)
    ).cast(header_schema)
    header_matches = _parse_record(F.lower("record"), header_schema) == expected
    error_message = F.format_string(
        "CSV header does not conform to the schema: %s", "path"
    )
    is_data = F.when(~F.col("is_header"), True).when(
        ~header_matches, F.raise_error(error_message)
    )
    row = _parse_record("record", schema, mode="FAILFAST")
    return with_column_evaluated_once(records.filter(is_data), "row", row).select(
        "row.*"
    )


def _parse_record(record: Column | str, schema: StructType, **options: str) -> Column:
    return F.from_csv(record, schema.toDDL(), CSV_DIALECT | options)


def _string_schema(num_columns: int) -> StructType:
    return StructType.fromDDL(
        ", ".join(f"_cell_{index} string" for index in range(num_columns))
    )
