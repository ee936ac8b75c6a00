"""Ordered folds over the rows of arbitrarily long conversations.

A conversation that fits in one segment is folded in a single pass. Longer ones are split into
segments processed by separate tasks, and the operator passes a small amount of state across the
segment boundaries.
"""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyshelf.llm.frames import limit_arrow_batch_size, join_lookup
from tallyshelf.operators.ordering import with_running_total
from tallyshelf.session import checkpoint

SEGMENT_BYTES = 4 << 20
SEGMENT_KEY = ("conv_id", "segment")

# Per-row overhead added to the text size, which caps a segment at 4,096 rows.
_ROW_OVERHEAD_BYTES = 1024

_RESULT_BATCH_SIZE = 10_000


def estimate_row_bytes() -> Column:
    return F.octet_length("text").cast("bigint") + _ROW_OVERHEAD_BYTES


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], row_size: Column, max_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups within ``max_size``, and those of oversized groups (or None)."""
    totals = df.groupBy(*keys).agg(F.sum(row_size).alias("weight"))
    oversized = checkpoint(totals.where(F.col("weight") > max_size).drop("weight"))
    if not oversized.count():
        return df, None
    return join_lookup(df, oversized, keys, "left_anti"), join_lookup(
        df, oversized, keys, "left_semi"
    )


def with_cumulative_size(
    df: DataFrame, row_size: Column, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``place``, the inclusive running total of ``row_size`` within each group."""
    # The partition id tiebreaker lets a range partition boundary fall between duplicate rows.
    df = df.withColumn("origin", F.spark_partition_id())
    return with_running_total(df, "place", row_size, keys, [*order_by, "origin"]).drop(
        "origin"
    )


def fold_segments(
    df: DataFrame,
    max_bytes: int,
    assign_segments: Callable[[DataFrame], DataFrame],
    fold: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Fold all segments, using ``assign_segments`` to split conversations over ``max_bytes``.

    The ``split`` column flags the results of those conversations. Filtering on it lets Spark prune
    the other branch of the union.
    """
    unsplit, oversized = split_by_group_size(
        df, ["conv_id"], estimate_row_bytes(), max_bytes
    )
    unsplit = unsplit.withColumn("segment", F.lit(0).cast("bigint"))
    folded = fold(unsplit).withColumn("split", F.lit(False))
    if oversized is None:
        return folded
    return folded.unionByName(
        fold(assign_segments(oversized)).withColumn("split", F.lit(True))
    )


def fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fold: Callable[[Iterator[tuple]], Iterable[dict]],
    result_schema: str,
) -> DataFrame:
    """Apply ``fold`` to each group and return the group keys plus the ``result_schema`` columns.

    Spark sorts the rows, spilling to disk if needed, and they stream to ``fold`` as named tuples.
    """
    column_names = df.columns
    schema = StructType(
        [*df.select(*keys).schema, *StructType.fromDDL(result_schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_type, results, batches_read, last_flush_batch = (
            namedtuple("Record", column_names),
            [],
            0,
            1,
        )

        def iter_records() -> Iterator[tuple]:
            nonlocal batches_read
            for batch in batches:
                batches_read += 1
                yield from map(
                    record_type, *(column.to_pylist() for column in batch.columns)
                )

        for key, group in groupby(iter_records(), attrgetter(*keys)):
            key_values = dict(zip(keys, key if len(keys) > 1 else [key]))
            for result in fold(group):
                results.append(key_values | result)
                if (
                    batches_read > last_flush_batch
                    or len(results) == _RESULT_BATCH_SIZE
                ):
                    yield pa.RecordBatch.from_pylist(results, arrow_schema)
                    results, last_flush_batch = [], batches_read
        yield pa.RecordBatch.from_pylist(results, arrow_schema)

    limit_arrow_batch_size(df.sparkSession)
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(fold_partition, schema)
    )
