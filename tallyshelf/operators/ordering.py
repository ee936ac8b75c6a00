"""Row numbers and running totals without moving a whole table or hot key to one partition.

Rows are split into evenly sized, sorted range partitions. Each is processed independently and then
offset by the total of the preceding partitions. Range bounds are sampled, so the partitions are
checkpointed to keep them stable across downstream steps and retries after executor loss.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.functions.literals import constant_array
from tallyshelf.operators.joins import lookup
from tallyshelf.session import checkpoint

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def with_ordinal(df: DataFrame, output_col: str, order_by: Sequence[str]) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must uniquely identify each row."""
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_index", F.monotonically_increasing_id() % _ROWS_PER_PARTITION)
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = F.get(constant_array(list(offsets), "bigint"), "_range")
    return partitioned.withColumn(output_col, offset + F.col("_index")).drop(
        "_range", "_index"
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the inclusive running total of ``amount`` per group. Null keys form a group."""
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum(amount).alias("_sum"))
        .select(*range_keys, F.sum("_sum").over(preceding_window).alias("_carried"))
        .dropna(subset="_carried")
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.zeroifnull("_carried") + F.sum(F.coalesce(amount, F.lit(0))).over(
        running_window
    )
    # Safe to broadcast: only a partition's first group can continue from an earlier partition,
    # so there is at most one offset row per partition.
    joined = lookup(partitioned, F.broadcast(offsets), range_keys, nulls_match=True)
    return joined.withColumn(output_col, total).drop("_range", "_carried")
