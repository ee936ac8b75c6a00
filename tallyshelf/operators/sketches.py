"""Approximate frequent values and quantiles using fixed-size sketches.

Each task builds sketches of its own rows. For a hot key, one reducer would have to merge a sketch
from every task, so sketches are merged in two stages: per shard of tasks, then per group.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SHARDS = 512

# A KLL sketch of this size has a rank error of about 0.15%.
_KLL_SIZE = 2048


def frequent_values(
    df: DataFrame, keys: Sequence[str], value_col: str, support: float
) -> DataFrame:
    """Return each group's values with a relative frequency of at least ``support``.

    Rows include a count ``estimate`` and the group ``total``. The frequency error is below a
    quarter of ``support``, so no frequent value is missed and none below half of ``support`` is
    returned. Nulls are not counted.
    """
    max_tracked = math.ceil(20 / support)
    top_k = math.ceil(2 / support)
    sketch = F.expr(f"approx_top_k_accumulate(`{value_col}`, {max_tracked})")
    merged = _aggregate_sketches(
        df,
        keys,
        value_col,
        sketch,
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})"),
    )
    estimates = merged.selectExpr(
        "*", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    estimates = estimates.filter(F.col("count") >= F.col("total") * support * 0.75)
    return estimates.select(
        *keys, F.col("item").alias(value_col), F.col("count").alias("estimate"), "total"
    )


def quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, float]
) -> DataFrame:
    """Compute approximate quantiles of an integer column for each group.

    The result has the non-null count (``total``) and one column per entry in ``ranks``. Each
    quantile is a value from the input.
    """
    sketch = F.kll_sketch_agg_bigint(value_col, _KLL_SIZE)
    merged = _aggregate_sketches(
        df, keys, value_col, sketch, F.kll_merge_agg_bigint("sketch", _KLL_SIZE)
    )
    quantile_cols = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name)
        for name, rank in ranks.items()
    )
    return merged.select(*keys, "total", *quantile_cols)


def _aggregate_sketches(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sketch_agg: Column,
    merge_agg: Column,
) -> DataFrame:
    non_null = df.filter(F.isnotnull(value_col)).withColumn(
        "_shard", F.spark_partition_id() % _SHARDS
    )
    shards = non_null.groupBy(*keys, "_shard").agg(
        sketch_agg.alias("sketch"), F.count("*").alias("total")
    )
    return shards.groupBy(*keys).agg(
        merge_agg.alias("sketch"), F.sum("total").alias("total")
    )
