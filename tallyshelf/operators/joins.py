"""Equi-joins structured so that adaptive query execution (AQE) can split skewed partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.session import checkpoint

# The broadcast hash table for a million ids is under 100 MB.
BROADCAST_KEYS = 1_000_000


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a dimension with few rows per key.

    Spark splits a skewed join only if both sides come directly from a shuffle. A dimension that
    was just aggregated by the join keys does not, so a single task would process the hot key.
    Null-safe join keys hash differently from plain ones, which forces new shuffles for the join.
    Spark still broadcasts the dimension if it turns out to be small.
    """
    if not nulls_match:
        dimension = dimension.dropna(subset=list(keys))
    aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(dimension.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def matching(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are in ``others`` (semi join). Null keys never match."""
    return lookup(rows, others.select(*keys).distinct(), keys, "left_semi")


def excluding(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys are not in ``others`` (anti join).

    Unlike ``NOT IN``, this ignores null keys in ``others``.
    """
    return lookup(rows, others.select(*keys).distinct(), keys, "left_anti")


def left_join_skewed(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to a dimension whose keys are non-unique and may be skewed.

    Spark can split only the left side of a left join but both sides of an inner join, so matched
    and unmatched rows are computed separately.
    """
    unmatched = excluding(rows, dimension, keys)
    return lookup(rows, dimension, keys, "inner").unionByName(
        unmatched, allowMissingColumns=True
    )


def adaptive_semi_join(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    max_keys: int = BROADCAST_KEYS,
) -> DataFrame:
    """Semi join like :func:`matching`, but broadcast small key sets to avoid shuffling ``rows``.

    AQE only learns the sizes after both sides are shuffled, so the keys are counted first. Up to
    ``max_keys`` keys are broadcast; larger sets fall back to a regular shuffle join.
    """
    distinct_keys = checkpoint(others.select(*keys).distinct())
    if distinct_keys.count() <= max_keys:
        distinct_keys = F.broadcast(distinct_keys)
    return lookup(rows, distinct_keys, keys, "left_semi")


def merge_lookup_tables(
    primary: DataFrame, secondary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two lookup tables, preferring non-null values from ``primary``.

    A primary row with n matches is returned once with ``copies`` = n instead of n times. This
    avoids join fan-out: a key duplicated on both sides costs the sum of its rows, not the product.
    """
    value_cols = [name for name in primary.columns if name not in keys]
    fallbacks = secondary.groupBy(*keys).agg(
        F.count("*").alias("_partners"),
        *(F.min(name).alias(f"_else_{name}") for name in value_cols),
    )
    merged = lookup(primary, fallbacks, keys).select(
        *keys,
        *(F.coalesce(name, f"_else_{name}").alias(name) for name in value_cols),
        F.coalesce("_partners", F.lit(1)).alias("copies"),
    )
    return merged.unionByName(
        excluding(secondary, primary, keys).withColumn("copies", F.lit(1))
    )
