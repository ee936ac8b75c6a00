"""Deduplication by key and rollup subtotals.

These use aggregations rather than window functions. Each task partially aggregates before the
shuffle, so a hot key with a third of all rows costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.text import ColumnOrName


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column
) -> DataFrame:
    """Return the first row per key, plus any ``aggregates`` computed over the key's rows.

    Null keys form a group, and nulls sort first.
    """
    return _select_row_per_key(F.min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column
) -> DataFrame:
    """Return the last row per key. Otherwise behaves like :func:`first_per_key`."""
    return _select_row_per_key(F.max_by, df, keys, order_by, aggregates)


def subtotals(df: DataFrame, keys: Sequence[str], **measures: Column) -> DataFrame:
    """Roll up numeric ``measures`` over every prefix of ``keys``, including the grand total.

    ``level`` is the number of grouping keys in use, which distinguishes a subtotal from a group
    with a null key. Null measures become 0, and empty input still produces a grand total row.
    """
    level = F.lit(len(keys)) - F.bit_count(F.grouping_id())
    totals = df.rollup(*keys).agg(level.alias("level"), *_alias_columns(measures))
    totals = totals.select("level", *keys, *measures)
    grand_total = df.sparkSession.range(1).select(F.lit(0).alias("level"))
    return (
        totals.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("level", *keys)
        .agg(*(F.zeroifnull(F.max(name)).alias(name) for name in measures))
    )


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    return (
        df.groupBy(*keys)
        .agg(selected_row, *_alias_columns(aggregates))
        .select(*keys, "_row.*", *aggregates)
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
