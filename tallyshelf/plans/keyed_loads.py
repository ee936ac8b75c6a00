"""Load the same batches into several tables that differ only in their delete key."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.session import concurrently
from tallyshelf.sinks.tables import Batch
from tallyshelf.sinks.warehouse import Warehouse


class Target(NamedTuple):
    """A target table's warehouse and the key on which new batches replace existing rows."""

    warehouse: Warehouse
    delete_key: Sequence[str]


def load_targets(
    targets: Sequence[Target],
    raw_df: DataFrame,
    batch_column: str,
    parse: Callable[[DataFrame], Sequence[DataFrame]],
    write: Callable[..., None],
    *,
    through: date | None = None,
    used: Column | None = None,
) -> None:
    """Load pending batches up to ``through`` into all ``targets``, parsing each batch only once.

    ``parse`` turns raw rows into DataFrames that include ``batch_column``, handling each batch
    independently. ``write`` receives a target, its pending batches, and each of those DataFrames
    filtered to those batches.
    """
    spark = targets[0].warehouse.spark
    pending_checks = (
        partial(target.warehouse.pending, raw_df, batch_column, through, used)
        for target in targets
    )
    pending = [
        (target, batches)
        for target, (batches, _) in zip(targets, concurrently(spark, pending_checks))
        if batches
    ]
    if not pending:
        return
    tables = parse(
        _filter_batch_range(
            raw_df, batch_column, [batch for _, batches in pending for batch in batches]
        )
    )
    load_tasks = (
        partial(
            write,
            target,
            batches,
            *(_filter_batch_range(df, batch_column, batches) for df in tables),
        )
        for target, batches in pending
    )
    concurrently(spark, load_tasks)


def _filter_batch_range(
    df: DataFrame, batch_column: str, batches: Sequence[Batch]
) -> DataFrame:
    bounds = (
        F.lit(str(agg(batches))).cast(df.schema[batch_column].dataType)
        for agg in (min, max)
    )
    return df.filter(F.col(batch_column).between(*bounds))
