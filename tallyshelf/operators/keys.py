"""Upserts and uniqueness checks for tables with a unique key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DataError(ValueError):
    """Raised when data violates a constraint that the job enforces."""


def upsert(
    existing: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    protected_cols: Sequence[str] = ("id",),
) -> DataFrame:
    """Upsert ``batch`` into ``existing``, adding an ``action`` of inserted, updated or kept.

    The batch overwrites the columns it provides, even with nulls. Columns missing from the batch
    and ``protected_cols`` keep their values, and columns not in the table are dropped. Keys must
    be unique on both sides.
    """
    update_fields = [
        field
        for field in existing.schema
        if field.name in batch.columns and field.name not in (*keys, *protected_cols)
    ]
    values = F.struct(
        *(F.col(f.name).cast(f.dataType).alias(f.name) for f in update_fields)
    )
    joined = existing.withColumn("_stored", F.lit(True)).join(
        batch.select(*keys, values.alias("_new")), list(keys), "full"
    )
    new = F.col("_new")
    merged = {
        f.name: F.when(new.isNull(), F.col(f.name)).otherwise(new[f.name])
        for f in update_fields
    }
    action = (
        F.when(new.isNull(), "kept")
        .when(F.col("_stored"), "updated")
        .otherwise("inserted")
    )
    return joined.withColumns(merged).select(*existing.columns, action.alias("action"))


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return duplicate keys with their row count (``copies``) and any extra ``aggregates``.

    As with a unique index, keys containing a null are never duplicates.
    """
    grouped = df.dropna(subset=list(keys)).groupBy(*keys)
    return grouped.agg(F.count("*").alias("copies"), *aggregates).filter("copies > 1")


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise :class:`DataError` with an example row if ``violations`` is not empty."""
    example = violations.first()
    if example is not None:
        raise DataError(f"{message}, for example {example.asDict()}")
