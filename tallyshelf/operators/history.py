"""Merge strategies for applying batches to a table.

Each strategy takes the existing rows and any number of batches, identified and ordered by a batch
column. It returns a *history*: every row with the batch that added it (null for existing rows) and
the batch that removed it (null for current rows). Backfilling a hundred batches therefore takes
the same few joins as a single nightly batch.

:func:`get_current_rows` reduces a history to the final table, and the warehouse can publish a
snapshot as of each batch. The only values collected per group are sets of batch ids.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.functions.literals import constant_array
from tallyshelf.operators.joins import lookup

ADDED_BY, REMOVED_BY = "added_by", "removed_by"


def union_batches(
    batches: DataFrame, batch_col: str, existing: DataFrame | None
) -> DataFrame:
    """Union new and existing rows, tagging each new row with the batch that added it."""
    df = batches.withColumn(ADDED_BY, F.col(batch_col))
    return (
        df if existing is None else df.unionByName(existing, allowMissingColumns=True)
    )


def get_current_rows(history: DataFrame) -> DataFrame:
    """Return the rows that remain after the last batch."""
    return history.filter(F.isnull(REMOVED_BY)).drop(ADDED_BY, REMOVED_BY)


def next_batch(batch_ids: Column) -> Column:
    """Return the earliest batch in the ``batch_ids`` array after the one that added the row."""
    added_by = F.col(ADDED_BY)
    return F.array_min(
        F.filter(batch_ids, lambda batch: added_by.isNull() | (batch > added_by))
    )


def replace_by_key(
    batches: DataFrame,
    batch_col: str,
    keys: Sequence[str],
    existing: DataFrame | None = None,
    can_replace: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Apply batches, each replacing earlier rows that match one of its rows on all ``keys``.

    Null keys never match. ``can_replace`` takes a batch id and returns whether that batch may
    replace the current row, which limits replacement to a rolling window.
    """
    batches_by_key = batches.groupBy(*keys).agg(
        F.collect_set(batch_col).alias("_holders")
    )
    eligible_batches = (
        F.filter("_holders", can_replace) if can_replace else F.col("_holders")
    )
    df = lookup(union_batches(batches, batch_col, existing), batches_by_key, keys)
    return df.withColumn(REMOVED_BY, next_batch(eligible_batches)).drop("_holders")


def is_placeholder(text: Column) -> Column:
    """Return whether ``text`` is a placeholder that exports use for a missing key."""
    return text.isin("", " ")


def replace_by_key_sets(
    batches: DataFrame,
    batch_col: str,
    keys: Sequence[str],
    existing: DataFrame | None = None,
    is_missing: Callable[[Column], Column] = is_placeholder,
) -> DataFrame:
    """Apply batches, each replacing earlier rows whose value in every key column occurs in it.

    A report on a set of products and dates covers all their combinations, including those it omits.
    Each key column is joined separately, so the Cartesian product is never built. Nulls and
    strings flagged by ``is_missing`` never match.
    """
    df = union_batches(batches, batch_col, existing)
    dtypes = dict(batches.dtypes)
    batch_set_cols = [f"_holders_of_{key}" for key in keys]
    for key, name in zip(keys, batch_set_cols):
        batches_by_key = batches.groupBy(key).agg(F.collect_set(batch_col).alias(name))
        if dtypes[key] == "string":
            batches_by_key = batches_by_key.filter(~is_missing(F.col(key)))
        df = lookup(df, batches_by_key, [key])
    matching_batches = reduce(F.array_intersect, map(F.col, batch_set_cols))
    return df.withColumn(REMOVED_BY, next_batch(matching_batches)).drop(*batch_set_cols)


def upsert_by_key(
    batches: DataFrame,
    batch_col: str,
    keys: Sequence[str],
    existing: DataFrame,
    protected_cols: Sequence[str] = ("id",),
) -> DataFrame:
    """Upsert batches by key, overwriting the columns they provide, even with nulls.

    Columns missing from the batches and ``protected_cols`` keep their values, and columns not in
    the table are dropped. ``inserted_on`` and ``written_on`` record the first and last batch with
    the key, and ``revisions`` counts the updates that changed a value. Keys must be unique within
    a batch, so each key has at most one version per batch.
    """
    audit_cols = ("inserted_on", "written_on", "revisions")
    value_fields = [
        field for field in existing.schema if field.name not in (*keys, *audit_cols)
    ]
    casts = {
        field.name: F.col(field.name).cast(field.dataType) for field in value_fields
    }
    casts = {name: expr for name, expr in casts.items() if name in batches.columns}
    update_cols = [name for name in casts if name not in protected_cols]
    audit = {
        "inserted_on": F.col(batch_col),
        "written_on": F.col(batch_col),
        "revisions": F.lit(0),
    }
    df = union_batches(
        batches.select(batch_col, *keys, *casts).withColumns(casts | audit),
        batch_col,
        existing,
    )

    window = Window.partitionBy(*keys).orderBy(ADDED_BY)
    content = F.struct(*keys, *update_cols)
    df = df.withColumn("_changed", content != F.lag(content).over(window))
    preserved_cols = [
        "inserted_on",
        *(f.name for f in value_fields if f.name not in update_cols),
    ]
    revisions = F.first("revisions").over(window) + F.count_if("_changed").over(window)
    version_exprs = {"revisions": revisions, REMOVED_BY: F.lead(ADDED_BY).over(window)}
    df = df.withColumns(
        {name: F.first(name).over(window) for name in preserved_cols} | version_exprs
    )
    return df.select(*existing.columns, ADDED_BY, REMOVED_BY)


def append_with_retention(
    batches: DataFrame,
    date_col: str,
    time_col: str,
    retention_days: int,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Append daily batches, each expiring rows older than midnight ``retention_days`` earlier.

    A batch can expire its own rows. Rows with null timestamps never expire, and nothing expires on
    a day with no new rows.
    """
    batch_dates: list[date] = [
        row[date_col] for row in batches.select(date_col).distinct().collect()
    ]
    earliest_expiry = F.greatest(
        F.date_add(F.col(time_col).cast("date"), retention_days + 1), ADDED_BY
    )
    expiry = F.array_min(
        F.filter(constant_array(batch_dates, "date"), lambda d: d >= earliest_expiry)
    )
    return union_batches(batches, date_col, existing).withColumn(
        REMOVED_BY, F.when(F.isnotnull(time_col), expiry)
    )
