"""Per-key time series operators.

Keys may be heavily skewed, so no window spans all of a key's rows. Each operator works within
time buckets, then combines the buckets using at most two rows per key and bucket.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.functions.text import ColumnOrName
from tallyshelf.functions.times import period_start
from tallyshelf.operators.columns import union_all
from tallyshelf.session import checkpoint_all


def value_periods(
    readings: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive readings with the same value into validity periods.

    Readings must be unique per key and timestamp, with non-null timestamps and values. The result
    has the keys, ``valid_from``, ``valid_to`` (null for the last period), the value and the
    ``readings`` count.
    """
    initial_runs = readings.select(
        *keys,
        F.col(time_col).alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        value_col,
        F.lit(1).alias("readings"),
    )
    hour = period_start("valid_from", hours=1)
    hourly_runs = _merge_runs(initial_runs, [*keys, hour], value_col)
    # Only an hour's first and last runs can cross its boundaries. The rest stay bucketed by hour.
    return _merge_runs(
        hourly_runs, [*keys, F.when(~F.col("_edge"), hour)], value_col
    ).drop("_edge")


def asof_join(
    events: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Join each event to the value of its key's latest change at or before the event time.

    Both inputs need ``keys`` and ``time_col``. Changes must have no nulls and be unique per key and
    timestamp. The inputs are unioned and forward-filled within each day, avoiding a range join.
    The opening value for each day with events comes from a window over one row per key and day.
    """
    day = F.to_date(time_col).alias("_day")
    changes = changes.select(*keys, time_col, value_col, day)
    events, changes = checkpoint_all(events.select("*", day), changes)
    timeline = union_all(events.withColumn("_is_event", F.lit(True)), changes)
    daily = timeline.groupBy(*keys, "_day").agg(
        F.max_by(value_col, F.when(F.isnull("_is_event"), F.col(time_col))).alias(
            value_col
        ),
        F.max("_is_event").alias("_is_event"),
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_rows = daily.withColumn(
        value_col, F.last(value_col, ignorenulls=True).over(preceding_window)
    )
    timeline = union_all(timeline, opening_rows.filter("_is_event").drop("_is_event"))

    # Salt null keys with the timestamp so those events do not all land in one task.
    salt = F.coalesce(*(F.when(F.isnull(key), F.col(time_col)) for key in keys))
    # Opening rows have a null timestamp and changes have a null event flag, so both sort before
    # the events they apply to.
    window = Window.partitionBy(*keys, "_day", salt).orderBy(time_col, "_is_event")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    timeline = timeline.withColumn(
        value_col, F.last(value_col, ignorenulls=True).over(running_window)
    )
    return timeline.filter("_is_event").drop("_day", "_is_event")


def _merge_runs(
    runs: DataFrame, partition_by: Sequence[ColumnOrName], value_col: str
) -> DataFrame:
    """Merge each open-ended run with consecutive runs of the same value, ending at the next run."""
    runs = runs.withColumn("_group", F.struct(*partition_by))
    window = Window.partitionBy("_group").orderBy("valid_from")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    open_value = F.when(F.isnull("valid_to"), F.col(value_col))
    run_starts = runs.withColumns(
        {
            "_continues": F.lag(open_value).over(window).eqNullSafe(F.col(value_col)),
            "_before": F.coalesce(F.sum("readings").over(preceding_window), F.lit(0)),
            "_all": F.sum("readings").over(full_window),
            "_previous_end": F.lag("valid_to").over(window),
            "_last_end": F.last("valid_to").over(full_window),
        }
    ).filter("NOT _continues")
    run_end = F.lead(F.coalesce("_previous_end", "valid_from")).over(window)
    merged = run_starts.withColumns(
        {
            "valid_to": F.coalesce(run_end, "_last_end"),
            "readings": F.coalesce(F.lead("_before").over(window), "_all")
            - F.col("_before"),
            "_edge": (F.col("_before") == 0) | run_end.isNull(),
        }
    )
    return merged.drop(
        "_group", "_continues", "_before", "_all", "_previous_end", "_last_end"
    )
