"""Date and wall-clock timestamp expressions, all independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyshelf.functions.text import ColumnOrName, as_column, extract_trimmed

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def parse_day(text: ColumnOrName) -> Column:
    """Parse a ``YYYY-MM-DD`` date, returning null if it is invalid."""
    return extract_trimmed(text, f"({_DATE_PATTERN})").try_cast("date")


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp as ``timestamp_ntz``, dropping any UTC offset without applying it."""
    return extract_trimmed(
        text, f"({_DATE_PATTERN}[ T]{_TIME_PATTERN}){_UTC_OFFSET_PATTERN}?"
    ).try_cast("timestamp_ntz")


def timestamp_ntz_literal(value: date) -> Column:
    """Build a ``timestamp_ntz`` literal from a datetime, or from a date at the start of the day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def is_recent(time: ColumnOrName, as_of: date, days: int) -> Column:
    """Check whether ``time`` is at most ``days`` before ``as_of``. Supports predicate pushdown."""
    return as_column(time) >= timestamp_ntz_literal(as_of - timedelta(days=days))


def truncate_to_second(time: ColumnOrName) -> Column:
    return as_column(time) - F.make_dt_interval(
        secs=F.extract(F.lit("second"), time) % 1
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating both to whole seconds first."""
    start_seconds, end_seconds = (
        (as_column(time) - timestamp_ntz_literal(date.min)).cast("bigint")
        for time in (start, end)
    )
    return end_seconds - start_seconds


def period_start(time: ColumnOrName, hours: int) -> Column:
    """Floor a timestamp to a multiple of ``hours`` since midnight."""
    midnight = as_column(time).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(time) - F.hour(time) % hours)


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday on or before a timestamp."""
    day = as_column(time).cast("date")
    return F.date_sub(day, F.weekday(day))
