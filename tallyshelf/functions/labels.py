"""Display labels for flags, codes and trends in reports."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyshelf.functions.literals import map_lookup
from tallyshelf.functions.text import ColumnOrName, as_column

# Report labels in Russian: yes and no; growth, decline and no change; not shipped yet.
YES, NO = "Да", "Нет"
RISING = "Рост"
FALLING = "Падение"
FLAT = "Нейтрально"
NOT_SHIPPED = "Еще не отгружен"


def yes_no(flag: ColumnOrName) -> Column:
    """Convert a boolean to a yes/no label, preserving nulls."""
    flag = as_column(flag)
    return F.when(flag, YES).when(~flag, NO)


def recode(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Map a code to its label, falling back to the code itself."""
    return F.coalesce(map_lookup(code, labels, "string"), code)


def trend_label(change: ColumnOrName) -> Column:
    """Label the direction of a change, treating null as no change."""
    change = as_column(change)
    return F.when(change > 0, RISING).when(change < 0, FALLING).otherwise(FLAT)


def percent_label(number: ColumnOrName) -> Column:
    """Format a number as a percentage such as ``37.5%``; null becomes ``%``."""
    return F.concat_ws("", as_column(number).cast("string"), F.lit("%"))


def days_missing_label(
    is_present: Column, ship_date: ColumnOrName, as_of: date, present_label: str
) -> Column:
    """Format the number of days a shipped product has been missing an attribute."""
    days = F.date_diff(F.lit(as_of), ship_date)
    return (
        F.when(is_present, present_label)
        .when(days < 0, NOT_SHIPPED)
        .otherwise(days.cast("string"))
    )
