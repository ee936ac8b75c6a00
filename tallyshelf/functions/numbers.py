"""Number parsing, exact rounding and formatting."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyshelf.functions.text import (
    BLANK_PATTERN,
    ColumnOrName,
    as_column,
    extract_trimmed,
)

_UNSIGNED_NUMBER_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def parse_sku(text: ColumnOrName) -> Column:
    """Parse a SKU from the formats used in exports: ``' 007'`` and ``'7.0'`` both become 7."""
    return extract_trimmed(text, r"([0-9]++)(?:\.0++)?").try_cast("bigint")


def parse_number(text: ColumnOrName) -> Column:
    """Parse digits with an optional sign and dot. ``1e3``, ``NaN`` and ``1,5`` become null."""
    return extract_trimmed(text, rf"([+-]?{_UNSIGNED_NUMBER_PATTERN})").cast("double")


def parse_plain_number(text: ColumnOrName) -> Column:
    """Parse digits with an optional dot, rejecting anything else, including signs or whitespace."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_UNSIGNED_NUMBER_PATTERN}\z"), text.cast("double"))


def parse_number_or_zero(text: ColumnOrName) -> Column:
    """Parse a spreadsheet number, treating null or blank cells as 0."""
    return parse_number(
        F.regexp_replace(F.coalesce(text, F.lit("")), BLANK_PATTERN, "0")
    )


def parse_money(text: ColumnOrName) -> Column:
    """Parse an amount such as ``$1,234.50``, treating blanks as 0."""
    return parse_number_or_zero(F.replace(F.replace(text, F.lit("$")), F.lit(",")))


def rounded_ratio(top: ColumnOrName, bottom: ColumnOrName) -> Column:
    """Round ``top / bottom`` to one decimal place, half away from zero; null if ``bottom`` is 0."""
    return rounded_hundredths(as_column(top), as_column(bottom) * Decimal("0.01"))


def rounded_hundredths(top: Column, divisor: Column, plus: Column | int = 0) -> Column:
    """Round ``(top / divisor + plus) / 100`` like ``rounded_ratio``; ``plus`` must be an integer.

    Decimal division rounds its result, which can turn a value just below a midpoint into a tie. To
    avoid double rounding, only the integer quotient is used, and any remainder counts as half a
    hundredth, which rounds the same way as the exact value. Results over 30 digits raise an error.
    """
    divisor = F.nullifzero(divisor)
    remainder = top % divisor
    quotient = F.round(F.try_divide(top, divisor) - remainder / divisor)
    quotient = F.when(
        remainder.isNotNull(),
        F.coalesce(quotient, F.raise_error("A ratio is too large.")),
    )
    signed_half = (F.signum(remainder) * F.signum(divisor)).cast("int") * Decimal("0.5")
    return F.round((quotient + signed_half + plus) * Decimal("0.01"), 1)


def checked_downcast(number: Column, data_type: str) -> Column:
    """Cast a number to a type with fewer integer digits, raising an error on overflow."""
    overflow_error = F.raise_error(
        F.format_string(f"%s is too large for {data_type}.", number)
    )
    return F.when(
        number.isNotNull(), F.coalesce(number.try_cast(data_type), overflow_error)
    )


def plain_decimal(number: ColumnOrName) -> Column:
    """Format a decimal without an exponent or trailing zeros: ``4``, ``6.5``."""
    return F.call_function("format_number", as_column(number), F.lit("0." + "#" * 18))
