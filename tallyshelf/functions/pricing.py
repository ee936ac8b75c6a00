"""Prices, fees, margins and stock cover in exact decimal arithmetic.

Spark reduces the scale of a product whose precision exceeds 38 digits. The formulas are arranged
to avoid this for any ``decimal(18,4)`` input, and only the final result is rounded. Values that
still overflow raise an error instead of becoming null.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyshelf.functions.numbers import (
    checked_downcast,
    rounded_hundredths,
    rounded_ratio,
)

# The marketplace's last-mile delivery fee: a share of the price, clamped to a minimum and maximum.
LAST_MILE_RATE = Decimal("0.055")
LAST_MILE_MIN = 20
LAST_MILE_MAX = 500


def discounted_price(price: Column, percent: Column) -> Column:
    """Apply a percentage discount to a price without rounding."""
    return price * ((100 - percent) * Decimal("0.01")).cast("decimal(19,6)")


def last_mile_fee(price: Column) -> Column:
    """Compute the delivery fee for a price, preserving nulls."""
    fee = F.least(
        F.greatest(price * LAST_MILE_RATE, F.lit(LAST_MILE_MIN)), F.lit(LAST_MILE_MAX)
    )
    return F.when(price.isNotNull(), fee)


def linear_margin(price: Column, a: Column, b: Column) -> Column:
    """Compute the gross margin percentage, where unit profit is ``price * a + b``."""
    return rounded_hundredths(_basis_points(b), price, plus=_basis_points(a))


def fee_adjusted_margin(
    price: Column,
    a: Column,
    b: Column,
    fee_saved: Column,
    returns: Column,
    buyouts: Column,
) -> Column:
    """Compute the gross margin when the delivery fee differs from the one assumed in ``b``.

    Returned units are delivered too, so each unit sold saves ``1 + returns / buyouts`` fees.
    The numerator and denominator are multiplied by ``buyouts`` to leave a single division.
    """
    fee_savings = checked_downcast(fee_saved, "decimal(14,7)") * (buyouts + returns)
    profit = checked_downcast(b * buyouts, "decimal(34,8)") + fee_savings
    revenue_basis_point = (price * Decimal("0.0001")).cast("decimal(18,8)") * buyouts
    return rounded_hundredths(profit, revenue_basis_point, plus=_basis_points(a))


def days_of_cover(velocity: Column, *stocks: Column) -> Column:
    """Compute the days of cover for the combined stock, treating null stock as 0."""
    return rounded_ratio(sum(F.zeroifnull(stock) for stock in stocks), velocity)


def _basis_points(ratio: Column) -> Column:
    """Convert to whole basis points, which is exact for inputs with four decimal places."""
    return (ratio * 10_000).cast("decimal(18,0)")
