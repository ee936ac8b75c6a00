"""ABC/XYZ analysis: classify listings by revenue contribution and demand variability."""

from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.functions.times import timestamp_ntz_literal
from tallyshelf.operators.columns import union_all
from tallyshelf.operators.joins import lookup
from tallyshelf.operators.ordering import with_running_total
from tallyshelf.plans.common import LISTING_KEY, MARKETPLACES, filter_marketplaces
from tallyshelf.plans.sales.prices import get_priced_orders
from tallyshelf.session import checkpoint, output_folder
from tallyshelf.sinks.reports import publish_report
from tallyshelf.sources.tables import read_table

# Discounted prices have ten decimal places. Scale to integers so Spark multiplies without rounding.
_PARTS = 10**10


def assortment_classes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    last_day: date = date(2025, 3, 30),
    weeks: int = 8,
    a_share: Decimal = Decimal("0.8"),
    b_share: Decimal = Decimal("0.95"),
    x_variation: Decimal = Decimal("0.5"),
    y_variation: Decimal = Decimal(1),
) -> DataFrame:
    """Publish each listing's ABC revenue class, XYZ demand class and stock on hand.

    The analysis covers the ``weeks`` ending on ``last_day``. ``share_above`` is the fraction of a
    marketplace's revenue from higher-revenue listings: class A below ``a_share``, B below
    ``b_share``, otherwise C. ``variation`` is the coefficient of variation of weekly units: class X
    up to ``x_variation``, Y up to ``y_variation``, otherwise Z, or ``idle`` with no net demand.
    Thresholds are compared using integer arithmetic, so rounding cannot change a listing's class.
    """
    listings = checkpoint(_aggregate_by_listing(spark, data_dir, last_day, weeks))
    levels = listings.filter("earned > 0").groupBy("marketplace", "earned")
    levels = checkpoint(levels.agg(F.sum("earned").alias("together")))
    totals = levels.groupBy("marketplace").agg(F.sum("together").alias("total"))
    levels = with_running_total(
        levels, "up_to", F.col("together"), ["marketplace"], ["earned"]
    )
    ranked = lookup(
        listings, lookup(levels, totals, ["marketplace"]), ["marketplace", "earned"]
    )

    revenue_above = F.expr("total - up_to")
    total = F.col("total")
    units = F.col("units")
    squared_units = _whole(units) * _whole(units)
    scaled_variance = weeks * F.col("squares") - squared_units

    def compare_ratio(
        numerator: Column, denominator: Column, bound: Fraction
    ) -> Column:
        return numerator * bound.denominator - denominator * bound.numerator

    a, b, x, y = (
        Fraction(str(bound)) for bound in (a_share, b_share, x_variation, y_variation)
    )
    revenue_class = F.when(compare_ratio(revenue_above, total, a) < 0, "A").when(
        compare_ratio(revenue_above, total, b) < 0, "B"
    )
    demand_class = (
        F.when(units <= 0, "idle")
        .when(compare_ratio(scaled_variance, squared_units, x * x) <= 0, "X")
        .when(compare_ratio(scaled_variance, squared_units, y * y) <= 0, "Y")
    )
    report = checkpoint(
        ranked.select(
            *LISTING_KEY,
            units,
            (F.col("earned").cast("double") / _PARTS).alias("revenue"),
            F.col("stock").cast("double"),
            (revenue_above.cast("double") / total).alias("share_above"),
            revenue_class.otherwise("C").alias("revenue_class"),
            F.when(units > 0, F.sqrt(scaled_variance) / units).alias("variation"),
            demand_class.otherwise("Z").alias("demand_class"),
        )
    )
    by_marketplace = {name: filter_marketplaces(report, name) for name in MARKETPLACES}
    publish_report(
        spark, output_folder(spark, out_dir, "assortment_classes"), by_marketplace
    )
    return report


def _aggregate_by_listing(
    spark: SparkSession, data_dir: str, last_day: date, weeks: int
) -> DataFrame:
    """Sum units, squared weekly units, scaled revenue (``earned``) and stock per listing."""
    end = last_day + timedelta(days=1)
    start = end - timedelta(weeks=weeks)
    ordered_at = F.col("ordered_at")
    in_period = (ordered_at >= timestamp_ntz_literal(start)) & (
        ordered_at < timestamp_ntz_literal(end)
    )
    orders = get_priced_orders(spark, data_dir, in_period)
    price = F.col("selling_price")
    scaled_price = _whole(F.floor(price)) * _PARTS + _whole(F.pmod(price, 1) * _PARTS)
    week = F.floor(F.date_diff(F.to_date(ordered_at), F.lit(start)) / 7).alias("week")
    weekly = orders.groupBy(*LISTING_KEY, week).agg(
        F.sum("qty").alias("units"), F.sum(scaled_price * F.col("qty")).alias("earned")
    )
    weekly = weekly.withColumn("squares", _whole(F.col("units")) * F.col("units"))

    inventory = read_table(spark, data_dir, "inventory_rows").filter("sku IS NOT NULL")
    stock = inventory.filter(
        F.col("ledger").isin([name.lower() for name in MARKETPLACES])
    )
    stock = stock.selectExpr("upper(ledger) AS marketplace", "sku", "qty AS stock")
    sums = (
        F.zeroifnull(F.sum(column)).alias(column)
        for column in ("units", "squares", "earned", "stock")
    )
    return union_all(weekly, stock).groupBy(*LISTING_KEY).agg(*sums)


def _whole(number: Column) -> Column:
    return number.cast("decimal(38,0)")
