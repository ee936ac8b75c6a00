"""Selling price history and revenue at point-in-time prices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.functions.numbers import parse_sku
from tallyshelf.functions.pricing import discounted_price
from tallyshelf.operators.columns import decimals_to_double
from tallyshelf.operators.grouping import last_per_key
from tallyshelf.operators.joins import lookup
from tallyshelf.operators.timeline import asof_join, value_periods
from tallyshelf.plans.catalog.products import get_listings
from tallyshelf.plans.common import LISTING_KEY, by_marketplace, filter_orders, sku_text
from tallyshelf.sources.tables import read_table

# Prices are keyed by SKU on WB and by product on OZON; listing_id holds whichever applies.
_PRICE_KEY = ("marketplace", "listing_id")


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each listing's selling price validity periods from irregular snapshots.

    Each period ends where the next begins, and the last is open-ended. Reverting to an earlier
    price starts a new period.
    """
    snapshots = get_selling_prices(read_table(spark, data_dir, "prices"))
    periods = value_periods(snapshots, _PRICE_KEY, "actual_date", "selling_price")
    return decimals_to_double(periods.withColumnRenamed("readings", "snapshots"))


def revenue_at_order_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue and gross profit per SKU, using the price in effect at order time.

    Orders from before a listing's first known price count as ``units`` but not ``priced_units``.
    """
    orders = decimals_to_double(get_priced_orders(spark, data_dir))
    price, qty = F.col("selling_price"), F.col("qty")
    daily = orders.groupBy(
        *LISTING_KEY, F.to_date("ordered_at").alias("order_date")
    ).agg(
        F.sum(qty).alias("units"),
        F.sum(F.when(price.isNotNull(), qty).otherwise(0)).alias("priced_units"),
        F.zeroifnull(F.sum(price * qty)).alias("revenue"),
    )
    daily = lookup(
        daily,
        get_listings(read_table(spark, data_dir, "products"), "a", "b"),
        LISTING_KEY,
    )
    return daily.withColumn(
        "gross_profit", F.expr("a * revenue + b * priced_units")
    ).drop("a", "b")


def get_priced_orders(
    spark: SparkSession, data_dir: str, condition: Column | str = "true"
) -> DataFrame:
    """Sum ordered ``qty`` per listing and timestamp, and as-of join the exact ``selling_price``.

    ``condition`` filters the order lines.
    """
    lines = filter_orders(read_table(spark, data_dir, "order_lines")).filter(condition)
    lines = lines.select(
        "marketplace", parse_sku(sku_text()).alias("sku"), "ordered_at", "qty"
    )
    orders = (
        lines.groupBy(*LISTING_KEY, "ordered_at")
        .agg(F.sum("qty").alias("qty"))
        .dropna()
    )

    cards = (
        read_table(spark, data_dir, "ozon_cards")
        .groupBy(F.col("fbo_sku").alias("sku"))
        .agg(F.min_by("product_id", "card_id").alias("product_id"))
    )
    listing_id = by_marketplace(F.col("sku"), F.col("product_id"))
    orders = lookup(orders, cards, ["sku"]).withColumn("listing_id", listing_id)

    prices = get_selling_prices(read_table(spark, data_dir, "prices"))
    prices = prices.withColumnRenamed("actual_date", "ordered_at")
    return asof_join(orders, prices, _PRICE_KEY, "ordered_at", "selling_price")


def get_selling_prices(prices: DataFrame) -> DataFrame:
    """Return the last recorded exact ``selling_price`` per listing and ``actual_date``."""
    price = F.col("price")
    snapshots = prices.filter(price != 0).select(
        "marketplace",
        by_marketplace(F.col("wb_id"), F.col("product_id")).alias("listing_id"),
        "actual_date",
        "price_id",
        by_marketplace(discounted_price(price, F.col("discount")), price).alias(
            "selling_price"
        ),
    )
    return last_per_key(
        snapshots.dropna(), [*_PRICE_KEY, "actual_date"], ["price_id"]
    ).drop("price_id")
