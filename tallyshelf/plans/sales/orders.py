"""Order line aggregations and data quality checks. Duplicate lines are counted each time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyshelf.functions.labels import trend_label
from tallyshelf.functions.numbers import parse_sku
from tallyshelf.functions.text import is_blank
from tallyshelf.operators.grouping import subtotals
from tallyshelf.operators.joins import left_join_skewed, excluding, lookup
from tallyshelf.operators.sketches import frequent_values
from tallyshelf.plans.catalog.products import base_code, get_staff, surname
from tallyshelf.plans.common import (
    LISTING_KEY,
    MARKETPLACES,
    ORDER,
    RETURN,
    filter_marketplaces,
    filter_orders,
    sku_text,
)
from tallyshelf.sources.tables import read_table


def orders_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join order lines to all matching catalogue rows and manager email addresses.

    Rows are not deduplicated or dropped: an unmatched line appears once, with nulls.
    """
    catalog = read_table(spark, data_dir, "products").select(
        base_code("item_code").alias("item_code"),
        F.col("row_id").alias("product_row_id"),
        "legal_entity",
        "manager",
        surname("manager").alias("last_name"),
    )
    catalog = lookup(
        catalog, get_staff(read_table(spark, data_dir, "dictionaries")), ["last_name"]
    )
    lines = read_table(spark, data_dir, "order_lines").select(
        "line_id", "item_code", "qty"
    )
    return left_join_skewed(lines, catalog.drop("last_name", "entry_id"), ["item_code"])


def unmatched_order_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order line SKUs that are missing, unparseable or not in the catalogue."""
    lines = filter_marketplaces(
        read_table(spark, data_dir, "order_lines"), *MARKETPLACES
    )
    raw_skus = lines.groupBy("marketplace", sku_text().alias("sku_text")).agg(
        F.count("*").alias("lines"), F.max("ordered_at").alias("last_ordered_at")
    )
    catalog = read_table(spark, data_dir, "products").withColumnRenamed(
        "fbo_sku", "sku"
    )
    unmatched = excluding(
        raw_skus.withColumn("sku", parse_sku("sku_text")), catalog, LISTING_KEY
    )
    problem = F.when(is_blank("sku_text"), "missing").when(
        F.isnull("sku"), "unreadable"
    )
    problem = problem.otherwise("unknown").alias("problem")
    return unmatched.select(
        "marketplace", "sku_text", problem, "lines", "last_ordered_at"
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's daily and total units, and the change since its previous order date."""
    item_window = Window.partitionBy("item_code")
    delta = F.col("units") - F.lag("units").over(item_window.orderBy("order_date"))
    daily = daily_units(read_table(spark, data_dir, "order_lines"))
    daily = daily.withColumns(
        {"item_units": F.sum("units").over(item_window), "delta": delta}
    )
    return daily.withColumn("trend", trend_label("delta"))


def daily_units(order_lines: DataFrame) -> DataFrame:
    """Sum ordered ``units`` per item and ``order_date``, limiting hot keys to one row per day."""
    orders = filter_orders(order_lines).filter(
        "item_code IS NOT NULL AND ordered_at IS NOT NULL"
    )
    by_day = orders.groupBy("item_code", F.to_date("ordered_at").alias("order_date"))
    return by_day.agg(F.zeroifnull(F.sum("qty")).alias("units"))


def order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ordered and returned units by marketplace, block and brand, with a grand total."""
    lines = read_table(spark, data_dir, "order_lines")
    keys = ["marketplace", "block", "brand"]
    operation, qty = F.col("operation"), F.col("qty")
    # Pre-aggregate by item, because a rollup replicates its input once per grouping level.
    items = lines.groupBy(*keys, "item_code").agg(
        F.count("*").alias("lines"),
        F.sum(F.when(operation == ORDER, qty)).alias("ordered"),
        F.sum(F.when(operation == RETURN, F.abs(qty))).alias("returned"),
    )
    totals = subtotals(
        items,
        keys,
        lines=F.sum("lines"),
        item_count=F.count_distinct("item_code"),
        ordered_units=F.sum("ordered"),
        returned_units=F.sum("returned"),
    )
    return totals.withColumn(
        "return_rate", F.try_divide("returned_units", "ordered_units")
    )


def approx_best_sellers(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Return items with at least ``share`` of a marketplace's orders, with estimated line counts.

    There are no false negatives, and items with less than half that share are never returned.
    """
    lines = filter_marketplaces(
        filter_orders(read_table(spark, data_dir, "order_lines")), *MARKETPLACES
    )
    best_sellers = frequent_values(lines, ["marketplace"], "item_code", share)
    return best_sellers.withColumnsRenamed(
        {"estimate": "lines", "total": "marketplace_lines"}
    )
