"""Low-stock reporting and replenishment quantities for recently ordered items."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.functions.labels import percent_label, trend_label
from tallyshelf.functions.numbers import parse_sku
from tallyshelf.functions.times import is_recent
from tallyshelf.operators.columns import decimals_to_double, union_all
from tallyshelf.operators.grouping import first_per_key
from tallyshelf.operators.joins import lookup
from tallyshelf.operators.ordering import with_ordinal, with_running_total
from tallyshelf.plans.common import (
    LISTING_KEY,
    MARKETPLACES,
    OZON,
    REPORT_DAY,
    WB,
    filter_marketplaces,
    filter_orders,
    sku_text,
)
from tallyshelf.plans.stock.cover import (
    compute_stock_cover,
    aggregate_recent_demand,
    supply_by_item,
)
from tallyshelf.plans.stock.margins import ozon_offers, wb_offers
from tallyshelf.session import checkpoint, output_folder
from tallyshelf.sinks.reports import publish_report
from tallyshelf.sources.tables import read_table

# Brand blocks included in the report, and the low-stock threshold in days of cover.
BLOCKS = ("бренд_1", "бренд_2", "бренд_3", "бренд_4")
COVER_THRESHOLD = 7

# An item is active if it was ordered within this many days before the latest order date.
RECENT_ORDER_DAYS = 3

# Placeholder for items with no receipts at a main warehouse.
NO_MAIN_WAREHOUSE = "Отсутствует"

REPORT_COLUMNS = """
    item_code barcode marketplace sku brand block warehouse qty manager last_name catalog_name
    main_warehouse receiving own_stock stock edp booked velocity cover trend card_name image price
    margin_label""".split()

# Report grain: one row per distinct combination of these order line columns.
ROW_KEY = ("item_code", "barcode")

_STOCK_KEY = (*LISTING_KEY, "barcode")


def low_stock_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = REPORT_DAY,
    blocks: Sequence[str] = BLOCKS,
    threshold: int = COVER_THRESHOLD,
    row_key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Publish, per marketplace, the recently ordered goods with too few days of stock cover.

    Each item and barcode, or other ``row_key``, appears once, on the marketplace of its first
    recent order, with its supply, price, margin and sales trend.
    """
    items = find_low_stock_items(spark, data_dir, as_of, blocks, threshold, row_key)
    report = checkpoint(decimals_to_double(items.select(*REPORT_COLUMNS)))
    by_marketplace = {
        marketplace: filter_marketplaces(report, marketplace)
        for marketplace in MARKETPLACES
    }
    publish_report(
        spark, output_folder(spark, out_dir, "low_stock_report"), by_marketplace
    )
    return report


def replenishment_needs(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DAY,
    blocks: Sequence[str] = BLOCKS,
    threshold: int = COVER_THRESHOLD,
) -> DataFrame:
    """Compute the units each low-stock item needs to reach the threshold, and allocate own stock.

    An item's own stock is shared across its barcodes and allocated in ascending order of cover.
    """
    items = find_low_stock_items(spark, data_dir, as_of, blocks, threshold).filter(
        "velocity > 0"
    )
    available = F.zeroifnull("stock") + F.col("edp") + F.col("booked")
    needed = F.greatest(
        F.ceil(threshold * F.col("velocity") - available), F.lit(0)
    ).cast("bigint")
    output_columns = ["item_code", "barcode", *LISTING_KEY, "cover"]
    needs = checkpoint(
        items.select(*output_columns, needed.alias("needed"), "own_stock")
    )

    priority_order = ["cover", "barcode"]
    needs = with_running_total(
        needs, "claimed", F.col("needed"), ["item_code"], priority_order
    )
    shortfall = F.least(
        "needed", F.greatest(F.col("claimed") - F.col("own_stock"), F.lit(0))
    )
    allocated = F.col("needed") - shortfall
    needs = needs.withColumns({"allocated": allocated, "shortfall": shortfall})
    return decimals_to_double(needs.drop("own_stock", "claimed"))


def find_low_stock_items(
    spark: SparkSession,
    data_dir: str,
    as_of: date,
    blocks: Sequence[str],
    threshold: int,
    row_key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Return the report rows as exact decimals, with an ``ordinal`` for sorting by first order."""
    order_lines = read_table(spark, data_dir, "order_lines")
    demand = checkpoint(
        aggregate_recent_demand(order_lines, as_of, F.max("ordered_at").alias("newest"))
    )
    latest_date = demand.agg(F.max("newest").cast("date")).first()[0]
    cover = compute_stock_cover(
        demand, read_table(spark, data_dir, "inventory_rows"), as_of
    )
    low_cover = checkpoint(cover.filter(F.col("cover") < threshold))

    lines = _filter_recent_orders(order_lines, blocks, latest_date)
    lines = lookup(lines, low_cover, _STOCK_KEY, "left_semi", nulls_match=True)
    offers = union_all(
        wb_offers(spark, data_dir, as_of).withColumn("marketplace", F.lit(WB)),
        ozon_offers(spark, data_dir).withColumn("marketplace", F.lit(OZON)),
    )
    items = lookup(
        _first_lines_with_trend(lines, row_key), low_cover, _STOCK_KEY, nulls_match=True
    )
    items = lookup(items, supply_by_item(spark, data_dir), ["item_code"])
    items = lookup(items, offers, LISTING_KEY).withColumn(
        "margin_label", percent_label("margin")
    )
    return items.fillna(
        {"receiving": 0, "own_stock": 0, "main_warehouse": NO_MAIN_WAREHOUSE}
    )


def _filter_recent_orders(
    order_lines: DataFrame, blocks: Sequence[str], latest_date: date | None
) -> DataFrame:
    """Filter to recent orders in ``blocks``, relative to ``latest_date`` as the feed may lag."""
    in_period = (
        is_recent("ordered_at", latest_date, RECENT_ORDER_DAYS)
        if latest_date
        else F.lit(False)
    )
    lines = filter_orders(order_lines).filter(in_period & F.col("block").isin(*blocks))
    lines = lines.withColumn("sku", parse_sku(sku_text()))
    return lines.drop("operation", "loaded_at", "wb_id", "ozon_sku")


def _first_lines_with_trend(lines: DataFrame, row_key: Sequence[str]) -> DataFrame:
    """Return the first order line per ``row_key``, with a trend label.

    The trend compares the item's total units with those of the item on the preceding order line.
    Duplicate lines are aggregated first, so the sort scales to any number of duplicates.
    """
    lines = lines.groupBy(*lines.columns).agg(F.sum("qty").alias("units"))
    lines = with_ordinal(lines, "ordinal", ["ordered_at", "line_id"])
    totals = lines.groupBy("item_code").agg(F.zeroifnull(F.sum("units")).alias("total"))
    preceding = lines.selectExpr("ordinal + 1 AS ordinal", "item_code AS previous_item")

    first_lines = first_per_key(lines, row_key, ["ordinal"])
    first_lines = lookup(
        first_lines.join(preceding, "ordinal", "left"), totals, ["item_code"]
    )
    first_lines = lookup(
        first_lines, totals.toDF("previous_item", "previous_total"), ["previous_item"]
    )
    return first_lines.withColumn(
        "trend", trend_label(F.col("total") - F.col("previous_total"))
    )
