"""Days of stock cover and additional supply available per item."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.functions.numbers import parse_sku, rounded_ratio
from tallyshelf.functions.pricing import days_of_cover
from tallyshelf.functions.times import is_recent
from tallyshelf.operators.columns import decimals_to_double, union_all
from tallyshelf.operators.joins import lookup
from tallyshelf.plans.catalog.products import base_code, surname
from tallyshelf.plans.common import LISTING_KEY, OZON, REPORT_DAY, WB, sku_text
from tallyshelf.session import checkpoint
from tallyshelf.sources.tables import read_table

# Sales velocity divides by this many days, although the sum also includes the partial report day.
VELOCITY_DAYS = 3

# Matches warehouse names that start with the Russian word for "main" (case-insensitive).
MAIN_WAREHOUSE_PATTERN = r"(?iu)\AОсновной"

DEMAND_KEY = ("marketplace", "wb_id", "ozon_sku", "barcode")


def stock_cover(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute days of stock cover for every listing and barcode in the order history.

    Cover is the sum of marketplace stock, extra supply (EDP) and the day's booked shipments,
    divided by the recent sales velocity. It is undefined for listings with no sales.
    """
    demand = checkpoint(
        aggregate_recent_demand(read_table(spark, data_dir, "order_lines"), as_of)
    )
    inventory = read_table(spark, data_dir, "inventory_rows")
    return decimals_to_double(compute_stock_cover(demand, inventory, as_of))


def aggregate_recent_demand(
    order_lines: DataFrame, as_of: date, *extra_aggs: Column
) -> DataFrame:
    """Sum recent net ``units`` per raw demand key (null if none). Supports streaming input.

    This reduces the order lines to roughly the size of the catalogue before any text is parsed.
    Any ``extra_aggs`` are computed in the same pass.
    """
    units = F.sum(F.when(is_recent("ordered_at", as_of, VELOCITY_DAYS), F.col("qty")))
    return order_lines.groupBy(*DEMAND_KEY).agg(units.alias("units"), *extra_aggs)


def compute_stock_cover(
    demand: DataFrame, inventory: DataFrame, as_of: date
) -> DataFrame:
    """Compute the :func:`stock_cover` rows for the given demand, as exact decimals."""
    listings = demand.select(
        "marketplace", parse_sku(sku_text()).alias("sku"), "barcode"
    )
    listings = listings.dropna(subset="sku").distinct()
    listings = lookup(listings, _velocity_and_stock(demand, inventory), LISTING_KEY)
    listings = lookup(listings, _incoming_supply(inventory, as_of), ["barcode"])
    cover = days_of_cover(*map(F.col, ("velocity", "stock", "edp", "booked")))
    return listings.withColumns(
        {"edp": F.zeroifnull("edp"), "booked": F.zeroifnull("booked"), "cover": cover}
    )


def marketplace_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's total stock, reserved stock and number of stocked warehouses.

    Only OZON reports reservations. Stock concentrated in a few warehouses can run out regionally
    before overall cover shows a shortage.
    """
    stock = _stock_rows(read_table(spark, data_dir, "inventory_rows")).filter(
        "sku IS NOT NULL"
    )
    sums = [F.sum(name).alias(name) for name in ("stock", "reserved")]
    by_warehouse = stock.groupBy(*LISTING_KEY, "warehouse").agg(*sums)
    warehouse_count = F.count_if(F.col("stock") > 0).alias("warehouses")
    return decimals_to_double(
        by_warehouse.groupBy(*LISTING_KEY).agg(*sums, warehouse_count)
    )


def item_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ordered item's catalogue name, manager, inbound receipts and own stock."""
    items = (
        read_table(spark, data_dir, "order_lines")
        .select("item_code")
        .dropna()
        .distinct()
    )
    return items.join(supply_by_item(spark, data_dir), "item_code", "left")


def supply_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`item_supply` columns for all items with data, rolling up their variants.

    If an item has several main warehouses, only the first by name and its receipts are reported.
    """
    inventory = read_table(spark, data_dir, "inventory_rows")
    catalog = read_table(spark, data_dir, "products").select(
        base_code("item_code").alias("item_code"),
        F.struct("row_id", "name", "manager").alias("entry"),
    )
    receipts = (
        inventory.filter("ledger = 'receipt' AND qty IS NOT NULL")
        .filter(F.col("warehouse").rlike(MAIN_WAREHOUSE_PATTERN))
        .groupBy(F.col("article").alias("item_code"), "warehouse")
        .agg(F.sum("qty").alias("qty"))
        .select("item_code", F.struct("warehouse", "qty").alias("receipt"))
    )
    own_stock = inventory.filter("ledger = 'own'").select(
        base_code("article").alias("item_code"), "qty"
    )
    return (
        union_all(catalog, receipts, own_stock)
        .groupBy("item_code")
        .agg(
            F.min("entry").alias("entry"),
            F.min("receipt").alias("receipt"),
            F.sum("qty").alias("own"),
        )
        .select(
            "item_code",
            F.col("entry.name").alias("catalog_name"),
            "entry.manager",
            surname("entry.manager").alias("last_name"),
            F.col("receipt.warehouse").alias("main_warehouse"),
            F.col("receipt.qty").cast("double").alias("receiving"),
            F.round("own").cast("bigint").alias("own_stock"),
        )
    )


def _velocity_and_stock(demand: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute velocity and stock per listing. A line counts for both its WB and OZON SKUs."""
    skus = F.create_map(
        F.lit(WB), parse_sku("wb_id"), F.lit(OZON), parse_sku("ozon_sku")
    )
    sales = demand.filter("units IS NOT NULL").select(
        F.explode(skus).alias(*LISTING_KEY), "units"
    )
    totals = (
        union_all(sales, _stock_rows(inventory))
        .groupBy(*LISTING_KEY)
        .agg(F.sum("units").alias("units"), F.sum("stock").alias("stock"))
    )
    velocity = rounded_ratio("units", F.lit(VELOCITY_DAYS))
    return totals.select(*LISTING_KEY, velocity.alias("velocity"), "stock")


def _stock_rows(inventory: DataFrame) -> DataFrame:
    marketplace = (
        F.when(F.col("ledger") == "wb", WB).otherwise(OZON).alias("marketplace")
    )
    stock = inventory.filter("ledger IN ('wb', 'ozon')")
    return stock.select(
        marketplace, "sku", "warehouse", F.col("qty").alias("stock"), "reserved"
    )


def _incoming_supply(inventory: DataFrame, as_of: date) -> DataFrame:
    """Sum extra supply and the shipments booked for ``as_of``, per barcode."""
    is_edp = F.col("ledger") == "edp"
    is_booked = F.expr("ledger = 'shipment' AND qty > 0 AND barcode != ''")
    is_booked &= F.col("ship_date") == as_of
    return (
        inventory.filter(is_edp | is_booked)
        .groupBy("barcode")
        .agg(
            F.sum(F.when(is_edp, F.col("qty"))).alias("edp"),
            F.sum(F.when(~is_edp, F.col("qty"))).alias("booked"),
        )
    )
