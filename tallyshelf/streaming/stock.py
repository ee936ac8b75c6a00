"""Incrementally update stock cover from a stream of order lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.operators.joins import lookup
from tallyshelf.plans.common import REPORT_DAY
from tallyshelf.plans.stock.cover import (
    DEMAND_KEY,
    compute_stock_cover,
    aggregate_recent_demand,
)
from tallyshelf.plans.stock.low_stock import COVER_THRESHOLD
from tallyshelf.session import checkpoint
from tallyshelf.sinks.tables import Load, Table
from tallyshelf.sinks.warehouse import Warehouse
from tallyshelf.sources.tables import read_table, stream_table
from tallyshelf.streaming.runner import run_increments

DEMAND = Table(
    "demand",
    "marketplace string, wb_id string, ozon_sku string, barcode string, units bigint",
)
LOW_STOCK = Table(
    "low_stock",
    """marketplace string, sku bigint, barcode string, velocity double, stock double, edp double,
    booked double, cover double""",
)


def stream_low_stock(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = REPORT_DAY,
    threshold: int = COVER_THRESHOLD,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the table of listings and barcodes with fewer than ``threshold`` days of cover.

    Streaming state is one running sum per product, regardless of the volume or lateness of order
    lines. The sums depend on ``as_of``, so each date has its own tables and checkpoint.
    """
    warehouse = Warehouse(spark, out_dir, f"low_stock/{as_of}")
    warehouse.hold_to(threshold=threshold)
    inventory = read_table(spark, data_dir, "inventory_rows")

    def refresh_low_stock(warehouse: Warehouse, load: Load, updates: DataFrame) -> None:
        existing = warehouse.read(DEMAND)
        updates = checkpoint(updates)
        unchanged = lookup(existing, updates, DEMAND_KEY, "left_anti", nulls_match=True)
        demand = unchanged.unionByName(updates)
        cover = compute_stock_cover(demand, inventory, as_of)
        load.replace(DEMAND, demand)
        load.replace(LOW_STOCK, cover.filter(F.col("cover") < threshold))

    order_lines = stream_table(spark, data_dir, "order_lines", files_per_batch)
    run_increments(
        aggregate_recent_demand(order_lines, as_of), warehouse, refresh_low_stock
    )
    return warehouse.read(LOW_STOCK)
