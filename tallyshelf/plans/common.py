"""Constants and helpers shared across domains."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default reporting date. No job reads the system clock.
REPORT_DAY = date(2025, 3, 31)

WB, OZON = "WB", "OZON"
MARKETPLACES = (WB, OZON)

# Order line operation values for orders and returns.
ORDER, RETURN = "Заказ", "Возврат"

# A SKU is only unique within its marketplace.
LISTING_KEY = ("marketplace", "sku")


def filter_orders(order_lines: DataFrame) -> DataFrame:
    """Keep only order placements, excluding sales, returns and cancellations."""
    return order_lines.filter(F.col("operation") == ORDER)


def filter_marketplaces(df: DataFrame, *marketplaces: str) -> DataFrame:
    return df.filter(F.col("marketplace").isin(*marketplaces))


def by_marketplace(wb_value: Column, ozon_value: Column) -> Column:
    """Select the value for the row's marketplace, or null if it is neither WB nor OZON."""
    return F.when(F.col("marketplace") == WB, wb_value).when(
        F.col("marketplace") == OZON, ozon_value
    )


def sku_text() -> Column:
    """Return the raw SKU string for an order line's marketplace."""
    return by_marketplace(F.col("wb_id"), F.col("ozon_sku"))
