"""Current prices and gross margins on each marketplace."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.functions.pricing import (
    discounted_price,
    fee_adjusted_margin,
    last_mile_fee,
    linear_margin,
)
from tallyshelf.functions.times import is_recent
from tallyshelf.operators.columns import decimals_to_double, union_all
from tallyshelf.operators.grouping import first_per_key, last_per_key
from tallyshelf.operators.joins import lookup
from tallyshelf.plans.catalog.products import get_listings
from tallyshelf.plans.common import OZON, REPORT_DAY, WB, filter_marketplaces
from tallyshelf.sources.tables import read_table

# WB prices older than this many days are considered stale.
PRICE_MAX_AGE_DAYS = 3

# A WB card is included only if its media contain the main photo, identified by this URL suffix.
_MAIN_PHOTO = r"(?i)/1\.jpg"


def wb_margins(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the name, image, discounted price and gross margin percentage of each known WB SKU."""
    return decimals_to_double(wb_offers(spark, data_dir, as_of))


def ozon_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price and gross margin percentage of each OZON SKU that has a card.

    Catalogue costs include the delivery fee at a base price, so the margin is adjusted for the
    fee at the current price, including on returned units.
    """
    return decimals_to_double(ozon_offers(spark, data_dir))


def wb_offers(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Compute :func:`wb_margins` as exact decimals. One aggregation replaces two full joins."""
    is_valid = (F.col("price") != 0) & is_recent(
        "actual_date", as_of, PRICE_MAX_AGE_DAYS
    )
    prices = filter_marketplaces(read_table(spark, data_dir, "prices"), WB).select(
        F.col("wb_id").alias("sku"),
        F.when(
            is_valid, F.struct("actual_date", "price_id", "price", "discount")
        ).alias("quote"),
    )
    costs = filter_marketplaces(read_table(spark, data_dir, "products"), WB).select(
        F.col("fbo_sku").alias("sku"), F.struct("row_id", "a", "b").alias("costs")
    )
    has_photo = F.col("media").rlike(_MAIN_PHOTO)
    cards = read_table(spark, data_dir, "wb_cards").select(
        F.col("wb_id").alias("sku"),
        F.when(has_photo, F.struct("card_id", "name", "media")).alias("card"),
    )
    combined = union_all(prices, costs, cards).dropna(subset="sku")
    by_sku = combined.groupBy("sku").agg(
        F.max("quote").alias("quote"),
        F.min("costs").alias("costs"),
        F.min("card").alias("card"),
    )
    price = discounted_price(F.col("quote.price"), F.col("quote.discount"))
    return by_sku.select(
        "sku",
        F.col("card.name").alias("card_name"),
        F.col("card.media").alias("image"),
        price.alias("price"),
        linear_margin(price, F.col("costs.a"), F.col("costs.b")).alias("margin"),
    )


def ozon_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`ozon_margins` as exact decimals."""
    cards = read_table(spark, data_dir, "ozon_cards").filter("fbo_sku != 0")
    cards = cards.selectExpr(
        "fbo_sku AS sku",
        "card_id",
        "product_id",
        "name AS card_name",
        "primary_image AS image",
    )
    prices = filter_marketplaces(read_table(spark, data_dir, "prices"), OZON)
    prices = prices.select("product_id", "actual_date", "price_id", "price")
    products = filter_marketplaces(read_table(spark, data_dir, "products"), OZON)
    costs = get_listings(
        products, "a", "b", "base_price", "return_share", "buyout_share"
    )

    offers = first_per_key(cards, ["sku"], ["card_id"]).join(costs, "sku", "left")
    offers = lookup(
        offers,
        last_per_key(prices, ["product_id"], ["actual_date", "price_id"]),
        ["product_id"],
    )
    offers = offers.withColumns(
        {
            "fee": last_mile_fee(F.col("price")),
            "base_fee": last_mile_fee(F.col("base_price")),
        }
    )
    margin = fee_adjusted_margin(
        F.col("price"),
        F.col("a"),
        F.col("b"),
        fee_saved=F.col("base_fee") - F.col("fee"),
        returns=F.col("return_share"),
        buyouts=F.col("buyout_share"),
    )
    output_columns = [
        "sku",
        "product_id",
        "card_name",
        "image",
        "price",
        "fee",
        "base_fee",
    ]
    return offers.select(*output_columns, margin.alias("margin"))
