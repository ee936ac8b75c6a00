"""Reports on WB cards that are listed without photos or video."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyshelf.functions.labels import NO, days_missing_label, yes_no
from tallyshelf.functions.numbers import parse_sku
from tallyshelf.functions.text import contains_substring
from tallyshelf.operators.grouping import first_per_key
from tallyshelf.operators.joins import lookup
from tallyshelf.plans.catalog.products import first_shipments
from tallyshelf.plans.common import REPORT_DAY, WB, filter_marketplaces, filter_orders
from tallyshelf.sources.tables import read_table

# Labels shown instead of a day count when the video or photos are present.
VIDEO_PRESENT = "0"
PHOTO_PRESENT = "Фото добавлено"


def media_gaps(has_video: Column, has_photo: Column, as_of: date) -> list[Column]:
    """Build label columns for the days without video and without photos since ``first_shipped``."""
    return [
        days_missing_label(has_video, "first_shipped", as_of, VIDEO_PRESENT).alias(
            "days_without_video"
        ),
        days_missing_label(has_photo, "first_shipped", as_of, PHOTO_PRESENT).alias(
            "days_without_photo"
        ),
    ]


def media_gap_report(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORT_DAY
) -> DataFrame:
    """Report whether each shipped WB card has photos and video, and how long it has lacked them."""
    cards = read_table(spark, data_dir, "wb_cards")
    cards = cards.groupBy(F.col("wb_id").alias("sku")).agg(
        F.min_by(contains_substring("media", "jpg"), "card_id").alias("photo"),
        F.min_by(contains_substring("media", "mp4"), "card_id").alias("video"),
    )
    variant_key = ["sku", "barcode", "mp_article"]
    shipments = first_shipments(spark, data_dir).filter("barcode IS NOT NULL")
    return lookup(
        first_per_key(shipments, variant_key, ["row_id"]), cards, ["sku"], "inner"
    ).select(
        *variant_key,
        "brand",
        "legal_entity",
        "line",
        "first_shipped",
        yes_no("photo").alias("has_photo"),
        yes_no("video").alias("has_video"),
        *media_gaps(F.col("video"), F.col("photo"), as_of),
    )


def media_gap_priorities(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return each brand's best-selling WB cards that lack photos or video, to prioritise shoots."""
    gaps = media_gap_report(spark, data_dir).select(
        "brand", "sku", "has_photo", "has_video"
    )
    gaps = gaps.filter(
        (F.col("has_photo") == NO) | (F.col("has_video") == NO)
    ).distinct()

    order_lines = filter_marketplaces(
        filter_orders(read_table(spark, data_dir, "order_lines")), WB
    )
    units_by_raw_sku = order_lines.groupBy("wb_id").agg(F.sum("qty").alias("units"))
    units_by_sku = units_by_raw_sku.groupBy(parse_sku("wb_id").alias("sku")).agg(
        F.sum("units").alias("units")
    )

    # Spark also applies the rank limit before the shuffle, so large brands stay cheap to rank.
    rank = F.row_number().over(
        Window.partitionBy("brand").orderBy(F.desc("units"), "sku")
    )
    ranked = (
        lookup(gaps, units_by_sku, ["sku"])
        .fillna({"units": 0})
        .withColumn("place", rank)
    )
    return ranked.filter(F.col("place") <= top).select(
        "brand", "sku", "place", "units", "has_photo", "has_video"
    )
