"""A scorecard of sales, stock, content and review metrics, with one row per listing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.operators.columns import union_all
from tallyshelf.operators.partitioning import repartition_small_scan
from tallyshelf.plans.cards.documents import parse_documents
from tallyshelf.plans.catalog.products import get_listings
from tallyshelf.plans.common import (
    LISTING_KEY,
    MARKETPLACES,
    OZON,
    REPORT_DAY,
    WB,
    filter_marketplaces,
)
from tallyshelf.plans.content.media import media_gap_report
from tallyshelf.plans.content.ratings import highest_ratings
from tallyshelf.plans.reviews.reports import MAX_NEGATIVE_RATING, get_latest_versions
from tallyshelf.plans.sales.prices import revenue_at_order_price
from tallyshelf.plans.stock.cover import stock_cover
from tallyshelf.plans.stock.margins import ozon_margins, wb_margins
from tallyshelf.session import checkpoint, output_folder
from tallyshelf.sinks.reports import publish_report
from tallyshelf.sources.tables import read_responses, read_table

_MEASURES = (
    "max(is_offered) AS is_offered",
    "max(manager) AS manager",
    "max(price) AS price",
    "max(margin) AS margin",
    "zeroifnull(sum(units)) AS units",
    "zeroifnull(sum(revenue)) AS revenue",
    "min(cover) AS cover",
    "count(stars) AS reviews",
    f"count_if(stars <= {MAX_NEGATIVE_RATING}) AS negative_reviews",
    "max(rated).rating AS content_rating",
    "min(card).errors AS errors",
    "max(has_photo) AS has_photo",
    "max(has_video) AS has_video",
)


def listing_scorecard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Publish each listing's sales, margin, lowest stock cover, content and reviews by marketplace.

    OZON listings show their latest content rating and card error count; WB listings show whether
    they have photos and video. All sources are unioned and aggregated once to avoid join fan-out.
    """
    offer_columns = ["sku", "price", "margin", F.lit(True).alias("is_offered")]
    wb_facts = union_all(
        wb_margins(spark, data_dir, as_of=as_of).select(offer_columns),
        media_gap_report(spark, data_dir, as_of=as_of).select(
            "sku", "has_photo", "has_video"
        ),
    )
    ratings = highest_ratings(read_responses(spark, data_dir, "rating"))
    cards = read_table(spark, data_dir, "ozon_cards").select(
        "fbo_sku", "card_id", "status"
    )
    error_count_expr = "bigint(zeroifnull(array_size(status.item_errors))) AS errors"
    ozon_facts = union_all(
        ozon_margins(spark, data_dir).select(offer_columns),
        ratings.selectExpr("sku", "struct(pulled_at, rating) AS rated"),
        parse_documents(repartition_small_scan(cards), "status").selectExpr(
            "fbo_sku AS sku", f"struct(card_id, {error_count_expr}) AS card"
        ),
    )
    reviews = get_latest_versions(
        read_table(spark, data_dir, "reviews"), *LISTING_KEY, "rating"
    )
    facts = union_all(
        wb_facts.withColumn("marketplace", F.lit(WB)),
        ozon_facts.withColumn("marketplace", F.lit(OZON)),
        get_listings(read_table(spark, data_dir, "products"), "manager"),
        revenue_at_order_price(spark, data_dir).select(
            *LISTING_KEY, "units", "revenue"
        ),
        stock_cover(spark, data_dir, as_of=as_of).select(*LISTING_KEY, "cover"),
        reviews.selectExpr(*LISTING_KEY, "rating AS stars"),
    )
    scorecard = facts.groupBy(*LISTING_KEY).agg(*map(F.expr, _MEASURES))
    scorecard = checkpoint(scorecard.filter("is_offered").drop("is_offered"))
    parts = {
        marketplace: filter_marketplaces(scorecard, marketplace)
        for marketplace in MARKETPLACES
    }
    publish_report(spark, output_folder(spark, out_dir, "listing_scorecard"), parts)
    return scorecard
