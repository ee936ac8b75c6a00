"""Reports on currently negative reviews. A review may be edited and re-ingested many times."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.functions.times import timestamp_ntz_literal, week_start
from tallyshelf.operators.grouping import last_per_key
from tallyshelf.operators.joins import lookup, adaptive_semi_join
from tallyshelf.plans.catalog.products import get_listings
from tallyshelf.plans.common import LISTING_KEY, REPORT_DAY
from tallyshelf.session import checkpoint, output_folder
from tallyshelf.sinks.reports import publish_report
from tallyshelf.sources.tables import read_table

# The highest rating on the five-star scale that counts as negative.
MAX_NEGATIVE_RATING = 3


def get_latest_versions(reviews: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``review_id``, keeping ``columns`` from the most recently parsed version."""
    versions = reviews.select("review_id", "parsed_at", *columns)
    return last_per_key(versions, ["review_id"], ["parsed_at"]).drop("parsed_at")


def negative_reviews_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = datetime.combine(REPORT_DAY, time(14)),
    hours: int = 2,
    max_rating: int = MAX_NEGATIVE_RATING,
) -> DataFrame:
    """Publish the reviews created in the ``hours`` before ``as_of`` that are still negative."""
    reviews = read_table(spark, data_dir, "reviews")
    created_at = F.col("created_at")
    is_recent_negative = (
        (created_at >= timestamp_ntz_literal(as_of - timedelta(hours=hours)))
        & (created_at < timestamp_ntz_literal(as_of))
        & (F.col("rating") <= max_rating)
    )
    # Only reviews with at least one matching version need their latest version looked up.
    candidates = adaptive_semi_join(
        reviews, reviews.filter(is_recent_negative), ["review_id"]
    )
    last_seen = candidates.groupBy("review_id").agg(
        F.max("parsed_at").alias("parsed_at")
    )
    report = (
        reviews.filter(is_recent_negative)
        .distinct()
        .join(last_seen, ["review_id", "parsed_at"])
    )
    report = checkpoint(report.drop("parsed_at"))
    report_dir = output_folder(spark, out_dir, "negative_reviews_report")
    publish_report(spark, report_dir, {"reviews": report})
    return report


def review_scores_by_manager(
    spark: SparkSession, data_dir: str, *, max_rating: int = MAX_NEGATIVE_RATING
) -> DataFrame:
    """Return weekly review count, negative share and mean rating for each manager's products."""
    reviews = get_latest_versions(
        read_table(spark, data_dir, "reviews"), *LISTING_KEY, "created_at", "rating"
    )
    rated_reviews = reviews.dropna(subset=["created_at", "rating"])
    weekly_stats = rated_reviews.groupBy(
        *LISTING_KEY, week_start("created_at").alias("week_start")
    ).agg(
        F.count("*").alias("reviews"),
        F.count_if(F.col("rating") <= max_rating).alias("negative"),
        F.sum("rating").alias("stars"),
    )
    weekly_stats = lookup(
        weekly_stats,
        get_listings(read_table(spark, data_dir, "products"), "manager"),
        LISTING_KEY,
    )
    review_count = F.sum("reviews")
    negative_count = F.sum("negative")
    return weekly_stats.groupBy("manager", "week_start").agg(
        review_count.alias("reviews"),
        negative_count.alias("negative"),
        (negative_count / review_count).alias("negative_share"),
        (F.sum("stars") / review_count).alias("mean_rating"),
    )
