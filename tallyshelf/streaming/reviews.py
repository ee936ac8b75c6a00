"""Streaming counts and alerts for negative reviews.

The same review can be parsed again weeks later, so review ids never expire and no watermark is set.
The ids are stored on disk, and a micro-batch only accesses the ones it contains.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.functions.times import period_start
from tallyshelf.operators.columns import union_all
from tallyshelf.operators.grouping import first_per_key
from tallyshelf.operators.joins import lookup
from tallyshelf.operators.skipping import semi_join_with_pushdown
from tallyshelf.plans.catalog.products import get_listings
from tallyshelf.plans.common import LISTING_KEY
from tallyshelf.plans.reviews.reports import MAX_NEGATIVE_RATING
from tallyshelf.session import checkpoint
from tallyshelf.sinks.tables import Load, Table
from tallyshelf.sinks.warehouse import Warehouse
from tallyshelf.sources.tables import read_table, stream_table
from tallyshelf.streaming.runner import run_increments, with_rocksdb_state

PERIOD_HOURS = 2

_PERIOD_KEY = ("window_start", "marketplace")

PERIOD_COUNTS = Table(
    "period_counts",
    """window_start timestamp_ntz, window_end timestamp_ntz, marketplace string,
    negative_reviews bigint, lowest_rating int""",
    by_day="window_start",
)
ALERT_OUTBOX = Table(
    "alert_outbox",
    """review_id bigint, marketplace string, sku bigint, parsed_at timestamp_ntz, rating int,
    text string, item_code string, manager string""",
    indexed_by="review_id",
)


def stream_negative_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count distinct negative reviews per marketplace and two-hour window of creation time.

    Late-arriving reviews are always counted, and a later, higher rating does not retract a review.
    Reviews already counted are tracked as keyed state in RocksDB, so each input row costs one
    state lookup and only the counts for its day are rewritten.
    """
    warehouse = Warehouse(spark, out_dir, "negative_review_counts")
    warehouse.hold_to(period_hours=PERIOD_HOURS, counted_in="state")
    review_events = _stream_negative_reviews(
        with_rocksdb_state(spark), data_dir, files_per_batch
    )
    # Unlike dropDuplicates, an aggregation combines the rows of a hot key before the shuffle.
    # The micro-batch timestamp is stable across replays and is used only as a batch identifier.
    derived_columns = {
        "window_start": period_start("created_at", PERIOD_HOURS),
        "batch": F.now(),
    }
    reviews = review_events.filter("created_at IS NOT NULL").withColumns(
        derived_columns
    )
    reviews = reviews.groupBy(*_PERIOD_KEY, "review_id").agg(
        F.min("rating").alias("lowest_rating"),
        (F.min("batch") == F.max("batch")).alias("is_new"),
    )
    run_increments(reviews, warehouse, _update_period_counts)
    return warehouse.read(PERIOD_COUNTS)


def stream_review_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append one alert for the product's manager the first time a review has a negative rating."""
    warehouse = Warehouse(spark, out_dir, "review_alerts")
    listings = get_listings(
        read_table(spark, data_dir, "products"), "item_code", "manager"
    )

    def append_alerts(warehouse: Warehouse, load: Load, batch_df: DataFrame) -> None:
        earliest = first_per_key(batch_df, ["review_id"], ["parsed_at"])
        alerted = semi_join_with_pushdown(
            warehouse.read(ALERT_OUTBOX), batch_df, "review_id"
        )
        new_reviews = earliest.join(alerted, "review_id", "left_anti")
        load.append(ALERT_OUTBOX, lookup(new_reviews, listings, LISTING_KEY))

    run_increments(
        _stream_negative_reviews(spark, data_dir, files_per_batch),
        warehouse,
        append_alerts,
    )
    return warehouse.read(ALERT_OUTBOX)


def _stream_negative_reviews(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    review_events = stream_table(spark, data_dir, "reviews", files_per_batch)
    return review_events.filter(F.col("rating") <= MAX_NEGATIVE_RATING)


def _update_period_counts(warehouse: Warehouse, load: Load, reviews: DataFrame) -> None:
    def roll_up(df: DataFrame) -> DataFrame:
        return df.groupBy(*_PERIOD_KEY).agg(
            F.sum("negative_reviews").alias("negative_reviews"),
            F.min("lowest_rating").alias("lowest_rating"),
        )

    deltas = checkpoint(
        roll_up(reviews.withColumn("negative_reviews", F.col("is_new").cast("int")))
    )
    counts = roll_up(union_all(warehouse.read(PERIOD_COUNTS, parts_of=deltas), deltas))
    window_end = F.col("window_start") + timedelta(hours=PERIOD_HOURS)
    load.replace(PERIOD_COUNTS, counts.withColumn("window_end", window_end))
