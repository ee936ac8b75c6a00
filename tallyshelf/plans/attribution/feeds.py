"""Normalize the three daily attribution feeds.

Feed rows have a ``feed``, a ``feed_date`` and a ``row_id`` sort key. All other columns are strings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.text import is_blank, normalize_id
from tallyshelf.functions.times import parse_time

CONVERSIONS = "conversions"
POSTATTR_FRAUD = "postattr_fraud"
REALTIME_FRAUD = "realtime_fraud"
FEEDS = (CONVERSIONS, POSTATTR_FRAUD, REALTIME_FRAUD)

# The event that partners are paid for.
ACTIVATION = "af_realtime_activation"

DEVICE = "appsflyer_id"
CONVERSION_KEY = (DEVICE, "event_date")
DELIVERY_ORDER = ("feed_date", "row_id")

# Maps feed column names to their names in the clean table.
_COLUMN_RENAMES = {
    "agency": "partner",
    "af_siteid": "site_id",
    "af_adset_id": "adset_id",
    "af_adset": "adset",
}


def get_conversions(feeds: DataFrame) -> DataFrame:
    """Return all conversions that have a device id, with the id trimmed and lowercased."""
    return _select_device_rows(feeds, CONVERSIONS)


def get_activation_events(feeds: DataFrame) -> DataFrame:
    events = get_conversions(feeds).filter(normalize_id("event_name") == ACTIVATION)
    return events.withColumn("event_name", F.lit(ACTIVATION)).withColumnsRenamed(
        _COLUMN_RENAMES
    )


def get_activations(feeds: DataFrame) -> DataFrame:
    """Return activations with a valid event date, conformed to the clean table's schema.

    The date is derived from ``dated_by`` if that column exists, otherwise from the event time.
    """
    date_source_col = "dated_by" if "dated_by" in feeds.columns else "event_time_dt"
    activations = get_activation_events(feeds).select(
        *DELIVERY_ORDER,
        DEVICE,
        F.to_date(parse_time(date_source_col)).alias("event_date"),
        parse_time("event_time_dt").alias("event_time"),
        parse_time("install_time_dt").alias("install_time"),
        parse_time("attributed_touch_time").alias("attributed_touch_time"),
        "attributed_touch_type",
        "app_id",
        "event_name",
        "media_source",
        "country_code",
        "campaign_id",
        "campaign",
        *_COLUMN_RENAMES.values(),
    )
    return activations.filter("event_date IS NOT NULL")


def get_fraud_reports(feeds: DataFrame) -> DataFrame:
    """Return rows with a device id from both fraud feeds, conformed to a common schema."""
    return _select_device_rows(feeds, POSTATTR_FRAUD, REALTIME_FRAUD).select(
        "row_id",
        DEVICE,
        "feed",
        "feed_date",
        parse_time("install_time").alias("install_time"),
        F.coalesce("blocked_reason", "fraud_reason").alias("blocked_reason"),
        F.coalesce("blocked_sub_reason", "fraud_sub_reason").alias(
            "blocked_sub_reason"
        ),
    )


def get_fraud_devices(feeds: DataFrame) -> DataFrame:
    """Aggregate fraud reports by device: first report date, report count and a flag per feed."""
    reports = get_fraud_reports(feeds)
    return reports.groupBy(DEVICE).agg(
        F.min("feed_date").alias("first_reported"),
        F.count("*").alias("reports"),
        F.bool_or(F.col("feed") == REALTIME_FRAUD).alias("realtime"),
        F.bool_or(F.col("feed") == POSTATTR_FRAUD).alias("postattr"),
    )


def _select_device_rows(feeds: DataFrame, *feed_names: str) -> DataFrame:
    rows = feeds.filter(F.col("feed").isin(*feed_names) & ~is_blank(DEVICE))
    return rows.withColumn(DEVICE, normalize_id(DEVICE))
