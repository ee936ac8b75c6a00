"""Analyze fraud rates, reporting delays and fraud filter results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyshelf.operators.grouping import first_per_key
from tallyshelf.operators.keys import find_duplicate_keys
from tallyshelf.plans.attribution.feeds import (
    CONVERSION_KEY,
    DELIVERY_ORDER,
    DEVICE,
    get_activation_events,
    get_activations,
    get_fraud_reports,
    get_fraud_devices,
)
from tallyshelf.plans.attribution.fraud_filter import RETENTION_DAYS, replay
from tallyshelf.sources.tables import read_table


def conversion_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate activations by device and event date, with the feed dates they span."""
    return find_duplicate_keys(
        get_activations(read_table(spark, data_dir, "attribution_rows")),
        CONVERSION_KEY,
        F.count_distinct("feed_date").alias("feed_days"),
        F.min("feed_date").alias("first_feed_date"),
        F.max("feed_date").alias("last_feed_date"),
    )


def late_fraud_retractions(
    spark: SparkSession, data_dir: str, *, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return conversions stored as clean and later purged, so their payouts can be reversed."""
    feeds = read_table(spark, data_dir, "attribution_rows")
    payee_cols = ["media_source", "campaign_id", "partner"]
    purged = replay(feeds, retention_days, *payee_cols).history.filter("purge")
    days_counted = F.date_diff("purged_on", "stored_on").alias("days_counted")
    return purged.select(
        *CONVERSION_KEY, "purged_on", "stored_on", days_counted, *payee_cols
    )


def fraud_leaks(
    spark: SparkSession, data_dir: str, *, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return conversions that passed the fraud filter despite a fraud report for their device.

    The report either came too long after the install or had expired when the conversion arrived.
    """
    feeds = read_table(spark, data_dir, "attribution_rows")
    payee_cols = ["media_source", "partner"]
    clean = replay(feeds, retention_days, *payee_cols).clean.select(
        *CONVERSION_KEY, *payee_cols
    )
    return clean.join(get_fraud_devices(feeds), DEVICE).drop("realtime", "postattr")


def fraud_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of activated devices ever reported as fraud, by first source and site."""
    feeds = read_table(spark, data_dir, "attribution_rows")
    activations = get_activation_events(feeds).select(
        DEVICE, *DELIVERY_ORDER, "media_source", "site_id"
    )
    activations = first_per_key(activations, [DEVICE], DELIVERY_ORDER)
    devices = activations.join(get_fraud_devices(feeds), DEVICE, "left")
    source_counts = devices.groupBy("media_source", "site_id").agg(
        F.count("*").alias("devices"),
        F.count_if("realtime").alias("realtime_devices"),
        F.count_if("postattr").alias("postattr_devices"),
        F.count_if(F.col("realtime") | F.col("postattr")).alias("fraud_devices"),
    )
    return source_counts.withColumn(
        "fraud_rate", F.col("fraud_devices") / F.col("devices")
    )


def fraud_report_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of days from install to first fraud report, per reason.

    ``share_so_far`` is the cumulative share of a reason's devices, i.e. the fraction caught by a
    retention period of that many days.
    """
    reports = get_fraud_reports(read_table(spark, data_dir, "attribution_rows"))
    reports = reports.filter("install_time IS NOT NULL").select(
        DEVICE,
        *DELIVERY_ORDER,
        F.col("blocked_reason").alias("reason"),
        F.date_diff("feed_date", F.to_date("install_time")).alias("delay_days"),
    )
    first_reports = first_per_key(reports, [DEVICE], DELIVERY_ORDER)
    delay_counts = first_reports.groupBy("reason", "delay_days").agg(
        F.count("*").alias("devices")
    )
    reason_window = Window.partitionBy("reason")
    device_sum = F.sum("devices")
    cumulative_share = device_sum.over(
        reason_window.orderBy("delay_days")
    ) / device_sum.over(reason_window)
    return delay_counts.withColumn("share_so_far", cumulative_share)


def activation_cohorts(
    spark: SparkSession, data_dir: str, *, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Count fraud-free devices by install date, media source and days to first activation."""
    feeds = read_table(spark, data_dir, "attribution_rows")
    clean = replay(feeds, retention_days, "media_source", "install_time").clean
    clean = clean.selectExpr(
        *CONVERSION_KEY, "media_source", "date(install_time) AS install_date"
    )
    first_activations = first_per_key(clean, [DEVICE], ["event_date"]).filter(
        "install_date IS NOT NULL"
    )
    cohort_cols = ["install_date", "media_source"]
    grouped = first_activations.groupBy(
        *cohort_cols, F.date_diff("event_date", "install_date").alias("age_days")
    )
    running_total = F.sum("devices").over(
        Window.partitionBy(*cohort_cols).orderBy("age_days")
    )
    return grouped.agg(F.count("*").alias("devices")).withColumn(
        "devices_so_far", running_total
    )
