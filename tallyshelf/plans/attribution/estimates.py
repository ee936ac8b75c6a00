"""Approximate queries over the full attribution history, using sketches and Bloom filters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.functions.times import parse_time, seconds_between
from tallyshelf.operators.bloom import build_bloom_filter, with_membership
from tallyshelf.operators.columns import with_column_evaluated_once
from tallyshelf.operators.grouping import subtotals
from tallyshelf.operators.sketches import quantiles
from tallyshelf.plans.attribution.feeds import (
    CONVERSIONS,
    DEVICE,
    get_conversions,
    get_fraud_reports,
)
from tallyshelf.session import output_folder
from tallyshelf.sinks.reports import publish_table
from tallyshelf.sinks.tables import Table
from tallyshelf.sinks.warehouse import Warehouse
from tallyshelf.sources.tables import read_table

DEVICE_SKETCHES = Table(
    "device_sketches",
    "feed_date date, media_source string, campaign_id string, conversions bigint, sketch binary",
)

# HyperLogLog sketches of 2^13 buckets have a standard error of about 1.2%.
_HLL_LOG_SIZE = 13


def approx_campaign_devices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed_date: date | None = None
) -> DataFrame:
    """Estimate distinct device counts per campaign, per media source and overall.

    Sketches are built and stored once per feed day up to ``feed_date``. Estimates merge the stored
    sketches, so a device seen on several days is counted once.
    """
    group_cols = ["media_source", "campaign_id"]
    warehouse = Warehouse(spark, out_dir, "device_sketches", publish_each=False)
    feeds = read_table(spark, data_dir, "attribution_rows")
    pending_dates, feeds = warehouse.pending(feeds, "feed_date", feed_date)
    if pending_dates:
        sketch = F.hll_sketch_agg(DEVICE, _HLL_LOG_SIZE)
        sketches = (
            get_conversions(feeds)
            .groupBy("feed_date", *group_cols)
            .agg(F.count("*").alias("conversions"), sketch.alias("sketch"))
        )
        with warehouse.load(pending_dates) as load:
            load.append(DEVICE_SKETCHES, sketches, "feed_date")
    device_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    stored_sketches = warehouse.read(DEVICE_SKETCHES)
    return subtotals(
        stored_sketches,
        group_cols,
        conversions=F.sum("conversions"),
        devices=device_estimate,
    )


def approx_install_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the touch-to-install time in seconds, per media source.

    Very short delays suggest click injection, and very long ones suggest click flooding.
    """
    conversions = read_table(spark, data_dir, "attribution_rows").filter(
        F.col("feed") == CONVERSIONS
    )
    install_delay = seconds_between(
        parse_time("attributed_touch_time"), parse_time("install_time_dt")
    )
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    delay_quantiles = quantiles(
        with_column_evaluated_once(conversions, "wait", install_delay),
        ["media_source"],
        "wait",
        probabilities,
    )
    return delay_quantiles.withColumnRenamed("total", "waits")


def approx_fraud_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag converting devices ever reported as fraud, with a false positive rate of about 0.2%.

    Uses a Bloom filter, which stores no ids and takes only a few bytes per device, so it can be
    retained long after the blocklist entries expire.
    """
    feeds = read_table(spark, data_dir, "attribution_rows")
    filter_dir = output_folder(spark, out_dir, "fraud_screen")
    bloom_filter = publish_table(
        build_bloom_filter(get_fraud_reports(feeds), DEVICE), filter_dir
    )
    devices = (
        get_conversions(feeds).groupBy(DEVICE).agg(F.count("*").alias("conversions"))
    )
    return with_membership(devices, "suspect", DEVICE, bloom_filter)
