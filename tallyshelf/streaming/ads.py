"""Streaming jobs that update advertising tables from newly landed API pulls."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.plans.ads.campaign_stats import (
    CAMPAIGN_STATS,
    DELETE_KEY,
    ENDPOINTS,
    WINDOW_DAYS,
    refresh_campaign_stats,
)
from tallyshelf.plans.ads.campaigns import METRICS
from tallyshelf.plans.ads.sponsored import SPONSORED_ADS, refresh_sponsored_ads
from tallyshelf.sinks.warehouse import Warehouse
from tallyshelf.sources.tables import read_responses, stream_table
from tallyshelf.streaming.runner import run_deliveries


def stream_campaign_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge new campaign pulls into the campaign statistics table, including its IDs."""
    warehouse = Warehouse(spark, out_dir, "campaign_stats", publish_each=False)
    warehouse.hold_to(window_days=WINDOW_DAYS, delete_key=DELETE_KEY, metrics=METRICS)
    stream = stream_table(spark, data_dir, "api_responses", files_per_batch)
    stream = stream.filter(F.col("endpoint").isin(*ENDPOINTS))
    read_source = partial(read_responses, spark, data_dir, *ENDPOINTS)
    run_deliveries(stream, read_source, "pulled_at", warehouse, refresh_campaign_stats)
    return warehouse.read(CAMPAIGN_STATS)


def stream_sponsored_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge new sponsored-product reports into their table, recording and skipping bad files."""
    warehouse = Warehouse(spark, out_dir, "sponsored_ads", publish_each=False)
    stream = stream_table(spark, data_dir, "api_responses", files_per_batch)
    stream = stream.filter("endpoint = 'sponsored'")
    read_source = partial(read_responses, spark, data_dir, "sponsored")
    run_deliveries(stream, read_source, "pulled_at", warehouse, refresh_sponsored_ads)
    return warehouse.read(SPONSORED_ADS)
