"""Daily campaign statistics from each pull of the video ad platform's API."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyshelf.functions.numbers import parse_plain_number
from tallyshelf.functions.text import parse_id_list
from tallyshelf.functions.times import parse_day
from tallyshelf.operators.grouping import first_per_key, last_per_key
from tallyshelf.sources.pages import PagedResponses
from tallyshelf.sources.sheets import SheetColumn, read_sheets
from tallyshelf.sources.tables import read_responses, read_table

# The numeric metrics that are requested with every report.
METRICS = (
    "impressions",
    "spend",
    "clicks",
    "conversion",
    "cost_per_conversion",
    "conversion_rate",
    "result",
    "cost_per_result",
    "result_rate",
    "video_views_p100",
)

REPORT_RECORD = "dimensions map<string,string>, metrics map<string,string>"
NAME_RECORD = "campaign_id string, campaign_name string"

# Sort key for records within a pull.
RECORD_ORDER = ("response_id", "position")

_SERIES_KEY = ("campaign_id", "ad_type", "stat_day")


def advertiser_requests(
    spark: SparkSession, data_dir: str, *, look_back_days: int = 14
) -> DataFrame:
    """Build one report request, with its date range, per advertiser in an accounts sheet.

    The id list is read from the first data row. A truncated or malformed list yields no requests.
    """
    columns = [SheetColumn("data.advertiser_ids", "ids")]
    id_lists = read_sheets(
        read_table(spark, data_dir, "sheet_rows"), ["advertisers"], columns
    )
    id_lists = id_lists.filter("row_no = 2")
    ids = F.posexplode(parse_id_list("ids"))
    return id_lists.select(
        "export_id", "run_date", ids.alias("index", "advertiser_id")
    ).select(
        "export_id",
        (F.col("index") + 1).alias("position"),
        "advertiser_id",
        F.date_sub("run_date", look_back_days).cast("string").alias("start_date"),
        F.col("run_date").cast("string").alias("end_date"),
    )


def report_page_rows(
    spark: SparkSession, data_dir: str, *, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return typed campaign report records, up to where each account's pagination stopped."""
    return parse_report_records(
        PagedResponses(read_responses(spark, data_dir, "report")), metrics
    )


def report_pull_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pagination progress and stop reason for each pull and account."""
    return PagedResponses(read_responses(spark, data_dir, "report")).status()


def campaign_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull's campaign name lookup, keeping the last record per campaign."""
    responses = read_responses(spark, data_dir, "campaigns")
    return build_campaign_name_lookup(PagedResponses(responses, counted=False))


def campaign_daily_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metrics for each campaign, day and ad type.

    The latest pull containing a campaign and day supersedes all earlier rows for that pair, so
    restated spend replaces the old value and ad types that are no longer reported are dropped.
    """
    metrics = ["impressions", "spend", "clicks", "conversion"]
    output_cols = [
        "campaign_id",
        "stat_day",
        "ad_type",
        "advertiser_id",
        "pulled_at",
        *metrics,
    ]
    records = report_page_rows(spark, data_dir, metrics=metrics).select(
        *output_cols, *RECORD_ORDER
    )
    dedup_order = ["pulled_at", *map(F.bitwise_not, RECORD_ORDER)]
    latest = last_per_key(records, _SERIES_KEY, dedup_order).dropna(
        subset=["campaign_id", "stat_day"]
    )
    last_pull = F.max("pulled_at").over(Window.partitionBy("campaign_id", "stat_day"))
    return (
        latest.withColumn("last_pull", last_pull)
        .filter("pulled_at = last_pull")
        .select(*output_cols)
    )


def campaign_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend changes between successive pulls for each campaign, ad type and day."""
    records = report_page_rows(spark, data_dir, metrics=["spend"]).drop(
        "advertiser_id", "currency"
    )
    records = records.dropna(subset=["campaign_id", "stat_day", "spend"])
    deduplicated = first_per_key(records, [*_SERIES_KEY, "pulled_at"], RECORD_ORDER)
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy("pulled_at")
    return deduplicated.select(
        *_SERIES_KEY,
        "pulled_at",
        F.lag("pulled_at").over(series_window).alias("previous_pulled_at"),
        "spend",
        F.lag("spend").over(series_window).alias("previous_spend"),
        F.date_diff(F.to_date("pulled_at"), "stat_day").alias("age_days"),
    ).filter("spend != previous_spend")


def parse_report_records(
    pages: PagedResponses, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Parse pages into typed records. The advertiser id comes from the request, not the record."""
    field_names = ("campaign_id", "ad_type", "stat_time_day", "currency", *metrics)
    records = pages.records(REPORT_RECORD)
    return records.withColumns(
        {name: record_field(name) for name in field_names}
    ).select(
        *RECORD_ORDER,
        "pulled_at",
        F.col("account").alias("advertiser_id"),
        "campaign_id",
        "ad_type",
        parse_day(F.substring("stat_time_day", 1, len("YYYY-MM-DD"))).alias("stat_day"),
        "currency",
        *(parse_plain_number(name).alias(name) for name in metrics),
    )


def record_field(name: str) -> Column:
    """Extract a field from ``record``. Metrics take precedence over dimensions, even when null."""
    metrics = F.col("record.metrics")
    dimensions = F.col("record.dimensions")
    return F.when(F.map_contains_key(metrics, name), metrics[name]).otherwise(
        dimensions[name]
    )


def build_campaign_name_lookup(pages: PagedResponses) -> DataFrame:
    records = pages.records(NAME_RECORD)
    names = records.select("pulled_at", "record.*", "account", *RECORD_ORDER)
    names = names.filter("campaign_id IS NOT NULL")
    return last_per_key(names, ["pulled_at", "campaign_id"], RECORD_ORDER).drop(
        *RECORD_ORDER
    )
