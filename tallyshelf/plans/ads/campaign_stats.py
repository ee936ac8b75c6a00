"""Load the campaign statistics table incrementally over a rolling window."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.functions.literals import constant_array
from tallyshelf.operators.columns import union_all
from tallyshelf.operators.history import ADDED_BY, REMOVED_BY, replace_by_key
from tallyshelf.operators.joins import lookup
from tallyshelf.operators.ordering import with_running_total
from tallyshelf.plans.ads.campaigns import (
    METRICS,
    build_campaign_name_lookup,
    parse_report_records,
)
from tallyshelf.plans.keyed_loads import Target, load_targets
from tallyshelf.session import checkpoint, concurrently
from tallyshelf.sinks.tables import Table
from tallyshelf.sinks.warehouse import Warehouse
from tallyshelf.sources.pages import PagedResponses
from tallyshelf.sources.tables import read_responses

ENDPOINTS = ("report", "campaigns")
SOURCE = "TikTok"
WINDOW_DAYS = 7
DELETE_KEY = ("campaign_id", "stat_day", "spend")


def campaign_stats_table(metrics: Sequence[str]) -> Table:
    metrics_ddl = "".join(f"`{name}` double, " for name in metrics)
    columns = f"""id bigint, campaign_id string, advertiser_id string, ad_type string,
        campaign_name string, stat_day date, currency string, {metrics_ddl} source string,
        pulled_at timestamp_ntz"""
    return Table("campaign_stats", columns, by_day="stat_day")


CAMPAIGN_STATS = campaign_stats_table(METRICS)
INCOMPLETE_PULLS = Table(
    "incomplete_pulls",
    """endpoint string, pulled_at timestamp_ntz, account string, stop_reason string, code bigint,
    message string, pages_read bigint, records bigint, pages_ignored bigint""",
)


def campaign_stats_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pulled_at: datetime | None = None,
    window_days: int = WINDOW_DAYS,
    delete_key: Sequence[str] = DELETE_KEY,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Load campaign statistics up to ``pulled_at``, adding campaign names and surrogate ids.

    Each pull is a delete-insert over its last ``window_days``: existing rows in the window that
    match on ``delete_key`` are deleted, and new records are appended with the next available ids.
    The default key includes spend, so a restated value does not replace the original row.
    Accounts with incomplete pagination on either endpoint are recorded with the API code and
    message. Each of the ``metrics`` becomes a numeric column, null where a record lacks it.
    """
    warehouse = Warehouse(spark, out_dir, "campaign_stats")
    responses = read_responses(spark, data_dir, *ENDPOINTS)
    refresh_campaign_stats(
        warehouse, responses, pulled_at, window_days, delete_key, metrics
    )
    return warehouse.read(campaign_stats_table(metrics))


def refresh_campaign_stats(
    warehouse: Warehouse,
    responses: DataFrame,
    through: datetime | None = None,
    window_days: int = WINDOW_DAYS,
    delete_key: Sequence[str] = DELETE_KEY,
    metrics: Sequence[str] = METRICS,
) -> None:
    """Load the pulls in ``responses`` that are not yet in the warehouse."""
    targets = [Target(warehouse, delete_key)]
    refresh_campaign_targets(targets, responses, through, window_days, metrics)


def refresh_campaign_targets(
    targets: Sequence[Target],
    responses: DataFrame,
    through: datetime | None = None,
    window_days: int = WINDOW_DAYS,
    metrics: Sequence[str] = METRICS,
) -> None:
    """Load each target using its own delete key, reading the pulls only once."""
    for warehouse, delete_key in targets:
        warehouse.hold_to(
            window_days=window_days, delete_key=delete_key, metrics=metrics
        )
    options = {"window": timedelta(days=window_days), "metrics": metrics}
    parse = partial(_parse_pulls, **options)
    write = partial(_write_pulls, **options)
    load_targets(targets, responses, "pulled_at", parse, write, through=through)


def _parse_pulls(
    responses: DataFrame, *, window: timedelta, metrics: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return in-window records with campaign names, and accounts with incomplete pagination."""

    def read_reports() -> tuple[PagedResponses, DataFrame]:
        pages = PagedResponses(responses.filter("endpoint = 'report'"))
        in_window = (
            F.col("stat_day").cast("timestamp_ntz") >= F.col("pulled_at") - window
        )
        return pages, _assign_record_ids(
            parse_report_records(pages, metrics).filter(in_window)
        )

    def read_names() -> tuple[PagedResponses, DataFrame]:
        pages = PagedResponses(
            responses.filter("endpoint = 'campaigns'"), counted=False
        )
        return pages, checkpoint(build_campaign_name_lookup(pages).drop("account"))

    endpoint_pages, (records, names) = zip(
        *concurrently(responses.sparkSession, [read_reports, read_names])
    )
    records = lookup(records, names, ["pulled_at", "campaign_id"])
    incomplete_pulls = (
        pages.broken_off().withColumn("endpoint", F.lit(endpoint))
        for endpoint, pages in zip(ENDPOINTS, endpoint_pages)
    )
    return records.withColumn("source", F.lit(SOURCE)), union_all(*incomplete_pulls)


def _write_pulls(
    target: Target,
    pulls: Sequence[datetime],
    records: DataFrame,
    broken_off: DataFrame,
    *,
    window: timedelta,
    metrics: Sequence[str],
) -> None:
    def in_pull_window(pulled_at: Column) -> Column:
        return F.col("stat_day").between(
            F.to_date(pulled_at - window), F.to_date(pulled_at)
        )

    warehouse, delete_key = target
    table = campaign_stats_table(metrics)
    existing = warehouse.read(table)
    in_refresh_range = F.col("stat_day") >= (pulls[0] - window).date()
    history = replace_by_key(
        records,
        "pulled_at",
        delete_key,
        existing.filter(in_refresh_range),
        in_pull_window,
    )
    max_unaffected_id = (
        existing.filter(~in_refresh_range).agg(F.max("id")).first()[0] or 0
    )
    with warehouse.load(pulls) as load:
        load.apply(table, _offset_record_ids(checkpoint(history), max_unaffected_id))
        load.append(INCOMPLETE_PULLS, broken_off, "pulled_at")


def _assign_record_ids(records: DataFrame) -> DataFrame:
    """Assign consecutive ids within each pull, ordered by response and position.

    Each page's records are exploded contiguously and in order, so only the pages need sorting.
    """
    records = checkpoint(records.withColumn("id", F.monotonically_increasing_id()))
    pages = records.groupBy("pulled_at", "response_id")
    pages = pages.agg(F.count("*").alias("kept"), F.max("id").alias("last"))
    pages = with_running_total(
        pages, "so_far", F.col("kept"), ["pulled_at"], ["response_id"]
    )
    offsets = pages.selectExpr("response_id", "so_far - last AS shift")
    with_offsets = lookup(records, offsets, ["response_id"])
    return with_offsets.withColumn("id", F.expr("id + shift")).drop("shift")


def _offset_record_ids(history: DataFrame, max_unaffected_id: int) -> DataFrame:
    """Offset each pull's consecutive ids to start after the maximum id remaining after its delete.

    Rows with the same ``ADDED_BY`` and ``REMOVED_BY`` are inserted and deleted together, so only
    the id range of each such group needs to be collected.
    """
    id_ranges = (
        history.groupBy(ADDED_BY, REMOVED_BY).agg(F.min("id"), F.max("id")).collect()
    )
    pulls = sorted({added_by for added_by, *_ in id_ranges if added_by})
    offsets = {None: 0}
    for pull in pulls:
        remaining_max_ids = (
            max_id + offsets[added_by]
            for added_by, removed_by, _, max_id in id_ranges
            if added_by in offsets and (removed_by is None or removed_by > pull)
        )
        first_id = min(
            min_id for added_by, _, min_id, _ in id_ranges if added_by == pull
        )
        offsets[pull] = max([max_unaffected_id, *remaining_max_ids]) + 1 - first_id

    pull_index = F.array_position(
        constant_array(pulls, "timestamp_ntz"), F.col(ADDED_BY)
    )
    offset = F.get(
        constant_array(list(offsets.values()), "bigint"),
        F.zeroifnull(pull_index).cast("int"),
    )
    return history.withColumn("id", F.col("id") + offset)
