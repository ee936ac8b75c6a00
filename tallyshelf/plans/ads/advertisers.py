"""Advertiser metrics by configurable dimensions, and the API failure log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyshelf.functions.numbers import parse_plain_number
from tallyshelf.operators.columns import union_all
from tallyshelf.operators.documents import with_json
from tallyshelf.operators.joins import lookup
from tallyshelf.operators.partitioning import repartition_small_scan
from tallyshelf.plans.ads.campaigns import (
    REPORT_RECORD,
    advertiser_requests,
    record_field,
)
from tallyshelf.session import checkpoint, output_folder
from tallyshelf.sinks.reports import publish_table
from tallyshelf.sources.pages import COMPLETE, PagedResponses
from tallyshelf.sources.tables import read_responses

# Error code logged when a response body cannot be parsed.
UNREADABLE_CODE = -1


def advertiser_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dimensions: Sequence[str] = ("ad_type", "stat_time_day"),
    metrics: Sequence[str] = ("impressions", "spend", "clicks", "conversion"),
) -> DataFrame:
    """Publish ``metrics`` aggregated by ``dimensions`` for the requested advertisers.

    Both can name any record fields. Only each account's latest complete pull is used. An account
    without one gets a single row with 0 records, so it is not silently omitted.
    """
    pages = PagedResponses(read_responses(spark, data_dir, "report"))
    complete_pulls = pages.status().filter(F.col("stop_reason") == COMPLETE)
    latest_pulls = complete_pulls.groupBy("account").agg(
        F.max("pulled_at").alias("pulled_at")
    )
    accounts = (
        advertiser_requests(spark, data_dir)
        .selectExpr("advertiser_id AS account")
        .distinct()
    )
    pulls = checkpoint(accounts.join(latest_pulls, "account", "left"))

    # Caller-supplied names are arbitrary, so use internal aliases and rename at the end.
    dimension_cols = {
        f"dimension_{i}": record_field(name) for i, name in enumerate(dimensions)
    }
    metric_cols = {f"metric_{i}": record_field(name) for i, name in enumerate(metrics)}
    records = pages.records(REPORT_RECORD, pulls).withColumns(
        dimension_cols | metric_cols
    )
    sums = (F.sum(parse_plain_number(name)).alias(name) for name in metric_cols)
    totals = records.groupBy("account", *dimension_cols, "pulled_at")
    totals = totals.agg(F.count("*").alias("records"), *sums)
    report = union_all(
        totals, pulls.filter("pulled_at IS NULL").withColumn("records", F.lit(0))
    )
    report = report.toDF("advertiser_id", *dimensions, "pulled_at", "records", *metrics)
    return publish_table(report, output_folder(spark, out_dir, "advertiser_report"))


def api_failure_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every failed rating, report or campaign response with the API's code and message.

    ``next_clean_pull`` is the time of the next fully successful pull for the same endpoint and
    account. Null means the failure is still unresolved.
    """
    id_cols = ["response_id", "endpoint", "pulled_at", "account", "page"]
    responses = read_responses(spark, data_dir, "rating", "report", "campaigns")
    body_schema = "struct<code bigint, message variant, products array<string>>"
    parsed = with_json(
        repartition_small_scan(responses.select(*id_cols, "body")),
        "body",
        "body",
        body_schema,
    )
    is_api_error = F.expr(
        "if(endpoint = 'rating', body.products IS NULL, NOT body.code <=> 0)"
    )
    classified = checkpoint(
        parsed.select(
            *id_cols,
            F.when(F.isnull("body"), "bad_body")
            .when(is_api_error, "api_error")
            .alias("problem"),
            F.when(F.isnull("body"), UNREADABLE_CODE)
            .otherwise(F.col("body.code"))
            .alias("code"),
            F.expr(
                "if(schema_of_variant(body.message) = 'STRING', string(body.message), NULL)"
            ),
        ).toDF(*id_cols, "problem", "code", "message")
    )

    pull_keys = ["endpoint", "account", "pulled_at"]
    success_time = F.when(F.count("problem") == 0, F.col("pulled_at")).alias("clean")
    newest_first = Window.partitionBy("endpoint", "account").orderBy(
        F.desc("pulled_at")
    )
    next_success_time = F.min("clean").over(newest_first).alias("next_clean_pull")
    pulls = (
        classified.groupBy(*pull_keys)
        .agg(success_time)
        .select(*pull_keys, next_success_time)
    )
    failures = lookup(classified.filter("problem IS NOT NULL"), pulls, pull_keys)
    return publish_table(failures, output_folder(spark, out_dir, "api_failure_log"))
