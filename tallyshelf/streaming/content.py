"""Streaming ingestion of content ratings."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.operators.columns import union_all
from tallyshelf.operators.grouping import first_per_key
from tallyshelf.operators.joins import excluding, lookup, matching
from tallyshelf.plans.content.ratings import (
    CONDITION_KEY,
    ENTRY_ORDER,
    SKU_BUCKETS,
    condition_entries,
    parse_ratings,
)
from tallyshelf.session import checkpoint
from tallyshelf.sinks.tables import Load, Table
from tallyshelf.sinks.warehouse import Warehouse
from tallyshelf.sources.tables import stream_table
from tallyshelf.streaming.runner import run_increments

CURRENT_CONDITIONS = Table(
    "current_conditions",
    """sku bigint, group_key string, group_name string, condition_key string, description string,
    fulfilled boolean, rating double, pulled_at timestamp_ntz, response_id bigint, product_no int,
    group_no int, condition_no int""",
    by_range="sku",
    buckets=SKU_BUCKETS,
)


def stream_rating_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int = SKU_BUCKETS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each SKU's content conditions from the latest pull that rated it.

    Responses may arrive out of order. Stored rows track their pull and their position in it, so
    stale responses are ignored and late-arriving responses from the current pull are merged in. The
    table is partitioned into ``buckets`` by SKU range, and only buckets containing a newly rated
    SKU are rewritten.
    """
    warehouse = Warehouse(spark, out_dir, "current_conditions")
    warehouse.hold_to(buckets=buckets)
    table = replace(CURRENT_CONDITIONS, buckets=buckets)
    responses = stream_table(spark, data_dir, "api_responses", files_per_batch)
    responses = responses.filter("endpoint = 'rating'").drop("gz_body")
    run_increments(responses, warehouse, partial(_replace_skus, table))
    return warehouse.read(table).drop(*ENTRY_ORDER)


def _replace_skus(
    table: Table, warehouse: Warehouse, load: Load, responses: DataFrame
) -> None:
    incoming = checkpoint(
        condition_entries(parse_ratings(responses)).drop("group_rating")
    )
    existing = warehouse.read(table, parts_of=incoming)
    entries = union_all(matching(existing, incoming, ["sku"]), incoming)
    latest_pulls = entries.groupBy("sku").agg(F.max("pulled_at").alias("pulled_at"))
    entries = lookup(entries, latest_pulls, ["sku", "pulled_at"], "left_semi")
    deduplicated = first_per_key(entries, CONDITION_KEY, ENTRY_ORDER)
    load.replace(table, union_all(excluding(existing, incoming, ["sku"]), deduplicated))
