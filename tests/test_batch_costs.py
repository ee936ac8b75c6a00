"""Test that small batches avoid full table scans and rewrites. Inline rows are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tallyshelf.jobs import JOBS
from tallyshelf.operators.history import get_current_rows, upsert_by_key
from tallyshelf.operators.skipping import index_options, semi_join_with_pushdown
from tallyshelf.plans.attribution.feeds import ACTIVATION, DEVICE
from tests.helpers import create_df, values


def march_date(day: int) -> date:
    return date(2025, 3, day)


def make_conversion(
    row_id: int, feed_day: int, device: str, event_day: int, **overrides
) -> dict:
    feed_metadata = {
        "row_id": row_id,
        "feed": "conversions",
        "feed_date": march_date(feed_day),
    }
    event = {
        "event_name": ACTIVATION,
        "event_time_dt": f"{march_date(event_day)} 10:00:00",
    }
    return feed_metadata | event | {DEVICE: device} | overrides


def count_scanned_rows(df: DataFrame) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def get_changed_partitions(previous_files: set[str], df: DataFrame) -> set[str]:
    return {
        Path(file).parent.name[-2:] for file in previous_files ^ set(df.inputFiles())
    }


def test_pushdown_skips_sorted_row_groups_without_changing_results(spark, out_dir):
    ids_df = spark.range(50_000).selectExpr(
        "concat('it\\'s \\\\ ', md5(string(id))) AS id"
    )
    sorted_df = ids_df.repartition(5).sortWithinPartitions("id")
    sorted_df.write.options(**index_options("id", row_group_rows=500)).parquet(out_dir)
    table_df = spark.read.parquet(out_dir)
    existing_keys = values(ids_df.limit(12))
    missing_keys = [(f"it's \\ {n}",) for n in range(200)]
    lookup_df = create_df(spark, "id string", [*existing_keys, *missing_keys, (None,)])
    pushdown_df, joined_df = (
        semi_join_with_pushdown(table_df, lookup_df, "id", limit)
        for limit in (212, 211)
    )
    assert values(pushdown_df) == values(joined_df) == existing_keys
    assert (
        count_scanned_rows(semi_join_with_pushdown(table_df, lookup_df, "id"))
        <= 13 * 500
    )
    assert semi_join_with_pushdown(table_df, lookup_df.limit(0), "id").isEmpty()


def test_upsert_aligns_batches_to_target_schema(spark):
    schema = "k int, id int, a bigint, b string, inserted_on int, written_on int, revisions bigint"
    target_df = create_df(
        spark, schema, [(1, 10, 5, "stays", 1, 2, 3), (2, 20, 5, "alone", 1, 1, 0)]
    )
    batch_rows = [(3, 1, 5), (4, 1, None), (5, 1, None), (4, 3, 7), (5, 3, 8)]
    batches_df = create_df(spark, "day int, k int, a int", batch_rows).selectExpr(
        "*", "day AS id", "0 AS more"
    )
    assert values(
        get_current_rows(upsert_by_key(batches_df, "day", ["k"], target_df))
    ) == [
        (1, 10, None, "stays", 1, 5, 4),
        (2, 20, 5, "alone", 1, 1, 0),
        (3, 4, 8, None, 4, 5, 1),
    ]


def test_new_review_updates_single_state_store_key(spark, landing, out_dir):
    def make_review(review_id: int, rating: int) -> dict:
        timestamps = dict.fromkeys(
            ["created_at", "parsed_at"], datetime(2025, 3, 31, 12)
        )
        return {
            "review_id": review_id,
            "marketplace": "WB",
            "rating": rating,
        } | timestamps

    landing.add("reviews", [make_review(n, 3) for n in range(500)])
    JOBS["stream_negative_reviews"](spark, landing.dir, out_dir)
    landing.add(
        "reviews",
        [
            make_review(7, 1),
            make_review(500, 2),
            make_review(500, 2),
            make_review(8, 5),
        ],
    )
    counts_df = JOBS["stream_negative_reviews"](spark, landing.dir, out_dir)
    assert values(counts_df, "negative_reviews", "lowest_rating") == [(501, 1)]

    checkpoint_dir = Path(out_dir, "negative_review_counts", "_stream")
    assert "RocksDBStateStoreProvider" in (checkpoint_dir / "offsets" / "1").read_text()
    state_reader = spark.read.format("statestore").options(
        readChangeFeed=True, changeStartBatchId=1
    )
    assert values(state_reader.load(str(checkpoint_dir)), "key.review_id") == [
        (7,),
        (500,),
    ]
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
