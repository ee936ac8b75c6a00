"""Test the query plan properties required to scale to large inputs."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.jobs import JOBS
from tallyshelf.operators.columns import empty_table
from tallyshelf.operators.joins import (
    left_join_skewed,
    excluding,
    lookup,
    matching,
    adaptive_semi_join,
)
from tallyshelf.operators.ordering import with_ordinal
from tallyshelf.session import shared_folder
from tests.helpers import settings, values


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def small_thresholds(spark):
    conf_overrides = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def hot_rows(spark) -> DataFrame:
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "hash(id) AS v"
    )


@pytest.mark.parametrize("join", [lookup, matching, excluding])
def test_skew_join_is_used_with_aggregated_dimension(hot_rows, small_thresholds, join):
    dimension_df = (
        hot_rows.filter("k % 2 = 0").groupBy("k").agg(F.max("v").alias("top"))
    )
    assert "skew=true" in get_executed_plan(join(hot_rows, dimension_df, ["k"]))


def test_skew_join_is_used_with_skewed_dimension(spark, hot_rows, small_thresholds):
    df = spark.range(5000).withColumnRenamed("id", "k")
    assert "skew=true" in get_executed_plan(left_join_skewed(df, hot_rows, ["k"]))


def test_semi_join_broadcasts_keys_only_within_limit(spark, hot_rows, small_thresholds):
    keys_df = spark.range(10).withColumnRenamed("id", "k")
    within_limit_df, over_limit_df = (
        adaptive_semi_join(hot_rows, keys_df, ["k"], max_keys=limit)
        for limit in (10, 9)
    )
    assert "Broadcast" in get_executed_plan(within_limit_df)
    assert "Broadcast" not in get_executed_plan(over_limit_df)
    assert within_limit_df.count() == over_limit_df.count() == 10_006


def test_join_with_empty_table_is_optimized_away(spark, hot_rows):
    empty_df = empty_table(spark, hot_rows.schema)
    assert "Join" not in str(
        excluding(empty_df, hot_rows, ["k"])._jdf.queryExecution().sparkPlan()
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(JOBS["daily_sales_trend"](spark, sample_dir))
    assert "EqualTo(operation,Заказ)" in plan
    assert (
        "struct<operation:string,ordered_at:timestamp_ntz,item_code:string,qty:bigint>"
        in plan
    )


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(JOBS["media_gap_priorities"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    ("job", "step", "times"),
    [
        (
            "card_errors",
            "from_json(StructField(entries,MapType(StringType,StructType",
            1,
        ),
        (
            "card_errors",
            "from_json(StructField(entries,MapType(StringType,StringType",
            1,
        ),
        ("mail_feed_files", "MapInArrow", 1),
    ],
)
def test_expensive_steps_are_not_recomputed(spark, sample_dir, job, step, times):
    assert get_executed_plan(JOBS[job](spark, sample_dir)).count(step) == times


def test_ordinals_remain_correct_after_shuffle_output_loss(
    spark, hot_rows, like_a_cluster
):
    numbered_df = with_ordinal(hot_rows.distinct(), "place", ["k", "v"])
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert [ordinal for *_, ordinal in values(numbered_df)] == list(range(1, 30_001))


def test_checkpoints_use_configured_directory(spark):
    assert spark.conf.get("spark.checkpoint.dir") in shared_folder(spark)


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
