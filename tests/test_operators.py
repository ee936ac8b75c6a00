"""Test table operators against plain Python, using small random datasets with many partitions."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tallyshelf.operators import history
from tallyshelf.operators.bloom import build_bloom_filter, with_membership
from tallyshelf.operators.components import connected_components
from tallyshelf.operators.documents import with_json
from tallyshelf.operators.grouping import first_per_key, last_per_key, subtotals
from tallyshelf.operators.joins import (
    left_join_skewed,
    excluding,
    lookup,
    matching,
    merge_lookup_tables,
)
from tallyshelf.operators.keys import find_duplicate_keys, upsert
from tallyshelf.operators.ordering import with_ordinal, with_running_total
from tallyshelf.operators.partitioning import repeat_rows
from tallyshelf.operators.sketches import frequent_values, quantiles
from tallyshelf.operators.timeline import asof_join, value_periods
from tests.helpers import create_df, values

pytestmark = pytest.mark.usefixtures("like_a_cluster")

START = datetime(2025, 3, 8, 20)


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


def timestamp_at_minute(minute: int) -> datetime:
    return START + timedelta(minutes=minute)


def test_first_and_last_per_key_return_whole_rows_and_sort_nulls_first(spark):
    df = create_df(
        spark,
        "k string, o int, v string",
        [("a", 2, None), ("a", None, "x"), (None, 1, "y")],
    )
    first_df = first_per_key(df, ["k"], ["o"], n=F.count("*"))
    assert values(first_df) == [(None, 1, "y", 1), ("a", None, "x", 2)]
    assert values(last_per_key(df, ["k"], ["o"])) == [(None, 1, "y"), ("a", 2, None)]


def test_subtotals_distinguish_null_key_from_grand_total(spark):
    df = create_df(spark, "k string, v int", [("a", 1), (None, 2), ("b", None)])
    totals_df = subtotals(df, ["k"], v=F.sum("v"))
    assert values(totals_df) == [(0, None, 3), (1, None, 2), (1, "a", 1), (1, "b", 0)]


def test_null_join_keys_match_only_when_enabled(spark):
    left_df = create_df(spark, "k string", [("a",), ("a",), ("b",), (None,)])
    right_df = create_df(spark, "k string, v int", [("a", 1), ("a", 2), (None, 3)])
    expected = [(None, None), ("a", 1), ("a", 1), ("a", 2), ("a", 2), ("b", None)]
    assert (
        values(lookup(left_df, right_df, ["k"]))
        == values(left_join_skewed(left_df, right_df, ["k"]))
        == expected
    )
    assert values(lookup(left_df, right_df, ["k"], nulls_match=True))[0] == (None, 3)
    assert values(matching(left_df, right_df, ["k"])) == [("a",), ("a",)]
    assert values(excluding(left_df, right_df, ["k"])) == [(None,), ("b",)]


def test_merge_lookup_tables_prefers_primary_value_even_if_empty(spark):
    primary_df = create_df(
        spark, "id int, title string", [(1, ""), (2, None), (3, "own")]
    )
    secondary_df = create_df(
        spark, "id int, title string", [(1, "x"), (1, "y"), (2, "z"), (4, "new")]
    )
    merged_df = merge_lookup_tables(primary_df, secondary_df, ["id"])
    assert values(merged_df) == [(1, "", 2), (2, "z", 1), (3, "own", 1), (4, "new", 1)]


def test_repeat_rows_distributes_copies_across_partitions(spark):
    df = create_df(spark, "k int, n bigint", [(1, 1), (2, 10), (3, 1001), (4, 0)])
    repeated = values(
        repeat_rows(df, "n", chunk=10).withColumn("task", F.spark_partition_id())
    )
    assert Counter(k for k, _ in repeated) == {1: 1, 2: 10, 3: 1001}
    assert (
        len({partition_id for k, partition_id in repeated if k == 3})
        == spark.sparkContext.defaultParallelism
    )


def test_ordinals_follow_sort_order_without_gaps(spark, chance):
    rows = [(chance.choice([None, 5, 5, chance.randrange(99)]), n) for n in range(2000)]
    numbered_df = with_ordinal(
        create_df(spark, "k int, n int", rows), "place", ["k", "n"]
    )
    assert [ordinal for *_, ordinal in values(numbered_df)] == list(range(1, 2001))


def test_running_totals_span_range_partitions_of_skewed_group(spark, chance):
    keys = ["hot", "hot", "hot", None, "a", "z"]
    rows = [
        (chance.choice(keys), n, chance.choice([None, -2, 0, 7])) for n in range(1500)
    ]
    totals, expected = Counter(), []
    for key, n, amount in rows:
        totals[key] += amount or 0
        expected.append((n, totals[key]))
    df = create_df(spark, "k string, n int, v int", rows)
    result_df = with_running_total(df, "sum", F.col("v"), ["k"], ["n"])
    assert values(result_df, "n", "sum") == expected


@pytest.mark.parametrize("change_rate", [0.01, 0.5])
def test_value_periods_merge_across_hour_boundaries(spark, chance, change_rate):
    readings, expected = [], []
    for key, count in enumerate([900, 40, 1]):
        value, series = 0, []
        for n in sorted(chance.sample(range(1500), count)):
            value = chance.randrange(3) if chance.random() < change_rate else value
            series.append((key, timestamp_at_minute(n), value))
        runs = [list(run) for _, run in groupby(series, key=lambda reading: reading[2])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][1], end, run[0][2], len(run))
            for run, end in zip(runs, end_times)
        ]
        readings += series
    df = create_df(spark, "k int, t timestamp_ntz, v int", readings)
    assert values(value_periods(df, ["k"], "t", "v")) == expected


def test_asof_join_matches_latest_change_at_or_before_event(spark, chance):
    changes = [
        (k, timestamp_at_minute(n), n)
        for k in (1, 2)
        for n in chance.sample(range(100, 900), 90 // k**4)
    ]
    events = [
        (
            n,
            chance.choice([1, 1, 2, 3, None]),
            timestamp_at_minute(chance.randrange(999)),
        )
        for n in range(800)
    ]
    expected = [
        (
            n,
            max(
                (v for key, changed_at, v in changes if key == k and changed_at <= t),
                default=None,
            ),
        )
        for n, k, t in events
    ]
    joined_df = asof_join(
        create_df(spark, "n int, k int, t timestamp_ntz", events),
        create_df(spark, "k int, t timestamp_ntz, v int", changes),
        ["k"],
        "t",
        "v",
    )
    assert values(joined_df, "n", "v") == expected


def test_replace_by_key_sets_removes_key_combinations_missing_from_batch(spark):
    schema = "run int, item string, day int"
    stored_df = create_df(
        spark,
        schema,
        [(0, "A", 1), (0, "A", 2), (0, "C", 1), (0, " ", 1), (0, "A", None)],
    )
    batch = [(1, " ", 1), (1, "A", None), (1, "A", 1), (1, "B", 2)]
    result_df = history.replace_by_key_sets(
        create_df(spark, schema, batch), "run", ["item", "day"], stored_df
    )
    assert values(history.get_current_rows(result_df)) == [
        (0, " ", 1),
        (0, "A", None),
        (0, "C", 1),
        *batch,
    ]


def test_replace_by_key_sets_requires_all_keys_in_same_later_batch(spark):
    rows = [(1, "A", 1), (2, "A", 2), (3, "B", 1), (4, "A", 3), (4, "C", 2)]
    batches_df = create_df(spark, "run int, item string, day int", rows)
    result_df = history.replace_by_key_sets(batches_df, "run", ["item", "day"])
    assert values(result_df.filter("removed_by IS NOT NULL"), "run", "removed_by") == [
        (2, 4)
    ]


def test_retention_keeps_midnight_cutoff_and_null_timestamps(spark):
    timestamps = [None, datetime(2025, 1, 9, 23, 59), datetime(2025, 1, 10)]
    batch_df = create_df(
        spark, "day date, t timestamp_ntz", [(date(2025, 1, 20), t) for t in timestamps]
    )
    retained_df = history.get_current_rows(
        history.append_with_retention(batch_df, "day", "t", 10)
    )
    assert values(retained_df, "t") == [(None,), (datetime(2025, 1, 10),)]


def test_upsert_overwrites_with_nulls_and_preserves_other_columns(spark):
    stored_df = create_df(
        spark, "k string, id int, x int, y int", [("both", 7, 1, 2), ("old", 8, 3, 4)]
    )
    batch_df = create_df(
        spark,
        "k string, id int, x int, extra int",
        [("both", 0, None, 0), ("new", 0, 5, 0)],
    )
    upserted_df = upsert(stored_df, batch_df, ["k"])
    assert values(upserted_df) == [
        ("both", 7, None, 2, "updated"),
        ("new", None, 5, None, "inserted"),
        ("old", 8, 3, 4, "kept"),
    ]
    replayed_df = upsert(upserted_df.drop("action"), batch_df, ["k"])
    assert values(replayed_df.drop("action")) == values(upserted_df.drop("action"))


def test_find_duplicate_keys_ignores_keys_containing_nulls(spark):
    df = create_df(
        spark, "a int, b int", [(1, 1), (1, 1), (1, None), (1, None), (2, 1)]
    )
    assert values(find_duplicate_keys(df, ["a", "b"])) == [(1, 1, 2)]


def test_with_json_parses_only_complete_valid_documents(spark):
    # Intentionally invalid inputs.
    invalid = [
        '{"a": 1, "b": [',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1},"x":1',
        '{"a": 1},"whole":true}',
        '{"a": 1}]',
        '{"a": 1},{"a": 2}',
        "{'a': 1}",
        '{"a": NaN}',
        "[]",
        "",
        None,
    ]
    valid = [' {"a": 1, "b": [2]}\n', '{"b": {}, "a": 3}']
    df = create_df(spark, "n int, text string", enumerate(valid + invalid))
    parsed_df = with_json(df, "doc", "text", "struct<a bigint, b array<bigint>>")
    documents = [doc for _, doc in values(parsed_df, "n", "doc")]
    assert documents == [{"a": 1, "b": [2]}, {"a": 3, "b": None}] + [None] * len(
        invalid
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_of_long_chains_stars_and_cycles(spark, chance, shuffled):
    nodes = chance.sample(range(700), 700) if shuffled else list(range(700))
    chain = nodes[:400]
    star = nodes[400:650]
    cycle = nodes[650:]
    edges = [*zip(chain, chain[1:]), *((star[-1], node) for node in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1])] * 2
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node > min(component)
    ]
    assert values(
        connected_components(create_df(spark, "a int, b int", edges))
    ) == sorted(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(60_000).selectExpr(
        "id < 10000 AS member", "concat('device-', id) AS name"
    )
    probed_df = with_membership(
        ids_df, "found", "name", build_bloom_filter(ids_df.filter("member"), "name")
    )
    hit_rates = dict(
        values(probed_df.groupBy("member").agg(F.avg(F.col("found").cast("int"))))
    )
    assert hit_rates[True] == 1 and hit_rates[False] < 0.005


def test_frequent_values_finds_heavy_hitter_in_long_tailed_data(spark):
    value_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS v"
    )
    df = spark.range(200_000).selectExpr("'all' AS k", value_expr)
    [(_, frequent_value, estimate, total)] = values(
        frequent_values(df, ["k"], "v", 0.01)
    )
    assert (frequent_value, total) == (-1, 200_000) and abs(estimate - 2000) <= 500


def test_quantiles_of_large_and_single_row_groups(spark):
    df = spark.range(300_001).selectExpr("if(id = 0, NULL, 'large') AS k", "id AS v")
    single_row_group, large_group = values(
        quantiles(df, ["k"], "v", {"low": 0.05, "middle": 0.5})
    )
    assert single_row_group == (None, 1, 0, 0)
    assert large_group[1:] == (
        300_000,
        pytest.approx(15_000, abs=1500),
        pytest.approx(150_000, abs=1500),
    )
