"""Tests for warehouse tables and published reports under failures and reruns."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyshelf.operators.history import append_with_retention, replace_by_key
from tallyshelf.operators.keys import DataError
from tallyshelf.session import checkpoint
from tallyshelf.sinks.reports import latest_version_path, publish_report
from tallyshelf.sinks.tables import LOAD_LOG, Table
from tallyshelf.sinks.warehouse import Warehouse
from tests.helpers import create_df, read_report_rows, values

MON, TUE, WED = (date(2025, 3, day) for day in (24, 25, 26))
FACTS_TABLE = Table(
    "facts", "run int, day date, k string", by_day="day", unique=["day", "k"]
)
NOTES_TABLE = Table("notes", "run int, note string")


def load_facts(
    warehouse: Warehouse, rows: list[tuple], through: int | None = None
) -> None:
    runs, rows = warehouse.pending(
        create_df(warehouse.spark, FACTS_TABLE.columns, rows), "run", through
    )
    if runs:
        history = replace_by_key(
            rows, "run", ["day", "k"], warehouse.read(FACTS_TABLE, parts_of=rows)
        )
        with warehouse.load(runs) as load:
            load.apply(FACTS_TABLE, checkpoint(history))


def test_load_rewrites_only_affected_partitions(spark, out_dir):
    warehouse = Warehouse(spark, out_dir, "job")
    load_facts(warehouse, [(1, MON, "a"), (1, TUE, "a"), (1, TUE, "b"), (1, None, "a")])
    files_before = set(warehouse.read(FACTS_TABLE).inputFiles())
    load_facts(warehouse, [(2, TUE, "a")])

    stored_df = Warehouse(spark, out_dir, "job").read(FACTS_TABLE)
    assert values(stored_df) == [
        (1, None, "a"),
        (1, MON, "a"),
        (1, TUE, "b"),
        (2, TUE, "a"),
    ]
    assert all(str(TUE) in file for file in files_before ^ set(stored_df.inputFiles()))


@pytest.mark.parametrize("publish_each", [True, False])
def test_insert_only_load_does_not_rewrite_partition(spark, out_dir, publish_each):
    warehouse = Warehouse(spark, out_dir, "job", publish_each=publish_each)
    rows = [(1, MON, "a"), (2, MON, "b"), (3, MON, "c"), (4, MON, "d")]
    load_facts(warehouse, rows[:2])
    load_facts(warehouse, rows)
    written_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{out_dir}/job/facts"
    )
    assert values(written_df) == values(warehouse.read(FACTS_TABLE)) == rows


def test_backfill_publishes_and_logs_every_batch(spark, out_dir):
    warehouse = Warehouse(spark, out_dir, "job")
    load_facts(
        warehouse,
        [(1, MON, "a"), (1, TUE, "b"), (2, MON, "a"), (3, TUE, "b"), (3, WED, "c")],
    )
    assert values(warehouse.read(FACTS_TABLE, after=1), "run", "k") == [
        (1, "a"),
        (1, "b"),
    ]
    assert values(warehouse.read(FACTS_TABLE, after=2), "run", "k") == [
        (1, "b"),
        (2, "a"),
    ]
    assert values(warehouse.read(LOAD_LOG).drop("target")) == [
        ("1", 0, 0, 2, 2),
        ("2", 2, 1, 1, 2),
        ("3", 2, 1, 2, 3),
    ]


def test_partition_is_dropped_when_all_rows_expire(spark, out_dir):
    table = Table("recent", "day date, seen date", by_day="seen")
    warehouse = Warehouse(spark, out_dir, "job")
    for day in (MON, WED):
        batch_df = create_df(spark, table.columns, [(day, day)])
        history = append_with_retention(
            batch_df, "day", "seen", 1, warehouse.read(table)
        )
        with warehouse.load([day]) as load:
            load.apply(table, checkpoint(history))
    assert values(warehouse.read(table)) == [(WED, WED)]


def test_rerunning_unchanged_batch_writes_no_files(spark, out_dir):
    load_facts(Warehouse(spark, out_dir, "job"), [(1, MON, "a")])
    files_before = set(Path(out_dir).rglob("*"))
    load_facts(Warehouse(spark, out_dir, "job"), [(1, MON, "a")])
    assert set(Path(out_dir).rglob("*")) == files_before


@pytest.mark.parametrize("publish_each", [True, False])
def test_late_arriving_rows_trigger_reload_from_affected_batch(
    spark, out_dir, publish_each
):
    def load_and_read(rows: list[tuple]) -> list[tuple]:
        warehouse = Warehouse(spark, out_dir, "job", publish_each=publish_each)
        load_facts(warehouse, rows)
        assert warehouse.read(LOAD_LOG).count() == len({run for run, *_ in rows})
        return values(warehouse.read(FACTS_TABLE), "run", "k")

    source_rows = [(1, MON, "a"), (3, MON, "b")]
    assert load_and_read(source_rows) == [(1, "a"), (3, "b")]
    source_rows += [(2, MON, "a"), (2, MON, "b")]
    assert load_and_read(source_rows) == [(2, "a"), (3, "b")]
    source_rows += [(2, TUE, "c")]
    assert load_and_read(source_rows) == [(2, "a"), (2, "c"), (3, "b")]
    with pytest.raises(DataError, match="cannot be reloaded"):
        load_and_read([(1, MON, "a"), (1, WED, "d")])


def test_reloading_earlier_batch_replays_later_batches(spark, out_dir):
    source_rows = [(1, MON, "a"), (3, WED, "a")]
    load_facts(Warehouse(spark, out_dir, "job"), source_rows)
    source_rows += [(1, MON, "b"), (2, TUE, "a")]
    load_facts(
        Warehouse(spark, out_dir, "job"), [*source_rows, (4, WED, "a")], through=1
    )
    assert values(Warehouse(spark, out_dir, "job").read(FACTS_TABLE)) == sorted(
        source_rows
    )


def test_batch_is_reloaded_when_source_rows_change(spark, out_dir):
    load_facts(Warehouse(spark, out_dir, "job"), [(1, MON, "a"), (2, TUE, "a")])
    load_facts(Warehouse(spark, out_dir, "job"), [(1, MON, "b"), (2, TUE, "a")])
    assert values(Warehouse(spark, out_dir, "job").read(FACTS_TABLE)) == [
        (1, MON, "b"),
        (2, TUE, "a"),
    ]


def test_warehouse_rejects_changed_settings_after_load(spark, out_dir):
    warehouse = Warehouse(spark, out_dir, "job")
    warehouse.hold_to(key=("day", "k"))
    load_facts(warehouse, [(1, MON, "a")])
    Warehouse(spark, out_dir, "job").hold_to(key=["day", "k"])
    with pytest.raises(DataError, match="use another folder"):
        Warehouse(spark, out_dir, "job").hold_to(key=["k"])


def test_only_published_versions_can_be_read(spark, out_dir):
    warehouse = Warehouse(spark, out_dir, "job", publish_each=False)
    load_facts(warehouse, [(1, MON, "a"), (2, MON, "b")])
    assert warehouse.read(FACTS_TABLE, after=2).count() == 2
    for batch_id in (1, 3):
        with pytest.raises(DataError, match="No version"):
            warehouse.read(FACTS_TABLE, after=batch_id)


def test_load_is_atomic_across_tables(spark, out_dir):
    warehouse = Warehouse(spark, out_dir, "job")
    failing_df = spark.range(1).select(
        F.lit(1).alias("run"), F.raise_error("disk full").alias("note")
    )
    with pytest.raises(Exception, match="disk full"), warehouse.load([1]) as load:
        load.append(FACTS_TABLE, create_df(spark, FACTS_TABLE.columns, [(1, MON, "a")]))
        load.append(NOTES_TABLE, failing_df)

    warehouse = Warehouse(spark, out_dir, "job")
    assert not warehouse.has(1) and warehouse.read(FACTS_TABLE).isEmpty()
    load_facts(warehouse, [(1, MON, "a")])
    assert values(warehouse.read(FACTS_TABLE)) == [(1, MON, "a")]


def test_batch_with_duplicate_keys_is_not_published(spark, out_dir):
    with pytest.raises(DataError, match="not unique"):
        load_facts(Warehouse(spark, out_dir, "job"), [(1, MON, "a"), (1, MON, "a")])
    assert Warehouse(spark, out_dir, "job").read(FACTS_TABLE).isEmpty()


def test_insert_with_existing_key_is_rejected(spark, out_dir):
    warehouse = Warehouse(spark, out_dir, "job")
    load_facts(warehouse, [(1, MON, "a")])
    duplicate_df = create_df(spark, FACTS_TABLE.columns, [(2, MON, "a")])
    history = replace_by_key(duplicate_df, "run", ["run"], warehouse.read(FACTS_TABLE))
    with pytest.raises(DataError, match="not unique"), warehouse.load([2]) as load:
        load.apply(FACTS_TABLE, checkpoint(history))


@pytest.mark.parametrize("publish_each", [True, False])
def test_second_concurrent_writer_fails_to_commit(spark, out_dir, publish_each):
    first_writer, second_writer = (
        Warehouse(spark, out_dir, "job", publish_each=publish_each) for _ in range(2)
    )
    load_facts(first_writer, [(1, MON, "a")])
    with pytest.raises(FileExistsError):
        load_facts(second_writer, [(2, MON, "b"), (3, MON, "c")])
    assert values(Warehouse(spark, out_dir, "job").read(FACTS_TABLE)) == [(1, MON, "a")]


def test_failed_publish_leaves_previous_report_intact(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        latest_version_path(spark, out_dir)
    df = create_df(
        spark, "text string, n int, tags array<string>", [(' a,"b"\nc', None, ["x"])]
    )
    publish_report(spark, out_dir, {"one": df, "two": df.limit(0)})
    failing_df = df.withColumn("n", F.raise_error("disk full").cast("int"))
    with pytest.raises(Exception, match="disk full"):
        publish_report(spark, out_dir, {"one": df.limit(0), "two": failing_df})

    assert read_report_rows(spark, out_dir, "one") == [
        {"text": ' a,"b"\nc', "n": "NaN", "tags": '["x"]'}
    ]
    [header_only_file] = Path(latest_version_path(spark, out_dir), "two").glob("*.csv")
    assert header_only_file.read_text() == '"text","n","tags"\n'
