"""Test loading tables with different delete keys from batches that are parsed only once."""

from datetime import date

from tallyshelf.jobs import JOBS
from tallyshelf.plans.keyed_loads import Target, load_targets
from tallyshelf.sinks.tables import Table
from tallyshelf.sinks.warehouse import Warehouse
from tests.helpers import create_df, values

READINGS_TABLE = Table("readings", "day date, reading bigint")


def test_parses_once_and_loads_only_pending_batches_per_target(spark, out_dir):
    readings = [(date(2025, 3, day), day) for day in (1, 2, 3, 4)]
    source_df = create_df(spark, READINGS_TABLE.columns, readings)
    parse_calls = []

    def parse(df):
        parse_calls.append([reading for (reading,) in values(df, "reading")])
        return [df]

    def write_batches(target, batch_dates, df):
        with target.warehouse.load(batch_dates) as load:
            load.append(READINGS_TABLE, df, "day")

    def run_load(*jobs: str, through: date | None = None) -> list[list[tuple]]:
        targets = [Target(Warehouse(spark, out_dir, job), ["day"]) for job in jobs]
        load_targets(targets, source_df, "day", parse, write_batches, through=through)
        return [values(target.warehouse.read(READINGS_TABLE)) for target in targets]

    assert run_load("ahead", "behind", through=date(2025, 3, 1)) == [readings[:1]] * 2
    assert run_load("ahead", through=date(2025, 3, 3)) == [readings[:3]]
    assert run_load("ahead", "behind") == [readings] * 2
    assert run_load("ahead", "behind") == [readings] * 2
    assert parse_calls == [[1], [2, 3], [2, 3, 4]]
