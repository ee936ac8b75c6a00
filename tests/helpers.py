"""Helpers for writing test input and comparing results regardless of row order."""

import csv
import math
import os
import time
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyshelf.plans.expected_sql import expected_sql
from tallyshelf.sinks.reports import latest_version_path
from tallyshelf.sources.tables import SCHEMAS

EXPECTED_SQL = expected_sql()


def get_sample_data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


class LandingZone:
    """An input data directory where each call to :meth:`add` writes a new Parquet file."""

    def __init__(self, root_dir: Path):
        self.dir = str(root_dir)
        self._clock = time.time() - 3600
        for table in SCHEMAS:
            (root_dir / f"{table}.parquet").mkdir(parents=True)

    def add(self, table: str, rows: list[dict]) -> None:
        """Append rows to the table as a new file. Omitted columns are null."""
        self._clock += 1
        path = f"{self.dir}/{table}.parquet/{self._clock:.0f}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, ddl_to_arrow_schema(SCHEMAS[table])), path
        )
        os.utime(path, (self._clock, self._clock))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_df(spark, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = ddl_to_arrow_schema(ddl)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table, ddl)


def read_landed_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = [path] if path.is_file() else list(path.glob("*.parquet"))
            if files:
                conn.read_parquet(list(map(str, files))).create_view(table)
            else:
                conn.register(table, ddl_to_arrow_schema(SCHEMAS[table]).empty_table())
        return conn.sql(sql).to_arrow_table()


def query_expected_rows(data_dir: str, query_name: str) -> list[dict]:
    return run_sql(data_dir, EXPECTED_SQL[query_name]).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order, nulls first."""
    selected = df.select(*columns) if columns else df
    rows = (tuple(row.values()) for row in collect_rows(selected))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_report_rows(spark, report_dir: str, subdir: str) -> list[dict]:
    """Read the latest version of a published report with a standard CSV reader."""
    rows = []
    for path in sorted(
        Path(latest_version_path(spark, report_dir), subdir).glob("*.csv")
    ):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def assert_same_rows(result: DataFrame, expected: list[dict]) -> None:
    """Assert multiset equality on the result's columns, tolerating float summation error."""

    def project_and_sort(rows: list[dict]) -> list[list]:
        projected = [[row[name] for name in result.columns] for row in rows]
        return sorted(projected, key=_sort_key)

    actual = collect_rows(result)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(project_and_sort(actual), project_and_sort(expected)):
        assert all(map(_values_equal, got, wanted)), f"\n   got {got}\nwanted {wanted}"


@contextmanager
def settings(spark, changed: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _sort_key(row: list) -> tuple:
    """Sort by non-float values, then rounded floats, with exact floats as the final tiebreaker."""
    floats = [value for value in row if isinstance(value, float)]
    masked_row = [0.0 if isinstance(value, float) else value for value in row]
    return repr(masked_row), [round(value, 3) for value in floats], floats


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
