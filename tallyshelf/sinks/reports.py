"""Publish reports, result tables and models that are fully replaced on each run.

Each run writes a new version alongside earlier ones and adds a completion marker last. Readers
use the latest complete version, so a failed or repeated run never exposes partial output.
"""

import json
import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, FractionalType

from tallyshelf.functions.numbers import plain_decimal
from tallyshelf.session import concurrently
from tallyshelf.sinks.files import Folder
from tallyshelf.sources.csv_files import CSV_DIALECT

log = logging.getLogger(__name__)

# Placeholder for null values in reports.
NULL_TEXT = "NaN"

_COMPLETE_MARKER = "_COMPLETE"


@contextmanager
def new_edition(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new version path and mark it complete if the block exits without error."""
    version_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    yield f"{folder}/{version_id}"
    Folder(spark, folder).create(f"{version_id}/{_COMPLETE_MARKER}")


def latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete version."""
    marker = Folder(spark, folder).find_last(f"*/{_COMPLETE_MARKER}")
    if marker is None:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return f"{folder}/{marker.split('/')[0]}"


def publish_report(
    spark: SparkSession, folder: str, sections: Mapping[str, DataFrame]
) -> None:
    """Atomically publish a new report version with one CSV directory per named section."""
    with new_edition(spark, folder) as version_path:
        writes = (
            partial(write_csv, rows, f"{version_path}/{name}", null_text=NULL_TEXT)
            for name, rows in sections.items()
        )
        concurrently(spark, writes)


def publish_table(rows: DataFrame, folder: str) -> DataFrame:
    """Publish a new version of a Parquet table and read it back."""
    with new_edition(rows.sparkSession, folder) as version_path:
        return write_table(rows, version_path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_metrics(
    spark: SparkSession, path: str, metrics: Mapping[str, float | None]
) -> None:
    """Log evaluation metrics and save them as JSON alongside the model."""
    log.info("%s: %s", path, metrics)
    Folder(spark, path).create("metrics.json", json.dumps(metrics))


def write_csv(
    rows: DataFrame, path: str, *, null_text: str = "", encoding: str = "UTF-8"
) -> None:
    """Write a new CSV directory with headers, untrimmed strings and nested columns as JSON."""
    nested = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, AtomicType)
    ]
    rows.withColumns({name: F.to_json(name) for name in nested}).write.options(
        **CSV_DIALECT
    ).csv(
        path,
        encoding=encoding,
        nullValue=null_text,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def format_display_columns(rows: DataFrame, headers: Mapping[str, str]) -> list[Column]:
    """Format the columns in ``headers`` as display strings, aliased to their titles."""

    def format_column(name: str) -> Column:
        data_type = rows.schema[name].dataType
        if isinstance(data_type, FractionalType):
            return plain_decimal(name)
        return (
            F.col(name).cast("string")
            if isinstance(data_type, AtomicType)
            else F.to_json(name)
        )

    null_text = F.lit(NULL_TEXT)
    return [
        F.coalesce(format_column(name), null_text).alias(title)
        for name, title in headers.items()
    ]


def column_widths(report: DataFrame) -> DataFrame:
    """Return the maximum character length of each string and bigint column, header included."""
    names = [
        name for name, data_type in report.dtypes if data_type in ("string", "bigint")
    ]

    def max_width(name: str) -> Column:
        display_value = F.coalesce(F.col(name).cast("string"), F.lit(NULL_TEXT))
        return F.greatest(F.max(F.length(display_value)), F.lit(len(name))).alias(name)

    return report.agg(*map(max_width, names)).unpivot([], names, "column_name", "width")
