"""Streaming ingestion of conversions, fraud records and emailed reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.operators.columns import union_all
from tallyshelf.operators.joins import matching
from tallyshelf.plans.attribution.fraud_filter import RETENTION_DAYS
from tallyshelf.plans.attribution.loads import CLEAN_CONVERSIONS, filter_pending_days
from tallyshelf.plans.attribution.mailbox import (
    REGISTER_COLUMNS,
    SKIPPED_FILES,
    get_latest_files,
    read_mail_files,
    build_register_entries,
    get_skipped_files,
)
from tallyshelf.session import checkpoint
from tallyshelf.sinks.tables import Load, Table
from tallyshelf.sinks.warehouse import Warehouse
from tallyshelf.sources.mail import FILE_KEY, explode_csv_records
from tallyshelf.sources.tables import read_table, stream_table
from tallyshelf.streaming.runner import run_deliveries, run_increments

FILE_REGISTER = Table(
    "file_register",
    """mail_date date, dataset string, feed string, received_at timestamp_ntz, message_id string,
    position int, member_no int, records bigint, replaced bigint""",
    by_day="mail_date",
)
FILE_RECORDS = Table(
    "file_records",
    """mail_date date, message_id string, position int, member_no int, row_no int,
    file_name string, header array<string>, cells array<string>""",
    by_day="mail_date",
)


def stream_fraud_filter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    retention_days: int = RETENTION_DAYS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Filter fraud from new feed dates, keeping clean conversions and the blocklist in sync.

    Late-arriving conversions are still stored, and late-arriving fraud records still retract stored
    conversions. Expiry is based on feed dates, never on wall-clock time.
    """
    warehouse = Warehouse(spark, out_dir, "conversions", publish_each=False)
    warehouse.hold_to(retention_days=retention_days)
    stream = stream_table(spark, data_dir, "attribution_rows", files_per_batch)
    read_source = partial(read_table, spark, data_dir, "attribution_rows")
    load_days = partial(filter_pending_days, retention_days=retention_days)
    run_deliveries(stream, read_source, "feed_date", warehouse, load_days)
    return warehouse.read(CLEAN_CONVERSIONS)


def stream_mail_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Decode new email messages and store the latest file per day and dataset, with its records.

    Messages may land out of order: the latest file is chosen by received time, not ingestion time.
    """
    warehouse = Warehouse(spark, out_dir, "mail_intake")
    messages = stream_table(spark, data_dir, "mail_messages", files_per_batch)
    run_increments(messages, warehouse, _ingest_mail)
    return warehouse.read(FILE_REGISTER).select(*REGISTER_COLUMNS)


def _ingest_mail(warehouse: Warehouse, load: Load, messages: DataFrame) -> None:
    files = checkpoint(read_mail_files(messages))
    incoming = build_register_entries(files)
    existing = warehouse.read(FILE_REGISTER, parts_of=incoming)
    register = checkpoint(get_latest_files(union_all(existing, incoming)))
    records = union_all(
        warehouse.read(FILE_RECORDS, parts_of=incoming), explode_csv_records(files)
    )
    load.replace(FILE_REGISTER, register)
    load.replace(FILE_RECORDS, matching(records, register, FILE_KEY), parts_of=register)
    load.append(SKIPPED_FILES, get_skipped_files(files))
