"""Ingest attribution feeds from email attachments."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyshelf.functions.literals import constant_array
from tallyshelf.functions.text import empty_to_null
from tallyshelf.operators.columns import union_all
from tallyshelf.operators.grouping import last_per_key
from tallyshelf.operators.joins import lookup
from tallyshelf.plans.attribution.fraud_filter import RETENTION_DAYS
from tallyshelf.plans.attribution.loads import CLEAN_CONVERSIONS, apply_fraud_filter
from tallyshelf.plans.attribution.routes import LOOSE_ROUTES, STRICT_ROUTES, route
from tallyshelf.session import checkpoint, output_folder
from tallyshelf.sinks.reports import publish_table
from tallyshelf.sinks.tables import Table
from tallyshelf.sinks.warehouse import Warehouse
from tallyshelf.sources.mail import (
    FILE_KEY,
    FILE_ORDER,
    explode_csv_records,
    list_attachments,
    read_csv_files,
)
from tallyshelf.sources.sheets import header_positions, get_cell
from tallyshelf.sources.tables import read_table

SKIPPED_FILES = Table(
    "skipped_files",
    """mail_date date, message_id string, position int, member_no int, file_name string,
    problem string""",
)

REGISTER_COLUMNS = ("mail_date", "dataset", "feed", *FILE_KEY, "records", "replaced")

# The columns that are read from feed files; any others are ignored.
_FEED_FIELDS = """
    appsflyer_id event_name event_time_dt install_time_dt attributed_touch_time
    attributed_touch_type app_id media_source country_code campaign_id campaign agency af_siteid
    af_adset_id af_adset install_time blocked_reason blocked_sub_reason fraud_reason
    fraud_sub_reason""".split()


def mail_conversions_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    mail_date: date | None = None,
    retention_days: int = RETENTION_DAYS,
    routes: Mapping[str, str] = STRICT_ROUTES,
) -> DataFrame:
    """Load mail received up to ``mail_date`` into a table of fraud-free activations.

    ``routes`` maps file name patterns, with ``*`` as a wildcard, to feeds. Each day's latest feed
    files go through the same fraud filter as landed feeds. Unreadable messages and attachments
    are recorded with the reason. A day is reprocessed if more mail arrives for it.
    """
    warehouse = Warehouse(spark, out_dir, "mail_conversions", publish_each=False)
    warehouse.hold_to(retention_days=retention_days, routes=dict(routes))
    messages = read_table(spark, data_dir, "mail_messages")
    messages = messages.withColumn("mail_date", F.to_date("received_at"))
    pending_dates, messages = warehouse.pending(messages, "mail_date", mail_date)
    if pending_dates:
        files = checkpoint(read_mail_files(messages))
        with warehouse.load(pending_dates) as load:
            feeds = checkpoint(_extract_feed_rows(files, routes))
            apply_fraud_filter(warehouse, load, feeds, retention_days)
            load.append(SKIPPED_FILES, get_skipped_files(files), "mail_date")
    return warehouse.read(CLEAN_CONVERSIONS)


def newest_messages(
    spark: SparkSession, data_dir: str, *, count: int = 50
) -> DataFrame:
    """Return the ``count`` most recent messages, ranked newest first."""
    newest_first = [F.desc("received_at"), "message_id"]
    attachment_count = F.zeroifnull(F.array_size("attachments.attachment_id")).alias(
        "attachment_count"
    )
    messages = read_table(spark, data_dir, "mail_messages")
    messages = messages.select("message_id", "received_at", attachment_count)
    latest = messages.orderBy(newest_first).limit(count)
    rank = F.row_number().over(Window.orderBy(newest_first))
    return latest.select(
        "message_id", rank.alias("place"), "received_at", "attachment_count"
    )


def mail_attachment_list(
    spark: SparkSession, data_dir: str, *, name_filter: str | None = None
) -> DataFrame:
    """List attachments in read order, optionally only those whose name contains ``name_filter``."""
    messages = read_table(spark, data_dir, "mail_messages").select(
        "message_id", "payload"
    )
    return list_attachments(messages, name_filter)


def mail_csv_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    name_filter: str | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Return all records from plain or zipped CSV attachments. Write skipped files to a table."""
    messages = read_table(spark, data_dir, "mail_messages")
    files = checkpoint(
        read_mail_files(messages, name_filter=name_filter, encoding=encoding)
    )
    publish_table(
        get_skipped_files(files), output_folder(spark, out_dir, "mail_skipped_files")
    )
    return explode_csv_records(files).select(
        *FILE_KEY, "row_no", "file_name", "header", "cells"
    )


def mail_skipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unreadable messages, attachments and archive members so they can be requested again."""
    return get_skipped_files(
        read_mail_files(
            read_table(spark, data_dir, "mail_messages"), with_records=False
        )
    )


def mail_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest file per mail date and dataset, with the number of files it replaced.

    A file resent under the same name fully replaces the earlier version, provided the new file
    is readable.
    """
    files = read_mail_files(
        read_table(spark, data_dir, "mail_messages"), with_records=False
    )
    return get_latest_files(build_register_entries(files)).select(*REGISTER_COLUMNS)


def mail_feed_arrivals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    routes: Mapping[str, str] = LOOSE_ROUTES,
) -> DataFrame:
    """Report each feed's arrival status (ok, empty or missing) per mail date and app.

    ``routes`` maps file name patterns to feeds; the first ``*`` captures the app.
    ``unloaded_records`` counts the records that the mail load misses with its default routes.
    Files that match no route are written to a separate table.
    """
    messages = read_table(spark, data_dir, "mail_messages")
    files = get_latest_files(
        build_register_entries(read_mail_files(messages, with_records=False))
    )
    files = checkpoint(files.withColumn("route", route(F.col("dataset"), routes)))
    unrouted = files.filter("route IS NULL").select(*REGISTER_COLUMNS).drop("feed")
    publish_table(unrouted, output_folder(spark, out_dir, "mail_unrouted_files"))

    unloaded_sql = "if(feed IS NULL, records, 0) AS unloaded"
    received = files.filter("route IS NOT NULL")
    received = received.selectExpr(
        "mail_date", "route.app", "route.feed", "records", unloaded_sql
    )
    mail_dates = [
        day for (day,) in messages.select(F.to_date("received_at")).distinct().collect()
    ]
    feed_names = sorted(set(routes.values()))
    expected = received.select("app").distinct()
    expected = expected.withColumn(
        "mail_date", F.explode(constant_array(mail_dates, "date"))
    )
    expected = expected.withColumn(
        "feed", F.explode(constant_array(feed_names, "string"))
    )
    file_count = F.count("records")
    record_count = F.zeroifnull(F.sum("records"))
    status = (
        F.when(file_count == 0, "missing")
        .when(record_count == 0, "empty")
        .otherwise("ok")
    )
    return (
        union_all(expected, received)
        .groupBy("mail_date", "app", "feed")
        .agg(
            status.alias("status"),
            file_count.alias("files"),
            record_count.alias("records"),
            F.zeroifnull(F.sum("unloaded")).alias("unloaded_records"),
        )
    )


def read_mail_files(messages: DataFrame, **options) -> DataFrame:
    """Read attachments with :func:`read_csv_files`, passing ``options``, and add ``mail_date``."""
    messages = messages.select("message_id", "received_at", "payload", "attachments")
    return read_csv_files(messages, **options).withColumn(
        "mail_date", F.to_date("received_at")
    )


def get_skipped_files(files: DataFrame) -> DataFrame:
    return files.filter("problem IS NOT NULL").select(*SKIPPED_FILES.schema.names)


def build_register_entries(
    files: DataFrame, routes: Mapping[str, str] = STRICT_ROUTES
) -> DataFrame:
    """Build one entry per readable file, with its dataset (name without ``.csv``) and feed."""
    dataset = F.expr("left(file_name, length(file_name) - length('.csv'))")
    return files.filter("records_before = 0").select(
        "mail_date",
        dataset.alias("dataset"),
        route(dataset, routes).feed.alias("feed"),
        *FILE_ORDER,
        F.col("record_count").alias("records"),
        F.lit(0).cast("bigint").alias("replaced"),
    )


def get_latest_files(entries: DataFrame) -> DataFrame:
    """Return the latest entry per mail date and dataset. The input may include earlier results."""
    replaced_count = F.sum(F.col("replaced") + 1) - 1
    return last_per_key(
        entries, ["mail_date", "dataset"], FILE_ORDER, replaced=replaced_count
    )


def _extract_feed_rows(files: DataFrame, routes: Mapping[str, str]) -> DataFrame:
    """Extract feed rows from each day's latest feed files, resolving columns by header name.

    For files without an event time column, ``dated_by`` falls back to the install time.
    """
    latest_files = get_latest_files(build_register_entries(files, routes)).filter(
        "feed IS NOT NULL"
    )
    files = lookup(
        files, latest_files.select(*FILE_KEY, "feed"), FILE_KEY, "inner"
    ).withColumns(
        {
            "positions": header_positions("header", _FEED_FIELDS),
            "has_event_times": F.array_contains("header", "event_time_dt"),
        }
    )
    rows = files.select("*", F.posexplode("records").alias("index", "cells")).select(
        "feed",
        F.col("mail_date").alias("feed_date"),
        F.struct(*FILE_ORDER, F.expr("records_before + index AS index")).alias(
            "row_id"
        ),
        "has_event_times",
        *(
            empty_to_null(get_cell(index)).alias(name)
            for index, name in enumerate(_FEED_FIELDS)
        ),
    )
    return rows.withColumn(
        "dated_by", F.expr("if(has_event_times, event_time_dt, install_time_dt)")
    )
