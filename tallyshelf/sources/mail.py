"""Extract attachments, plain or zipped CSV files, and CSV records from landed email messages."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tallyshelf.functions.text import decode_base64url
from tallyshelf.operators.partitioning import repartition_small_scan
from tallyshelf.sources.mail_parts import extract_attachments, extract_csv_files
from tallyshelf.sources.unpack import in_chunks, record_size

# A file's unique key, and the sort columns that define arrival order.
FILE_KEY = ("message_id", "position", "member_no")
FILE_ORDER = ("received_at", *FILE_KEY)

_PARTS_SCHEMA = """array<struct<
    position int, depth int, path string, filename string, attachment_id string>>"""
_CHUNKS_SCHEMA = """received_at timestamp_ntz, message_id string, position int, member_no int,
    file_name string, problem string, header array<string>, record_count bigint,
    records_before int, records array<array<string>>"""

# Approximate size of a chunk row, excluding its records.
_SUMMARY_BYTES = 1000


def list_attachments(messages: DataFrame, name_filter: str | None = None) -> DataFrame:
    """Return one row per message part that has a file name and an attachment ID.

    Parts may be nested to any depth. ``position`` numbers a message's attachments in depth-first
    order, and ``path`` holds the child indexes leading to each. ``name_filter`` is a
    case-insensitive substring filter on file names and does not affect numbering. The other message
    columns are passed through.
    """
    parts_type = to_arrow_type(DataType.fromDDL(_PARTS_SCHEMA))

    @F.arrow_udf(_PARTS_SCHEMA)
    def parse_payloads(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [extract_attachments(payload.as_py()) for payload in payloads], parts_type
        )

    other_columns = [name for name in messages.columns if name != "payload"]
    df = repartition_small_scan(messages).select(
        *other_columns, F.inline(parse_payloads("payload"))
    )
    if name_filter:
        df = df.where(F.lower("filename").contains(name_filter.lower()))
    return df


def read_csv_files(
    messages: DataFrame,
    name_filter: str | None = None,
    encoding: str = "utf-8",
    *,
    with_records: bool = True,
) -> DataFrame:
    """Read each CSV file, plain (``member_no`` 0) or zipped, with ``header`` and ``record_count``.

    Each file produces one row per megabyte of ``records``, the first with ``records_before`` 0.
    If ``with_records`` is false, only that first row is returned. Input that cannot be fully read
    produces a single row with a ``problem`` code instead of failing the job. Message-level errors
    are reported at ``position`` 0.
    """
    schema = to_arrow_schema(DataType.fromDDL(_CHUNKS_SCHEMA))
    options = (name_filter or "", encoding, with_records)

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            message = row.as_py()
            for chunk in extract_csv_files(
                message.pop("payload"), message.pop("sent") or [], *options
            ):
                yield message | chunk

    def estimate_size(chunk: dict) -> int:
        return _SUMMARY_BYTES + sum(map(record_size, chunk.get("records", ())))

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in in_chunks(iter_chunks(batches), estimate_size):
            yield pa.RecordBatch.from_pylist(chunks, schema)

    decoded = F.transform(
        "attachments",
        lambda attachment: F.struct(
            attachment.attachment_id.alias("attachment_id"),
            attachment.data.isNotNull().alias("has_data"),
            decode_base64url(attachment.data).alias("content"),
        ),
    )
    messages = repartition_small_scan(messages).select(
        "received_at", "message_id", "payload", decoded.alias("sent")
    )
    return messages.mapInArrow(unpack_batches, _CHUNKS_SCHEMA)


def explode_csv_records(files: DataFrame) -> DataFrame:
    """Explode readable files into one row per record, with a 1-based ``row_no`` and ``cells``.

    ``cells`` is padded or truncated to the header length. Empty and missing values become null.
    """
    df = files.select("*", F.posexplode("records").alias("n", "record"))
    cells = F.expr("transform(header, (entry, i) -> nullif(get(record, i), ''))")
    df = df.withColumns({"row_no": F.expr("records_before + n + 1"), "cells": cells})
    return df.drop(
        "problem", "record_count", "records_before", "records", "n", "record"
    )
