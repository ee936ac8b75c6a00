"""Test mail jobs on synthetic messages with hand-computed expected results."""

import base64
import json
from datetime import date, datetime

import pytest
from hypothesis import given, settings, strategies

from tallyshelf.jobs import JOBS
from tallyshelf.operators.keys import DataError
from tallyshelf.sinks.reports import latest_version_path
from tallyshelf.sinks.warehouse import Warehouse
from tallyshelf.sources.mail import read_csv_files
from tallyshelf.sources.mail_parts import extract_attachments
from tallyshelf.sources.tables import read_table
from tallyshelf.streaming.attribution import FILE_RECORDS
from tests.helpers import values

ACTIVATION_CSV_TEMPLATE = "appsflyer_id,event_name,event_time_dt\n{},af_realtime_activation,2025-03-30 10:00:00"


def part(filename: str) -> dict:
    return {"filename": filename, "body": {"attachmentId": filename}}


def make_message(
    message_number: int, files: dict[str, str], payload: str | None = None
) -> dict:
    return {
        "message_id": f"m{message_number}",
        "received_at": datetime(2025, 3, 31, message_number),
        "payload": payload or json.dumps({"parts": [part(name) for name in files]}),
        "attachments": [
            {"attachment_id": name, "data": base64.urlsafe_b64encode(text.encode())}
            for name, text in files.items()
        ],
    }


def test_deep_and_wide_mime_trees_are_traversed_in_preorder(spark, landing):
    deep_part = '{"parts": [' * 5000 + json.dumps(part("bottom")) + "]}" * 5000
    first_part = json.dumps(part("a") | {"parts": [part("b"), None, 5, part("c")]})
    payload = f'{{"parts": [{first_part}, {deep_part}, {json.dumps(part("z"))}]}}'
    many_files = {f"{n}.csv": f"n\n{n}" for n in range(16_000)}
    landing.add(
        "mail_messages", [make_message(1, {}, payload), make_message(2, many_files)]
    )
    attachments_df = JOBS["mail_attachment_list"](spark, landing.dir).filter(
        "message_id = 'm1'"
    )
    assert values(attachments_df, "position", "filename", "depth", "path") == [
        (1, "a", 1, "0"),
        (2, "b", 2, "0.0"),
        (3, "c", 2, "0.3"),
        (4, "bottom", 5001, "1" + ".0" * 5000),
        (5, "z", 1, "2"),
    ]
    csv_rows = values(JOBS["mail_csv_rows"](spark, landing.dir), "position", "cells")
    assert csv_rows == [(n + 1, [str(n)]) for n in range(16_000)]


@settings(max_examples=500, deadline=None, database=None)
@given(
    strategies.integers(0, 70),
    strategies.integers(0, 4),
    strategies.sampled_from([*'{}[]:,"\\ 0-.e\t\x01', "", "null", '"k":', "[]"]),
)
def test_payload_parses_iff_it_is_a_json_object(offset, delete_count, inserted_text):
    valid_payload = (
        '{"a": [1, -2.5e3, {}, [], true], "b": {"c": "x\\n\\u00e9", "": null}}'
    )
    payload = (
        valid_payload[:offset] + inserted_text + valid_payload[offset + delete_count :]
    )
    try:
        is_valid = isinstance(json.loads(payload), dict)
    except ValueError:
        is_valid = False
    assert (extract_attachments(payload) is not None) == is_valid


def test_truncated_payload_produces_reject_row(spark, landing):
    landing.add("mail_messages", [make_message(1, {"a.csv": "n\n1"}, '{"parts": [')])
    skipped_df = JOBS["mail_skipped_files"](spark, landing.dir)
    assert values(skipped_df) == [(date(2025, 3, 31), "m1", 0, 0, None, "bad_payload")]


def test_tolerates_irregular_quoting_but_skips_file_with_unclosed_quote(spark, landing):
    files = {"space.csv": 'a,b\n"x" ,2\n5",""', "open.csv": 'a,b\n1,2\n3,"x""\n'}
    landing.add("mail_messages", [make_message(1, files)])
    assert values(
        JOBS["mail_csv_rows"](spark, landing.dir), "file_name", "row_no", "cells"
    ) == [
        ("space.csv", 1, ["x ", "2"]),
        ("space.csv", 2, ['5"', None]),
    ]


def test_large_file_is_read_in_chunks_or_rejected_entirely(spark, landing):
    content = "n,text\n" + "".join(f"{n},{'x' * 90}\n" for n in range(1, 50_001))
    landing.add(
        "mail_messages",
        [make_message(1, {"whole.csv": content, "torn.csv": content + '1,"'})],
    )
    chunks_df = read_csv_files(read_table(spark, landing.dir, "mail_messages"))
    assert values(chunks_df.selectExpr("max(size(records)) < 10000")) == [(True,)]
    records_df = JOBS["mail_csv_rows"](spark, landing.dir).filter(
        "int(cells[0]) = row_no"
    )
    assert values(records_df.groupBy("file_name").count()) == [("whole.csv", 50_000)]


@pytest.mark.parametrize("deliveries", [[[0, 1]], [[0], [1]], [[1], [0]]], ids=str)
def test_header_only_resend_clears_records(spark, landing, out_dir, deliveries):
    messages = [
        make_message(1, {"a-conversions.csv": "n\n1\n2"}),
        make_message(2, {"a-conversions.csv": "n"}),
    ]
    for indices in deliveries:
        landing.add("mail_messages", [messages[index] for index in indices])
    file_registry_df = JOBS["stream_mail_intake"](
        spark, landing.dir, out_dir, files_per_batch=1
    )
    assert values(file_registry_df, "message_id", "records", "replaced") == [
        ("m2", 0, 1)
    ]
    assert Warehouse(spark, out_dir, "mail_intake").read(FILE_RECORDS).isEmpty()


def test_routes_map_files_to_feeds(spark, landing, out_dir):
    names = [
        "a-conversions",
        "x/a-conversions (1)",
        "b-realtime_fraud-conversions",
        "export.v2",
    ]
    files = {
        f"{name}.csv": ACTIVATION_CSV_TEMPLATE.format(n) for n, name in enumerate(names)
    }
    landing.add(
        "mail_messages",
        [make_message(1, files | {"a-postattr_fraud.csv": "appsflyer_id"})],
    )
    assert values(
        JOBS["mail_feed_arrivals"](spark, landing.dir, out_dir).drop("mail_date")
    ) == [
        ("a", "conversions", "ok", 2, 2, 1),
        ("a", "postattr_fraud", "empty", 1, 0, 0),
        ("a", "realtime_fraud", "missing", 0, 0, 0),
        ("b", "conversions", "missing", 0, 0, 0),
        ("b", "postattr_fraud", "missing", 0, 0, 0),
        ("b", "realtime_fraud", "ok", 1, 1, 0),
    ]
    unrouted_df = spark.read.parquet(
        latest_version_path(spark, f"{out_dir}/mail_unrouted_files")
    )
    assert values(unrouted_df, "dataset") == [("export.v2",)]

    routes = {"export.v2.csv": "conversions", "**/*-conversions (*)": "conversions"}
    loaded_df = JOBS["mail_conversions_load"](
        spark, landing.dir, out_dir, routes=routes
    )
    assert values(loaded_df, "appsflyer_id") == [("1",), ("3",)]
    with pytest.raises(DataError, match="use another folder"):
        JOBS["mail_conversions_load"](spark, landing.dir, out_dir)
