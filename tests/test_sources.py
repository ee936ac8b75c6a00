"""Test source readers on small files. All malformed content is synthetic test data."""

import base64
import gzip
import io
import json
import uuid
import zipfile
from datetime import date, datetime

import pytest
from tallyshelf.sinks.reports import write_csv
from tallyshelf.sources.csv_files import read_csv
from tallyshelf.sources.mail import (
    explode_csv_records,
    list_attachments,
    read_csv_files,
)
from tallyshelf.sources.pages import PagedResponses
from tallyshelf.sources.sheets import (
    DAY,
    MONEY,
    SheetColumn,
    read_sheet_folder,
    find_unparseable_cells,
)
from tallyshelf.sources.tables import SCHEMAS
from tests.helpers import create_df, values

NOON = datetime(2025, 3, 31, 12)


def test_csv_round_trip_preserves_edge_case_strings(spark, out_dir):
    texts = [
        'say "hi", \\',
        " padded ",
        "a\nb\r\nc\rd",
        "😞",
        "#1",
        "text",
        "NaN",
        '""',
        "x" * 2**21,
    ]
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 1)
    rows = [(n, text, timestamp) for n, text in enumerate([*texts, None])] + [
        (None, None, None)
    ]
    df = create_df(spark, "n int, text string, t timestamp_ntz", rows).repartition(3)
    write_csv(df, out_dir)
    assert values(read_csv(spark, out_dir, df.schema)) == values(df)


def test_csv_schema_is_inferred_with_custom_encoding(spark, tmp_path):
    content = "n,name,day\r\n1,Ковш,2025-03-31\r\n2,,2025-04-01\r\n"
    (tmp_path / "feed.csv").write_bytes(content.encode("cp1251"))
    df = read_csv(spark, str(tmp_path), encoding="windows-1251")
    assert values(df) == [(1, "Ковш", date(2025, 3, 31)), (2, None, date(2025, 4, 1))]


def test_csv_read_fails_when_header_does_not_match_schema(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_each_sheet_is_parsed_using_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'name,Day,name\n"x,\n""y""",2025-03-31,late,extra\n,,\n z\n'
    )
    (tmp_path / "b.csv").write_text(
        'Cost,name\r\n"$1,200",b\r\n#N/A,c\r\n', encoding="utf-8-sig"
    )
    (tmp_path / "c.csv").write_text("name\n")
    columns = [
        SheetColumn("name", "name"),
        SheetColumn("Day", "day", DAY),
        SheetColumn("Cost", "cost", MONEY),
    ]
    df = read_sheet_folder(spark, str(tmp_path), columns)
    assert values(df, "name", "day", "cost") == [
        (" z", None, 0.0),
        ("b", None, 1200.0),
        ("c", None, None),
        ('x,\n"y"', date(2025, 3, 31), 0.0),
    ]
    rejects = values(
        find_unparseable_cells(df, columns), "name", "column_name", "cell", "expected"
    )
    assert rejects == [("c", "Cost", "#N/A", "number")]
    (tmp_path / "d.csv").write_text('name\n"never closed')
    with pytest.raises(Exception, match="d.csv: bad_quoting"):
        read_sheet_folder(spark, str(tmp_path), columns).collect()


def test_sheet_reader_handles_line_breaks_and_unescaped_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '\n"two\nlines,",x,"name"\n"\n",5" disk,"a,""\n\n"\n1,2,b'
    )
    (tmp_path / "b.csv").write_text('"name"\r\n"c"\r\n', encoding="utf-8-sig")
    (tmp_path / "c.csv").write_text("")
    df = read_sheet_folder(spark, str(tmp_path), [SheetColumn("name", "name")])
    assert values(df, "name") == [('a,"\n\n',), ("b",), ("c",)]


def make_page_body(
    record_count: int, total_pages: int | None = None, code: int | None = 0
) -> str:
    data = {
        "list": [{"n": n} for n in range(record_count)],
        "page_info": {"total_page": total_pages},
    }
    return json.dumps({"code": code, "data": data})


def test_pagination_ends_at_first_stop_condition(spark, like_a_cluster):
    pages_by_account = {
        "counted": [
            (1, make_page_body(1, 2)),
            (2, make_page_body(2, 2)),
            (3, make_page_body(2, 2)),
        ],
        "cut": [
            (1, make_page_body(2, 3)),
            (2, make_page_body(2, 3)[:-1]),
            (3, make_page_body(2, 3)),
        ],
        "empty": [(1, make_page_body(2)), (2, make_page_body(0))],
        "error": [
            (1, make_page_body(2, 3)),
            (2, make_page_body(2, 3, code=1)),
            (3, make_page_body(2, 3)),
        ],
        "gap": [(1, make_page_body(2)), (3, make_page_body(1))],
        "no code": [(1, make_page_body(2, code=None))],
        "no start": [(0, make_page_body(1)), (2, make_page_body(1))],
        "short": [
            (2, make_page_body(1)),
            (1, make_page_body(2)),
            (3, make_page_body(2)),
        ],
        "twice": [
            (1, make_page_body(1)),
            (1, make_page_body(2)),
            (2, make_page_body(1)),
        ],
    }
    responses = [
        (account, n, body)
        for account, pages in pages_by_account.items()
        for n, body in pages
    ]
    rows = [
        (i, "report", NOON, account, n, 2, body)
        for i, (account, n, body) in enumerate(responses)
    ]
    pages = PagedResponses(create_df(spark, SCHEMAS["api_responses"], rows))
    statuses = values(pages.status().drop("pulled_at"))
    assert statuses == [
        ("counted", "complete", 2, 3, 1),
        ("cut", "bad_body", 1, 2, 2),
        ("empty", "empty_page", 1, 2, 1),
        ("error", "api_error", 1, 2, 2),
        ("gap", "missing_page", 1, 2, 1),
        ("no code", "api_error", 0, 0, 1),
        ("no start", "missing_page", 0, 0, 2),
        ("short", "complete", 2, 3, 1),
        ("twice", "complete", 1, 1, 2),
    ]
    record_counts = values(pages.records("n bigint").groupBy("account").count())
    assert record_counts == [
        (account, count) for account, _, _, count, _ in statuses if count
    ]


def make_archive(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def create_message_df(spark, files: dict[str, bytes | str | None]):
    """Create a one-message DataFrame with nested attachments, base64-encoding only bytes values."""
    parts = [
        {"parts": [{"filename": name, "body": {"attachmentId": name}}]}
        for name in files
    ]
    root = {"filename": "root.csv", "body": {"attachmentId": "root"}, "parts": parts}
    attachments = [
        {
            "attachment_id": name,
            "data": base64.urlsafe_b64encode(c) if isinstance(c, bytes) else c,
        }
        for name, c in files.items()
    ]
    return create_df(
        spark, SCHEMAS["mail_messages"], [("m", NOON, json.dumps(root), attachments)]
    )


def test_attachment_name_filter_is_case_insensitive(spark):
    message_df = create_message_df(
        spark, {"logo.png": b"", "Отчёт-FRAUD.csv": b"", "100%.csv": b""}
    )
    assert values(list_attachments(message_df, "отчёт-fr"), "position", "path") == [
        (2, "1.0")
    ]
    assert values(list_attachments(message_df, "%"), "filename") == [("100%.csv",)]


def test_attachments_are_read_or_skipped_with_reason(spark):
    members = {"notes.txt": b"", "bad.csv": b"a\n\xff", "dir/in.CSV": b"a\nzipped\n"}
    files_df = read_csv_files(
        create_message_df(
            spark,
            {
                "loose.CSV": b'\xef\xbb\xbfa,b,a\r\n\r\n"1\n2", x ,\r\n007\r\n',
                "pack.Zip": make_archive(members),
                "cut.zip": make_archive(members)[:-30],
                "garbled.zip": make_archive(members).replace(b"zipped", b"zapped"),
                "none.zip": make_archive({"notes.txt": b""}),
                "logo.png": b"a\n1",
                "lost.csv": None,
                "removed.csv": "*** removed ***",
                "blank.csv": b"\n\n",
                "open.csv": b'a\n"1',
                "long.csv": b"a\n1\n1,2",
            },
        )
    )
    assert values(files_df, "position", "member_no", "problem") == [
        (1, 0, None),
        (2, 1, "bad_encoding"),
        (2, 2, None),
        (3, 0, "broken_archive"),
        (4, 0, "broken_archive"),
        (5, 0, "no_csv_member"),
        (6, 0, "other_type"),
        (7, 0, "missing_data"),
        (8, 0, "bad_base64"),
        (9, 0, "no_header"),
        (10, 0, "bad_quoting"),
        (11, 0, "record_too_long"),
    ]
    assert values(
        explode_csv_records(files_df), "file_name", "row_no", "header", "cells"
    ) == [
        ("dir/in.CSV", 1, ["a"], ["zipped"]),
        ("loose.CSV", 1, ["a", "b", "a"], ["1\n2", " x ", None]),
        ("loose.CSV", 2, ["a", "b", "a"], ["007", None, None]),
    ]
