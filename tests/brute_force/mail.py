import base64
import csv
import io
import json
import zipfile
from collections import defaultdict
from collections.abc import Iterator
from itertools import product

FEEDS = ("conversions", "postattr_fraud", "realtime_fraud")


def iter_attachments(messages: list[dict]) -> Iterator[dict]:
    def walk(node: dict, path: tuple) -> Iterator[dict]:
        filename = node.get("filename")
        attachment_id = (node.get("body") or {}).get("attachmentId")
        if path and filename and attachment_id:
            location = {"depth": len(path), "path": ".".join(map(str, path))}
            yield location | {"filename": filename, "attachment_id": attachment_id}
        for index, child in enumerate(node.get("parts") or []):
            yield from walk(child, (*path, index))

    for message in messages:
        for position, part in enumerate(
            walk(parse_payload(message) or {}, ()), start=1
        ):
            yield message | part | {"position": position}


def parse_payload(message: dict) -> dict | None:
    try:
        return json.loads(message["payload"] or "")
    except ValueError:
        return None


def readable_files(messages: list[dict]) -> Iterator[dict]:
    for attachment in iter_attachments(messages):
        for member_no, name, content in _extract_csv_members(attachment):
            try:
                buffer = io.StringIO(content.decode("utf-8-sig"), newline="")
                header, *lines = filter(None, csv.reader(buffer, strict=True))
            except (ValueError, csv.Error):
                continue
            if all(len(line) <= len(header) for line in lines):
                file = {
                    "member_no": member_no,
                    "file_name": name,
                    "header": header,
                    "lines": lines,
                }
                yield attachment | file


def records(files) -> Iterator[dict]:
    for file in files:
        for row_no, line in enumerate(file["lines"], start=1):
            padding = [None] * (len(file["header"]) - len(line))
            yield file | {
                "row_no": row_no,
                "cells": [cell or None for cell in line] + padding,
            }


def get_latest_files(messages: list[dict]) -> list[dict]:
    latest_files = {}
    for file in sorted(readable_files(messages), key=_arrival_sort_key):
        day, dataset = key = file["received_at"].date(), file["file_name"][:-4]
        feeds = (
            feed
            for feed in FEEDS
            if dataset.endswith(f"-{feed}") and "/" not in dataset
        )
        latest_files[key] = file | {
            "mail_date": day,
            "dataset": dataset,
            "feed": next(feeds, None),
            "records": len(file["lines"]),
            "replaced": latest_files[key]["replaced"] + 1 if key in latest_files else 0,
        }
    return list(latest_files.values())


def feed_arrivals(messages: list[dict]) -> Iterator[dict]:
    files_by_key = defaultdict(list)
    for file in get_latest_files(messages):
        name = file["dataset"].rpartition("/")[2]
        if matches := [
            (name.find(f"-{feed}"), feed) for feed in FEEDS if f"-{feed}" in name
        ]:
            offset, feed = min(matches)
            files_by_key[file["mail_date"], name[:offset], feed].append(file)
    mail_dates = {message["received_at"].date() for message in messages}
    for key in product(mail_dates, {app for _, app, _ in files_by_key}, FEEDS):
        files = files_by_key[key]
        record_count = sum(file["records"] for file in files)
        yield dict(zip(("mail_date", "app", "feed"), key)) | {
            "status": "ok" if record_count else "empty" if files else "missing",
            "files": len(files),
            "records": record_count,
            "unloaded_records": sum(
                file["records"] for file in files if not file["feed"]
            ),
        }


def feed_rows(messages: list[dict]) -> list[dict]:
    rows = []
    for record in records(file for file in get_latest_files(messages) if file["feed"]):
        row = defaultdict(
            lambda: None, reversed(list(zip(record["header"], record["cells"])))
        )
        row["dated_by"] = row[
            "event_time_dt" if "event_time_dt" in row else "install_time_dt"
        ]
        sort_key = (*_arrival_sort_key(record), record["row_no"])
        rows.append(
            row
            | {
                "feed": record["feed"],
                "feed_date": record["mail_date"],
                "row_id": sort_key,
            }
        )
    return rows


def _arrival_sort_key(file: dict) -> tuple:
    return file["received_at"], file["message_id"], file["position"], file["member_no"]


def _extract_csv_members(attachment: dict) -> list[tuple[int, str, bytes]]:
    filename = attachment["filename"]
    attachment_id = attachment["attachment_id"]
    payloads = [
        a["data"]
        for a in attachment["attachments"] or []
        if a["attachment_id"] == attachment_id
    ]
    if not payloads or payloads[0] is None:
        return []
    try:
        content = base64.b64decode(payloads[0], altchars="-_", validate=True)
        if filename.lower().endswith(".zip"):
            archive = zipfile.ZipFile(io.BytesIO(content))
            members = [
                m for m in archive.infolist() if m.filename.lower().endswith(".csv")
            ]
            return [
                (n, m.filename, archive.read(m)) for n, m in enumerate(members, start=1)
            ]
    except (ValueError, zipfile.BadZipFile):
        return []
    return [(0, filename, content)] if filename.lower().endswith(".csv") else []
