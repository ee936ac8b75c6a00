"""Traverse a message's MIME part tree and extract its attached CSV files.

Spark's and Python's JSON parsers both limit nesting depth, so this module uses an explicit stack
to support arbitrary depth.
"""

import io
import json
import re
import sys
from collections.abc import Iterator
from functools import partial

from pyspark import cloudpickle

from tallyshelf.sources.unpack import csv_chunks, zip_members

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN = re.compile(
    r"""[ \t\n\r]*+(?:
        (?P<mark>[][{}:,])
      | (?P<text>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<plain>true|false|null|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)
      | (?P<end>\Z)
      | (?P<stray>.))""",
    re.VERBOSE | re.DOTALL,
)
_VALUE_TOKENS = ("text", "plain", "[", "{")


def extract_attachments(payload: str | None) -> list[dict] | None:
    """Return parts with a file name and attachment ID, depth-first, or None for a bad payload."""
    root = _parse_json(payload or "")
    if not isinstance(root, dict):
        return None
    attachments = []
    path = []
    stack = _children(root, 1)
    while stack:
        depth, index, part = stack.pop()
        path[depth - 1 :] = [str(index)]
        name = _get_field(part, "filename", str)
        attachment_id = _get_field(_get_field(part, "body", dict), "attachmentId", str)
        if name and attachment_id:
            location = {
                "position": len(attachments) + 1,
                "depth": depth,
                "path": ".".join(path),
            }
            attachments.append(
                location | {"filename": name, "attachment_id": attachment_id}
            )
        stack += _children(part, depth + 1)
    return attachments


def extract_csv_files(
    payload: str | None,
    bodies: list[dict],
    name_filter: str,
    encoding: str,
    with_records: bool,
) -> Iterator[dict]:
    """Yield chunks of a message's plain or zipped CSV files, plus errors for unreadable input."""
    attachments = extract_attachments(payload)
    if attachments is None:
        yield {"position": 0, "member_no": 0, "problem": "bad_payload"}
    first_body_by_id = {body["attachment_id"]: body for body in reversed(bodies)}
    for attachment in attachments or []:
        name = attachment["filename"]
        location = {"position": attachment["position"], "member_no": 0}
        if name_filter.lower() in name.lower():
            error, files = _open(
                name, first_body_by_id.get(attachment["attachment_id"])
            )
            if error:
                yield location | {"file_name": name, "problem": error}
            for member_no, (file_name, open_file) in files:
                for chunk in csv_chunks(open_file, encoding, with_records):
                    yield location | {
                        "member_no": member_no,
                        "file_name": file_name,
                    } | chunk


def _open(name: str, body: dict | None) -> tuple[str | None, list]:
    """Open an attachment, returning ``(None, numbered_files)`` or ``(error_code, [])``."""
    if not name.lower().endswith((".csv", ".zip")):
        return "other_type", []
    if not body or not body["has_data"]:
        return "missing_data", []
    if body["content"] is None:
        return "bad_base64", []
    if name.lower().endswith(".csv"):
        return None, [(0, (name, partial(io.BytesIO, body["content"])))]
    members = zip_members(body["content"], ".csv")
    if not members:
        return "broken_archive" if members is None else "no_csv_member", []
    return None, list(enumerate(members, start=1))


def _children(part: object, depth: int) -> list[tuple[int, int, object]]:
    """Return ``(depth, index, child)`` tuples in reverse, so they pop off a stack in order."""
    return [
        (depth, index, child)
        for index, child in enumerate(_get_field(part, "parts", list))
    ][::-1]


def _get_field(part: object, name: str, expected_type: type):
    value = part.get(name) if isinstance(part, dict) else None
    return value if isinstance(value, expected_type) else expected_type()


def _parse_json(document: str) -> object:
    """Parse JSON iteratively, returning None if invalid. Non-string scalars are parsed as None."""
    result = []
    key = None
    expects_key = False
    expected_tokens = _VALUE_TOKENS
    stack: list = [result]
    for match in _TOKEN.finditer(document):
        token = match["mark"] or match.lastgroup
        if token not in expected_tokens:
            return None
        if token == "end":
            return result[0]
        if token == "text" and expects_key:
            key = _decode_json_string(match["text"])
            expects_key = False
            expected_tokens = (":",)
            continue
        if token in _VALUE_TOKENS:
            value = (
                _decode_json_string(match["text"])
                if token == "text"
                else {"[": [], "{": {}}.get(token)
            )
            if isinstance(stack[-1], dict):
                stack[-1][key] = value
            else:
                stack[-1].append(value)
            if token in ("[", "{"):
                stack.append(value)
        elif token in ("]", "}"):
            stack.pop()

        closing_token = "}" if isinstance(stack[-1], dict) else "]"
        expects_key = closing_token == "}" and token in ("{", ",")
        expected_tokens = ("text",) if expects_key else _VALUE_TOKENS
        if token in ("[", "{"):
            expected_tokens += (closing_token,)
        elif token not in (",", ":"):
            expected_tokens = (",", closing_token) if len(stack) > 1 else ("end",)


def _decode_json_string(literal: str) -> str:
    """Decode a JSON string literal, replacing unpaired surrogates, which tables cannot store."""
    return (
        json.loads(literal).encode(errors="replace").decode()
        if "\\" in literal
        else literal[1:-1]
    )
