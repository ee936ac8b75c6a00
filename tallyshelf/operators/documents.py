"""Parsing and validation of JSON string columns.

On its own, ``from_json`` partially parses truncated documents, ignores trailing text and accepts an
object as a single-element array. To detect this, the input is wrapped between two random sentinel
keys, similar to MIME boundaries. It is a single JSON value if the result has exactly those keys.
Clean documents are parsed once, and only corrupt records are parsed again.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType

from tallyshelf.functions.json_values import (
    SUSPECT_JSON_COLUMN,
    type_mismatch_struct,
    find_type_mismatches,
    from_json_strict,
    parse_typed_json,
)
from tallyshelf.functions.text import ColumnOrName, as_column
from tallyshelf.operators.columns import with_column_evaluated_once

_BOUNDARY = uuid.uuid4().hex
_OPENING = f'{{"entries":{{"<{_BOUNDARY}":'
_CLOSING = f',"{_BOUNDARY}>":null}}}}'

_CORRUPT_RECORD = f"_parsed.{SUSPECT_JSON_COLUMN}"
_CORRUPT_RECORD_TEXT = f"substring({_CORRUPT_RECORD}, {len(_OPENING) + 1}, length({_CORRUPT_RECORD}) - {len(_OPENING + _CLOSING)})"


def with_json(
    df: DataFrame, output_col: str, json_col: ColumnOrName, schema_ddl: str
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, which is null unless the whole string is valid JSON.

    Only syntax is validated, so duplicate keys and values of any type are accepted. A value that
    does not match the schema becomes null without affecting its parent array or sibling values.
    """
    schema = DataType.fromDDL(schema_ddl)
    value_expr = f"""CASE
        WHEN {_is_cleanly_parsed("_parsed")} THEN map_values(_parsed.entries)[0]
        WHEN {_is_valid_json(_CORRUPT_RECORD)} THEN {parse_typed_json(_CORRUPT_RECORD_TEXT, schema)} END"""
    # The null check prevents nested column pruning through the generator, which can break the plan.
    document = F.when(F.isnotnull("_read"), F.col("_read"))
    return (
        _parse_json(df, json_col, schema, value_expr)
        .withColumn(output_col, document)
        .drop("_read")
    )


def find_json_type_mismatches(
    df: DataFrame, json_col: ColumnOrName, schema_ddl: str
) -> DataFrame:
    """Return a row for each value that :func:`with_json` nulls out, to expose silent data loss.

    Each row has the value's ``path`` and its ``expected`` and ``found`` types. Malformed documents
    are reported as ``invalid`` at ``$``. Nulls and missing fields are not mismatches.
    """
    schema = DataType.fromDDL(schema_ddl)
    invalid_expr = type_mismatch_struct("'$'", schema, "'invalid'")
    mismatches_expr = f"""CASE
        WHEN {_is_cleanly_parsed("_parsed")} THEN array()
        WHEN {_is_valid_json(_CORRUPT_RECORD)} THEN {find_type_mismatches(_CORRUPT_RECORD_TEXT, schema)}
        ELSE array({invalid_expr}) END"""
    parsed = _parse_json(
        df.filter(as_column(json_col).isNotNull()), json_col, schema, mismatches_expr
    )
    return parsed.select("*", F.inline("_read")).drop("_read")


def _parse_json(
    df: DataFrame, json_col: ColumnOrName, schema: DataType, result_expr: str
) -> DataFrame:
    """Parse each JSON string once as ``_parsed``, and add ``result_expr`` as column ``_read``."""
    wrapped = df.withColumn(
        "_enclosed", F.concat(F.lit(_OPENING), json_col, F.lit(_CLOSING))
    )
    parse_expr = f"transform(array({_entries('_enclosed', schema)}), _parsed -> {result_expr})[0]"
    return with_column_evaluated_once(wrapped, "_read", F.expr(parse_expr)).drop(
        "_enclosed"
    )


def _entries(wrapped_json: str, schema: DataType) -> str:
    entries_type = MapType(StringType(), schema)
    return from_json_strict(
        wrapped_json,
        StructType()
        .add("entries", entries_type)
        .add(SUSPECT_JSON_COLUMN, StringType()),
    )


def _is_cleanly_parsed(parsed: str) -> str:
    sentinel_keys = f"array('<{_BOUNDARY}', '{_BOUNDARY}>')"
    return f"{parsed}.{SUSPECT_JSON_COLUMN} IS NULL AND map_keys({parsed}.entries) = {sentinel_keys}"


def _is_valid_json(wrapped_json: str) -> str:
    """Build a SQL validity check. Any value parses as a string, so only syntax errors fail it."""
    return f"exists(array({_entries(wrapped_json, StringType())}), _texts -> {_is_cleanly_parsed('_texts')})"
