"""Test that a JSON type mismatch nulls only the affected value. All documents are synthetic."""

import gzip
import json
import random
from itertools import cycle

import pytest
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tallyshelf.jobs import JOBS
from tallyshelf.operators.documents import find_json_type_mismatches, with_json
from tests.helpers import assert_same_rows, create_df, query_expected_rows, values
from tests.test_responses import make_response

NESTED_SCHEMA = """struct<n bigint, name string, tags array<string>, grid array<array<double>>,
    counts map<string, bigint>, `a.b's` struct<items array<struct<
        ok boolean, parts array<struct<n bigint, texts map<string, string>>>>>>>"""

MISMATCHED_VALUES = [
    5,
    -1.5,
    2**70,
    True,
    None,
    "",
    "7",
    "true",
    '{"n": 1}',
    "[1]",
    [],
    [[2], {}],
    {"x": [1]},
]
SAMPLE_STRINGS = [
    "",
    "plain",
    'quote " and \\',
    '{"n": 1}',
    "[",
    "Ковш 😞",
    '": "',
    "$1",
]
JSON_KIND_BY_PYTHON_TYPE = {
    dict: "object",
    list: "list",
    str: "text",
    bool: "boolean",
    float: "number",
}
JSON_KIND_BY_SPARK_TYPE = {
    "struct": "object",
    "map": "object",
    "array": "list",
    "long": "integer",
}


def generate_json_value(rng: random.Random, data_type: DataType) -> object:
    """Generate a random value of the given type, injecting type mismatches at any depth."""
    if data_type.typeName() == "string":
        return rng.choice([*SAMPLE_STRINGS, None])
    if rng.random() < 0.15:
        return rng.choice(MISMATCHED_VALUES[:-2])
    if isinstance(data_type, StructType):
        fields = rng.sample(data_type.fields, len(data_type))
        return {
            field.name: generate_json_value(rng, field.dataType) for field in fields
        } | {"extra": MISMATCHED_VALUES}
    if isinstance(data_type, ArrayType):
        return [
            generate_json_value(rng, data_type.elementType)
            for _ in range(rng.randrange(4))
        ]
    if isinstance(data_type, MapType):
        return {
            key: generate_json_value(rng, data_type.valueType)
            for key in rng.sample(SAMPLE_STRINGS, 2)
        }
    valid_values = {
        "long": rng.randrange(-9, 2**62),
        "double": rng.random(),
        "boolean": False,
    }
    return rng.choice([valid_values[data_type.typeName()]] * 9 + MISMATCHED_VALUES[-2:])


def cast_value_reference(
    value: object, data_type: DataType, path: str, mismatches: list
) -> object:
    type_name = data_type.typeName()
    if value is None or type_name == "string":
        return value
    expected = JSON_KIND_BY_SPARK_TYPE.get(
        type_name, "number" if type_name == "double" else type_name
    )
    actual = JSON_KIND_BY_PYTHON_TYPE.get(type(value)) or (
        "integer" if value < 2**63 else "number"
    )
    if actual != expected and (actual, expected) != ("integer", "number"):
        return mismatches.append((path, expected, actual))
    if isinstance(data_type, StructType):
        fields = ((field.name, field.dataType) for field in data_type)
        return {
            name: cast_value_reference(
                value.get(name), child_type, f"{path}.{name}", mismatches
            )
            for name, child_type in fields
        }
    if isinstance(data_type, ArrayType):
        child_type = data_type.elementType
        return [
            cast_value_reference(item, child_type, f"{path}[{n}]", mismatches)
            for n, item in enumerate(value)
        ]
    if isinstance(data_type, MapType):
        child_type = data_type.valueType
        return [
            (key, cast_value_reference(item, child_type, f"{path}.{key}", mismatches))
            for key, item in value.items()
        ]
    return float(value) if type_name == "double" else value


@pytest.mark.parametrize(
    "ddl", [NESTED_SCHEMA, "array<struct<n bigint, flags array<boolean>>>"]
)
def test_nested_values_are_cast_independently(spark, ddl):
    rng = random.Random(2)
    data_type = DataType.fromDDL(ddl)
    documents = [generate_json_value(rng, data_type) for _ in range(600)]
    dump_options = cycle(
        [{}, {"ensure_ascii": False, "indent": 1}, {"separators": (",", " :")}]
    )
    texts = [
        json.dumps(document, **options)
        for document, options in zip(documents, dump_options)
    ]
    df = create_df(spark, "n int, text string", enumerate(texts))
    expected = []
    expected_mismatches = []
    for n, document in enumerate(documents):
        expected.append(
            cast_value_reference(document, data_type, "$", mismatches := [])
        )
        expected_mismatches += [(n, *mismatch) for mismatch in mismatches]
    assert [
        parsed for _, parsed in values(with_json(df, "text", "text", ddl))
    ] == expected
    assert values(find_json_type_mismatches(df, "text", ddl).drop("text")) == sorted(
        expected_mismatches
    )


def test_json_validity_ignores_type_mismatches_and_duplicate_keys(spark):
    valid = [
        '{"a":"x","b":[1,"y"],"c":1,"c":2}',
        '{"a":[{"c":1,"c":2}],"b":[],"b":[1,{}]}',
    ]
    malformed = [
        f"{valid[0]}{suffix}"
        for suffix in (",", "}", ',"x":1', '},"entries":{"x":{}', " 1")
    ]
    malformed += [
        valid[0][:-1],
        valid[0].replace("2", "02"),
        valid[0].replace("y", "\t"),
    ]
    df = create_df(spark, "n int, text string", enumerate(valid + malformed))
    ddl = "struct<a bigint, b array<bigint>>"
    documents = [document for _, document in values(with_json(df, "text", "text", ddl))]
    assert documents == [{"a": None, "b": [1, None]}] * 2 + [None] * len(malformed)
    invalid_df = find_json_type_mismatches(df, "text", ddl).filter("found = 'invalid'")
    assert [text for _, text in values(invalid_df, "n", "text")] == malformed


def test_fuzzed_json_validity_matches_stdlib_parser(spark):
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    rng = random.Random(3)
    data_type = DataType.fromDDL(NESTED_SCHEMA)
    texts = []
    for _ in range(4000):
        text = json.dumps(generate_json_value(rng, data_type))
        offset = rng.randrange(len(text) + 1)
        inserted_text = rng.choice(["", *"{}[],:\"\\ 0.-ex\n'/"])
        texts.append(text[:offset] + inserted_text + text[offset + rng.randrange(2) :])
    parsed_df = with_json(
        create_df(spark, "n int, text string", enumerate(texts)),
        "read",
        "text",
        NESTED_SCHEMA,
    )
    results = values(parsed_df.selectExpr("n", "text", "read IS NOT NULL"))
    assert [
        text for _, text, is_parsed in results if is_parsed != is_json_object(text)
    ] == []


def test_mismatched_element_preserves_other_card_errors_and_commissions(spark, landing):
    status = '{"item_errors":[{"code":"x"},5,{"code":"y","attribute_id":"?"}],"is_failed":true}'
    card = {
        "card_id": 1,
        "product_id": 1,
        "status": status,
        "commissions": '["a",{"percent":2}]',
    }
    landing.add("ozon_cards", [card | {"stocks": '{"present":'}])
    errors_df = JOBS["card_errors"](spark, landing.dir)
    assert values(errors_df, "position", "code") == [(1, "x"), (2, None), (3, "y")]
    commissions_df = JOBS["card_commissions"](spark, landing.dir)
    assert values(commissions_df, "position", "percent") == [(1, None), (2, 2.0)]
    rejects_df = JOBS["json_value_rejects"](spark, landing.dir)
    assert values(rejects_df.drop("row_id")) == [
        ("commissions", "$[0]", "object", "text"),
        ("status", "$.item_errors[1]", "object", "integer"),
        ("status", "$.item_errors[2].attribute_id", "integer", "text"),
        ("stocks", "$", "object", "invalid"),
    ]
    assert_same_rows(rejects_df, query_expected_rows(landing.dir, "json_value_rejects"))


def test_mismatched_record_does_not_drop_page_or_stop_pagination(spark, landing):
    first, second = ({"metrics": {"spend": spend}, "dimensions": [1]} for spend in "12")
    page_records = enumerate([[first, 5, second], [first]], start=1)
    bodies = [
        (page, {"code": 0, "data": {"list": records}}) for page, records in page_records
    ]
    pages = [
        make_response(n, "report", body) | {"page": n, "page_size": 3}
        for n, body in bodies
    ]
    landing.add("api_responses", pages)
    status_df = JOBS["report_pull_status"](spark, landing.dir)
    assert values(status_df, "stop_reason", "pages_read", "records") == [
        ("complete", 2, 4)
    ]
    records_df = JOBS["report_page_rows"](spark, landing.dir).select(
        "response_id", "position", "spend"
    )
    assert values(records_df) == [(1, 1, 1.0), (1, 2, None), (1, 3, 2.0), (2, 1, 1.0)]
