"""SQL expressions that parse valid JSON value by value and report type mismatches.

``from_json`` rejects an entire array if one element has the wrong type. To avoid this, each array
is first parsed as an array of strings, which cannot fail, and each element is then converted
individually, at every level of nesting.

Parsed as strings, the string ``"[1]"`` and the array ``[1]`` are identical. To distinguish them,
the document's *shape*, a copy in which every string value is empty, is parsed alongside it.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Corrupt record column, where ``from_json`` stores input that it could not fully parse.
SUSPECT_JSON_COLUMN = "_suspect_json"

_STRICT_JSON_OPTIONS = f"""map('maxStringLen', '{2**31 - 1}', 'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '{SUSPECT_JSON_COLUMN}')"""

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_PATTERN = (
    rf'("{_STRING_BODY_PATTERN}"\s*+:)|("){_STRING_BODY_PATTERN}(")'
)

# JSON types accepted by each Spark type, with the primary one first. StringType accepts any.
_JSON_TYPES = {
    StructType: ("object",),
    MapType: ("object",),
    ArrayType: ("list",),
    BooleanType: ("boolean",),
    IntegralType: ("integer",),
    FractionalType: ("number", "integer"),
}


def from_json_strict(json_expr: str, data_type: DataType) -> str:
    """Build a ``from_json`` expression that rejects single quotes and NaN."""
    schema = data_type.json().replace("\\", "\\\\").replace("'", "\\'")
    return f"from_json({json_expr}, '{schema}', {_STRICT_JSON_OPTIONS})"


def parse_typed_json(json_expr: str, data_type: DataType) -> str:
    """Parse valid JSON as ``data_type``, setting only the mismatched values to null."""
    return _parse_wrapped_value(
        f"""concat('{{"value":', {json_expr}, '}}')""", data_type, 0
    )


def find_type_mismatches(json_expr: str, data_type: DataType) -> str:
    """List the type mismatches in valid JSON as structs of ``path``, ``expected`` and ``found``."""
    wrapped = _blank_string_values(f"""concat('{{"value":', {json_expr}, '}}')""")
    return _find_type_mismatches(
        _unwrap_value(wrapped, StringType()), data_type, "'$'", 0
    )


def type_mismatch_struct(path: str, data_type: DataType, found: str) -> str:
    expected = _accepted_json_types(data_type)[0]
    return f"named_struct('path', {path}, 'expected', '{expected}', 'found', {found})"


def _parse_wrapped_value(wrapped: str, data_type: DataType, depth: int) -> str:
    relaxed_type = _relaxed_type(data_type)
    if relaxed_type == data_type:
        return _unwrap_value(wrapped, data_type)
    value, shape = f"_value{depth}", f"_shape{depth}"
    return f"""zip_with(
        array({_unwrap_value(wrapped, relaxed_type)}), array({_unwrap_value(_blank_string_values(wrapped), relaxed_type)}),
        ({value}, {shape}) -> {_cast_to_target_type(value, shape, data_type, depth + 1)})[0]"""


def _relaxed_type(data_type: DataType) -> DataType:
    """Substitute strings for the parts of a type that could fail partway through parsing."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _relaxed_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(StringType())
    if isinstance(data_type, MapType):
        return MapType(StringType(), StringType())
    return StringType() if isinstance(data_type, VariantType) else data_type


def _cast_to_target_type(
    value: str, shape: str, data_type: DataType, depth: int
) -> str:
    """Convert a value from its relaxed type to ``data_type``."""
    if _relaxed_type(data_type) == data_type:
        return value
    if isinstance(data_type, StructType):
        field_exprs = (
            f"{_cast_to_target_type(f'{value}.{name}', f'{shape}.{name}', field.dataType, depth)} AS {name}"
            for name, field in _quoted_fields(data_type)
        )
        return f"if({value} IS NULL, NULL, struct({', '.join(field_exprs)}))"
    item = f"_item{depth}"
    shape_or_key = f"_other{depth}"
    if isinstance(data_type, ArrayType):
        element_expr = _parse_wrapped_value(
            _wrap_value(item, shape_or_key), data_type.elementType, depth + 1
        )
        return f"zip_with({value}, {shape}, ({item}, {shape_or_key}) -> {element_expr})"
    if isinstance(data_type, MapType):
        entry_expr = _parse_wrapped_value(
            _wrap_value(item, f"{shape}[{shape_or_key}]"),
            data_type.valueType,
            depth + 1,
        )
        return f"transform_values({value}, ({shape_or_key}, {item}) -> {entry_expr})"
    return _unwrap_value(_wrap_value(value, shape), data_type)


def _find_type_mismatches(
    shape: str, data_type: DataType, path: str, depth: int
) -> str:
    if not (accepted_types := _accepted_json_types(data_type)):
        return "array()"
    item, index = f"_item{depth}", f"_place{depth}"
    if isinstance(data_type, StructType):
        string_schema = StructType(
            [StructField(field.name, StringType()) for field in data_type]
        )
        field_exprs = (
            _find_type_mismatches(
                f"{item}.{name}",
                field.dataType,
                f"{path} || {'.' + field.name!r}",
                depth + 1,
            )
            for name, field in _quoted_fields(data_type)
        )
        nested_expr = f"transform(array({from_json_strict(shape, string_schema)}), {item} -> concat({', '.join(field_exprs)}))"
    elif isinstance(data_type, ArrayType):
        element_path = f"{path} || '[' || {index} || ']'"
        element_expr = _find_type_mismatches(
            item, data_type.elementType, element_path, depth + 1
        )
        nested_expr = f"transform({from_json_strict(shape, _relaxed_type(data_type))}, ({item}, {index}) -> {element_expr})"
    elif isinstance(data_type, MapType):
        entry_path = f"{path} || '.' || {item}.key"
        entry_expr = _find_type_mismatches(
            f"{item}.value", data_type.valueType, entry_path, depth + 1
        )
        nested_expr = f"transform(map_entries({from_json_strict(shape, _relaxed_type(data_type))}), {item} -> {entry_expr})"
    else:
        nested_expr = "array(array())"
    return f"""CASE WHEN {shape} IS NULL THEN array()
        WHEN {_infer_json_type(shape)} IN ({', '.join(map(repr, accepted_types))}) THEN flatten({nested_expr})
        ELSE array({type_mismatch_struct(path, data_type, _infer_json_type(shape))}) END"""


def _accepted_json_types(data_type: DataType) -> tuple[str, ...]:
    return next(
        (
            json_types
            for spark_type, json_types in _JSON_TYPES.items()
            if isinstance(data_type, spark_type)
        ),
        (),
    )


def _infer_json_type(shape: str) -> str:
    return f"""decode(left({shape}, 1), '', 'text', '{{', 'object', '[', 'list', 't', 'boolean',
        'f', 'boolean', if(try_cast({shape} AS bigint) IS NULL, 'number', 'integer'))"""


def _blank_string_values(json_expr: str) -> str:
    return f"regexp_replace({json_expr}, r'{_KEY_OR_STRING_PATTERN}', '$1$2$3')"


def _wrap_value(text: str, shape: str) -> str:
    """Wrap ``text`` in a JSON object under the key ``value``, restoring its original JSON type."""
    wrapped_string = f"to_json(named_struct('value', {text}))"
    return f"""if({shape} = '', {wrapped_string}, concat('{{"value":', {text}, '}}'))"""


def _unwrap_value(wrapped: str, data_type: DataType) -> str:
    return f"{from_json_strict(wrapped, StructType().add('value', data_type))}.value"


def _quoted_fields(schema: StructType) -> list[tuple[str, StructField]]:
    return [(f"`{field.name.replace('`', '``')}`", field) for field in schema]
