"""Read worksheet exports with reordered, missing, duplicate or extra columns.

Each export's header is resolved once to the ``positions`` of the expected columns, which are then
used to index each row's ``cells``. This conforms exports with different headers in a single pass.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.functions.literals import constant_array
from tallyshelf.functions.numbers import parse_money, parse_number, parse_number_or_zero
from tallyshelf.functions.text import ColumnOrName, is_blank
from tallyshelf.functions.times import parse_day
from tallyshelf.operators.joins import lookup
from tallyshelf.sources.csv_files import read_csv_cells


@dataclass(frozen=True)
class CellType:
    """A cell parser and the ``expected`` type name to report when parsing fails."""

    parse: Callable[[ColumnOrName], Column]
    expected: str


DAY = CellType(parse_day, "day")
NUMBER = CellType(parse_number, "number")
NUMBER_OR_ZERO = CellType(parse_number_or_zero, "number")
MONEY = CellType(parse_money, "number")


@dataclass(frozen=True)
class SheetColumn:
    """A mapping from a sheet ``header`` to a table column ``name``. ``type`` is None for text."""

    header: str
    name: str
    type: CellType | None = None


def header_positions(header: ColumnOrName, column_names: Sequence[str]) -> Column:
    """Return the 0-based index of each name's first occurrence in the header, or -1 if absent."""
    names = constant_array(column_names, "string")
    return F.transform(
        names, lambda name: F.array_position(header, name).cast("int") - 1
    )


def get_cell(index: int) -> Column:
    """Return the cell for the expected column at ``index``, or '' if it is missing or null."""
    return F.expr(f"coalesce(get(cells, get(positions, {index})), '')")


def read_sheets(
    sheet_rows: DataFrame, sheets: Sequence[str], columns: Sequence[SheetColumn]
) -> DataFrame:
    """Return the data rows of the given sheets' exports, parsed with :func:`parse_cells`."""
    rows = sheet_rows.filter(F.col("sheet").isin(*sheets))
    positions = header_positions("cells", [column.header for column in columns])
    headers = rows.filter("row_no = 1").select(
        "export_id", positions.alias("positions")
    )
    return parse_cells(
        lookup(rows.filter("row_no > 1"), headers, ["export_id"]), columns
    )


def parse_cells(df: DataFrame, columns: Sequence[SheetColumn]) -> DataFrame:
    """Replace ``positions`` and ``cells`` with the parsed columns.

    The raw text of cells that parse to null is kept in ``untyped``, for
    :func:`find_unparseable_cells` to report.
    """
    raw_columns = {
        _raw_column_name(column): get_cell(index)
        for index, column in enumerate(columns)
    }
    typed_columns = [column for column in columns if column.type]
    any_null = " OR ".join(["false", *(f"`{c.name}` IS NULL" for c in typed_columns)])
    unparsed = ", ".join(
        f"if(`{c.name}` IS NULL, `{_raw_column_name(c)}`, NULL)" for c in typed_columns
    )
    return (
        df.withColumns(raw_columns)
        .withColumns({c.name: c.type.parse(_raw_column_name(c)) for c in typed_columns})
        .withColumn(
            "untyped", F.expr(f"if({any_null}, array({unparsed}), NULL::array<string>)")
        )
        .drop("positions", "cells", *map(_raw_column_name, typed_columns))
    )


def find_unparseable_cells(
    parsed_df: DataFrame, columns: Sequence[SheetColumn]
) -> DataFrame:
    """Return each non-blank unparseable ``cell`` with its ``column_name`` and ``expected`` type."""
    checks = [
        {"column_name": c.header, "expected": c.type.expected}
        for c in columns
        if c.type
    ]
    check = F.get(
        constant_array(checks, "struct<column_name string, expected string>"), "_index"
    )
    cells = parsed_df.select("*", F.posexplode_outer("untyped").alias("_index", "cell"))
    rejects = cells.filter(~is_blank("cell")).withColumn("_check", check)
    return rejects.select("*", "_check.*").drop("untyped", "_index", "_check")


def read_sheet_folder(
    spark: SparkSession,
    folder: str,
    columns: Sequence[SheetColumn],
    encoding: str = "utf-8",
) -> DataFrame:
    """Read the non-empty rows from a folder of CSV exports, using each file's own header.

    Rows include the file ``path`` and any ``name=value`` partition columns. Files are streamed in
    parallel, and an unclosed quote in any file fails the read.
    """
    headers, rows = read_csv_cells(spark, folder, encoding)
    positions = header_positions("cells", [column.header for column in columns])
    headers = headers.select("path", positions.alias("positions"))
    return parse_cells(
        lookup(rows.filter("concat_ws('', cells) != ''"), headers, ["path"]), columns
    )


def _raw_column_name(column: SheetColumn) -> str:
    return f"_text_of_{column.name}" if column.type else column.name
