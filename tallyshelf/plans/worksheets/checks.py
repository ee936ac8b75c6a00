"""Data quality checks that detect schema drift in manually maintained worksheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.functions.literals import map_lookup
from tallyshelf.operators.columns import union_all
from tallyshelf.operators.keys import require_empty
from tallyshelf.plans.worksheets.layouts import LAYOUTS
from tallyshelf.session import output_folder
from tallyshelf.sinks.reports import publish_table
from tallyshelf.sources.sheets import read_sheets, find_unparseable_cells
from tallyshelf.sources.tables import read_table


def sheet_header_check(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Report each export's missing, duplicate and extra columns, and data and ragged row counts.

    With ``strict``, fail the run if any export is missing an expected column.
    """
    drift = detect_header_drift(read_table(spark, data_dir, "sheet_rows"), *LAYOUTS)
    if strict:
        require_empty(drift.filter("NOT strict_ok"), "Some exports lack usual columns")
    return drift


def sheet_cell_rejects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False
) -> DataFrame:
    """Write a rejects table of non-blank date and numeric cells that cannot be parsed.

    With ``strict``, fail the run after writing the table if it contains any rejects.
    """
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    rejects_by_sheet = (
        find_unparseable_cells(
            read_sheets(sheet_rows, [sheet], columns), columns
        ).select("export_id", "row_no", "column_name", "sheet", "cell", "expected")
        for sheet, columns in LAYOUTS.items()
        if any(column.type for column in columns)
    )
    rejects = union_all(*rejects_by_sheet)
    rejects = publish_table(
        rejects, output_folder(spark, out_dir, "sheet_cell_rejects")
    )
    if strict:
        require_empty(rejects, "Some cells cannot be read")
    return rejects


def detect_header_drift(sheet_rows: DataFrame, *sheets: str) -> DataFrame:
    rows = sheet_rows.filter(F.col("sheet").isin(*sheets))
    widths = (
        rows.filter("row_no > 1")
        .groupBy("export_id", F.size("cells").alias("width"))
        .count()
    )
    row_counts = widths.groupBy("export_id").agg(
        F.sum("count").alias("data_rows"),
        F.map_from_entries(F.collect_list(F.struct("width", "count"))).alias(
            "rows_of_width"
        ),
    )
    expected_headers = {
        sheet: [column.header for column in LAYOUTS[sheet]] for sheet in sheets
    }
    headers = rows.filter("row_no = 1").withColumns(
        {
            "usual": map_lookup("sheet", expected_headers, "array<string>"),
            "names": F.expr("sort_array(transform(cells, cell -> coalesce(cell, '')))"),
        }
    )
    return headers.join(row_counts, "export_id", "left").selectExpr(
        "export_id",
        "sheet",
        "run_date",
        "sort_array(array_except(usual, names)) AS missing",
        "array_distinct(filter(names, (name, i) -> name = get(names, i + 1))) AS repeated",
        "array_except(names, usual) AS extra",
        "coalesce(data_rows, 0) AS data_rows",
        "coalesce(data_rows, 0) - coalesce(rows_of_width[size(names)], 0) AS ragged_rows",
        "size(array_except(usual, names)) = 0 AS strict_ok",
    )
