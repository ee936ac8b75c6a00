"""Publish the low-stock and card status reports, formatted for managers."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.operators.columns import union_all
from tallyshelf.operators.ordering import with_ordinal
from tallyshelf.plans.cards.status import build_status_rows
from tallyshelf.plans.common import OZON, REPORT_DAY, WB, filter_marketplaces
from tallyshelf.plans.managers.headers import CARD_HEADERS, OZON_HEADERS, WB_HEADERS
from tallyshelf.plans.stock.low_stock import (
    BLOCKS,
    COVER_THRESHOLD,
    ROW_KEY,
    find_low_stock_items,
)
from tallyshelf.session import checkpoint, concurrently, output_folder
from tallyshelf.sinks.reports import format_display_columns, publish_report


def report_publication(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = REPORT_DAY,
    blocks: Sequence[str] = BLOCKS,
    threshold: int = COVER_THRESHOLD,
    row_key: Sequence[str] = ROW_KEY,
    wb_headers: Mapping[str, str] = WB_HEADERS,
    ozon_headers: Mapping[str, str] = OZON_HEADERS,
    card_headers: Mapping[str, str] = CARD_HEADERS,
) -> DataFrame:
    """Publish both low-stock sheets and the card status report together, with display headers.

    The header mappings select the columns and give their display names. Low-stock rows are sorted
    by their first recent order. Returns the ``cells`` of each row of the two low-stock sheets,
    including the header row.
    """
    low_stock, cards = concurrently(
        spark,
        [
            lambda: checkpoint(
                find_low_stock_items(spark, data_dir, as_of, blocks, threshold, row_key)
            ),
            lambda: checkpoint(build_status_rows(spark, data_dir)),
        ],
    )
    low_stock = with_ordinal(low_stock, "place", ["marketplace", "ordinal"])
    start_positions = dict(low_stock.groupBy("marketplace").min("place").collect())
    cards = cards.orderBy(F.desc_nulls_last("updated_at"), "card_id")
    parts = {"card_status": cards.select(format_display_columns(cards, card_headers))}
    sheets = []
    for marketplace, headers in ((WB, wb_headers), (OZON, ozon_headers)):
        items = filter_marketplaces(low_stock, marketplace)
        display_columns = format_display_columns(low_stock, headers)
        parts[f"low_stock_{marketplace}"] = items.orderBy("place").select(
            display_columns
        )
        row_no = F.col("place") - start_positions.get(marketplace, 0) + 2
        header_cells = F.lit(list(headers.values()))
        header_row = spark.range(1, 2, 1, 1).select(
            F.lit(marketplace), "id", header_cells
        )
        sheet = header_row.union(
            items.select("marketplace", row_no, F.array(display_columns))
        )
        sheets.append(sheet.toDF("marketplace", "row_no", "cells"))
    publish_report(spark, output_folder(spark, out_dir, "manager_reports"), parts)
    return union_all(*sheets)
