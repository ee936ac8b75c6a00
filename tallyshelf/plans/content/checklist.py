"""The content checklist for SKUs on the designers' watchlist."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.functions.labels import yes_no
from tallyshelf.functions.numbers import parse_sku
from tallyshelf.functions.text import is_blank
from tallyshelf.operators.grouping import first_per_key, last_per_key
from tallyshelf.operators.joins import lookup
from tallyshelf.plans.catalog.products import first_shipments
from tallyshelf.plans.common import REPORT_DAY
from tallyshelf.plans.content.media import media_gaps
from tallyshelf.plans.content.ratings import (
    ENTRY_ORDER,
    condition_entries,
    parse_ratings,
)
from tallyshelf.session import checkpoint, output_folder
from tallyshelf.sinks.reports import publish_report
from tallyshelf.sources.tables import read_responses, read_table

# Default rating conditions: maps each report column to the marketplace's condition description.
CONDITIONS = {
    "main_photo": "Есть главное фото",
    "three_photos": "Добавлено 3 изображения и более",
    "video": "Добавлено видео",
    "short_text": "Есть краткое описание",
    "long_text": "Есть подробное описание",
    "half_attributes": "Указана половина свойств",
}


def content_rating_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = REPORT_DAY,
    conditions: Mapping[str, str] = CONDITIONS,
) -> DataFrame:
    """Publish each watchlist SKU's rating, a yes/no flag per condition, and days without media.

    A SKU has one checklist per brand it is sold under. SKUs with no rating, no shipment or
    incomplete catalogue data still appear, with null checklist columns.
    """
    required_columns = ["mp_article", "legal_entity", "line"]
    shipments = (
        first_shipments(spark, data_dir)
        .drop("row_id", "barcode")
        .dropna(subset=required_columns)
    )
    # Days without media depend on two of the default conditions, even if those are not displayed.
    all_conditions = {**CONDITIONS, **conditions}
    ratings = _get_latest_ratings(
        read_responses(spark, data_dir, "rating"), all_conditions
    )
    checklists = lookup(
        first_per_key(shipments, ["sku", "brand"], required_columns),
        ratings,
        ["sku"],
        "inner",
    )
    checklists = checklists.select(
        "sku",
        "mp_article",
        "legal_entity",
        "brand",
        "line",
        "rating",
        *(yes_no(name).alias(name) for name in conditions),
        "first_shipped",
        *media_gaps(F.col("video"), F.col("three_photos"), as_of),
    )
    watchlist, _ = read_watchlist(read_table(spark, data_dir, "sheet_rows"))
    report = checkpoint(lookup(watchlist, checklists, ["sku"]))
    report_dir = output_folder(spark, out_dir, "content_rating_report")
    publish_report(spark, report_dir, {"checklist": report})
    return report


def watchlist_skus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the watchlist SKUs, including duplicates, and publish unparseable cells as rejects."""
    watchlist, rejects = read_watchlist(read_table(spark, data_dir, "sheet_rows"))
    publish_report(
        spark, output_folder(spark, out_dir, "watchlist_rejects"), {"cells": rejects}
    )
    return watchlist


def read_watchlist(sheet_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the unnamed third column into SKUs and non-blank rejects, skipping two header rows."""
    cells = sheet_rows.filter("sheet = 'watchlist' AND row_no >= 3")
    cells = cells.select("export_id", "row_no", F.get("cells", 2).alias("cell"))
    cells = cells.withColumn("sku", parse_sku("cell"))
    rejects = cells.filter(F.isnull("sku") & ~is_blank("cell"))
    return cells.filter("sku IS NOT NULL").drop("cell"), rejects.drop("sku")


def _get_latest_ratings(
    responses: DataFrame, conditions: Mapping[str, str]
) -> DataFrame:
    """Return each SKU's rating and condition flags from the latest API pull that rated it."""
    flags = (
        (
            F.count_if(F.col("fulfilled") & (F.col("description") == description)) > 0
        ).alias(name)
        for name, description in conditions.items()
    )
    rating = F.min_by("rating", F.struct(*ENTRY_ORDER)).alias("rating")
    entries_by_pull = condition_entries(parse_ratings(responses)).groupBy(
        "sku", "pulled_at"
    )
    return last_per_key(entries_by_pull.agg(rating, *flags), ["sku"], ["pulled_at"])
