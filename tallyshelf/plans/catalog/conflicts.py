"""Detect listings with conflicting catalogue rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.operators.joins import lookup
from tallyshelf.plans.common import LISTING_KEY, MARKETPLACES, filter_marketplaces
from tallyshelf.sources.tables import read_table


def catalog_conflicts(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Sequence[str] = ("manager", "brand", "legal_entity", "line"),
) -> DataFrame:
    """Return each conflicting value of ``fields`` among a listing's catalogue rows.

    Reports silently use a listing's first row, so its value is flagged as ``in_use``.
    Values are compared exactly, and null counts as a distinct value.
    """
    products = filter_marketplaces(
        read_table(spark, data_dir, "products"), *MARKETPLACES
    )
    value_columns = [F.col(name).cast("string").alias(name) for name in fields]
    id_columns = ["marketplace", F.col("fbo_sku").alias("sku"), "row_id"]
    unpivoted = products.filter("fbo_sku != 0").unpivot(
        id_columns, value_columns, "field", "value"
    )
    field_key = [*LISTING_KEY, "field"]
    value_counts = unpivoted.groupBy(*field_key, "value").agg(
        F.count("*").alias("product_rows"), F.min("row_id").alias("first_row_id")
    )
    field_stats = value_counts.groupBy(*field_key).agg(
        F.min("first_row_id").alias("used_row_id"),
        F.count("product_rows").alias("variants"),
    )
    conflicts = lookup(
        value_counts, field_stats.filter("variants > 1"), field_key, "inner"
    )
    return conflicts.select(
        *value_counts.columns, F.expr("first_row_id = used_row_id AS in_use")
    )
