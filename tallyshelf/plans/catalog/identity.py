"""Entity resolution for item codes that refer to the same product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.functions.text import is_blank
from tallyshelf.operators.columns import union_all
from tallyshelf.operators.components import connected_components
from tallyshelf.operators.joins import lookup
from tallyshelf.plans.catalog.products import base_code
from tallyshelf.sources.tables import read_table


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group item codes into connected components, linked by a shared barcode or listing.

    An item keeps its barcode or SKU when its code changes, so its history is spread over a
    chain of codes. Each group is identified by its smallest code.
    """
    products = read_table(spark, data_dir, "products")
    products = products.withColumn("item_code", base_code("item_code")).filter(
        "item_code != ''"
    )
    components = connected_components(_links(products)).withColumnRenamed(
        "node", "item_code"
    )
    codes = (
        products.select("item_code").distinct().join(components, "item_code", "left")
    )
    codes = codes.select(
        "item_code", F.coalesce("root", "item_code").alias("group_code")
    )
    group_sizes = codes.groupBy("group_code").agg(F.count("*").alias("group_size"))
    return lookup(codes, group_sizes, ["group_code"])


def _links(products: DataFrame) -> DataFrame:
    """Link each code to the smallest one sharing an identifier: n edges for n codes, not n^2."""
    listed_products = products.filter("marketplace IS NOT NULL AND fbo_sku != 0")
    identifiers = union_all(
        products.filter(~is_blank("barcode")).select("item_code", "barcode"),
        listed_products.select("item_code", "marketplace", "fbo_sku"),
    )
    join_key = ["barcode", "marketplace", "fbo_sku"]
    min_codes = identifiers.groupBy(*join_key).agg(F.min("item_code").alias("smallest"))
    return lookup(identifiers, min_codes, join_key, "inner", nulls_match=True).select(
        "item_code", "smallest"
    )
