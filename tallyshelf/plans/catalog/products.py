"""Catalogue lookups for listings, managers and first shipment dates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.functions.numbers import parse_sku
from tallyshelf.functions.text import first_token
from tallyshelf.operators.grouping import first_per_key
from tallyshelf.operators.joins import lookup
from tallyshelf.plans.common import LISTING_KEY
from tallyshelf.sources.tables import read_table


def base_code(column: str) -> Column:
    """Strip the variant ``_suffix`` from an item code."""
    return first_token(column, "_")


def surname(column: str) -> Column:
    """Extract a manager's surname, which comes first in catalogue names."""
    return first_token(column, " ")


def get_listings(products: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` deduplicated by marketplace and ``sku``, keeping the lowest ``row_id``."""
    listings = products.selectExpr("marketplace", "fbo_sku AS sku", "row_id", *columns)
    return first_per_key(
        listings.dropna(subset=LISTING_KEY), LISTING_KEY, ["row_id"]
    ).drop("row_id")


def get_staff(dictionaries: DataFrame) -> DataFrame:
    return dictionaries.filter("kind = 'user'").select("entry_id", "last_name", "email")


def first_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue row that has a brand and a shipment, with its earliest shipment date.

    The shipment ledger stores SKUs as free text, so they are parsed to numbers for the join.
    Planned shipments are included, so the date can be in the future.
    """
    shipments = read_table(spark, data_dir, "inventory_rows").filter(
        "ledger = 'shipment' AND ship_date IS NOT NULL"
    )
    first_ship_dates = shipments.groupBy(parse_sku("article").alias("sku")).agg(
        F.min("ship_date").alias("first_shipped")
    )
    branded_products = read_table(spark, data_dir, "products").filter(
        "brand IS NOT NULL"
    )
    branded_products = branded_products.selectExpr(
        "row_id",
        "fbo_sku AS sku",
        "brand",
        "barcode",
        "legal_entity",
        "line",
        "mp_article",
    )
    return lookup(branded_products, first_ship_dates, ["sku"], "inner")


def manager_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per manager surname and email address; the email is null if none is known."""
    managed_products = read_table(spark, data_dir, "products").filter(
        "manager IS NOT NULL"
    )
    managers = managed_products.groupBy(surname("manager").alias("last_name")).agg(
        F.count("*").alias("product_rows")
    )
    emails = (
        get_staff(read_table(spark, data_dir, "dictionaries")).drop("entry_id").dropna()
    )
    return managers.join(emails.distinct(), "last_name", "left").select(
        "last_name", "email", "product_rows"
    )
