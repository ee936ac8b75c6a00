"""Explode the nested arrays of OZON cards into one row per element."""

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.operators.ordering import with_ordinal
from tallyshelf.operators.partitioning import repartition_small_scan
from tallyshelf.plans.cards.documents import parse_documents
from tallyshelf.session import checkpoint, concurrently
from tallyshelf.sources.tables import read_table


def card_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per OZON card upload error, with its 1-based position within the card."""
    cards = read_table(spark, data_dir, "ozon_cards")
    cards = repartition_small_scan(
        cards.select("card_id", "product_id", "fbo_sku", "status")
    )
    cards = parse_documents(cards, "status")
    errors = cards.selectExpr("*", "posexplode(status.item_errors) AS (index, error)")
    return errors.selectExpr(
        "card_id", "index + 1 AS position", "product_id", "fbo_sku", "error.*"
    )


def card_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each OZON card's commissions by sale scheme; a card without any has position 0."""
    cards = read_table(spark, data_dir, "ozon_cards").select(
        "card_id", "product_id", "commissions"
    )
    cards = parse_documents(repartition_small_scan(cards), "commissions")
    commissions = cards.selectExpr(
        "*", "posexplode_outer(commissions) AS (index, commission)"
    )
    return commissions.selectExpr(
        "card_id", "coalesce(index + 1, 0) AS position", "product_id", "commission.*"
    )


def card_errors_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cards to errors by row number and flag the errors matched to the wrong card.

    This reproduces pasting the two lists side by side, so it shows how reliable a spreadsheet
    built that way is.
    """
    cards = read_table(spark, data_dir, "ozon_cards").select("card_id")
    errors = card_errors(spark, data_dir).selectExpr(
        "card_id AS error_card_id", "position", "description"
    )
    numbered_cards, numbered_errors = concurrently(
        spark,
        [
            lambda: with_ordinal(cards, "ordinal", ["card_id"]),
            lambda: with_ordinal(
                checkpoint(errors), "ordinal", ["error_card_id", "position"]
            ),
        ],
    )
    return numbered_cards.join(numbered_errors, "ordinal", "left").selectExpr(
        "card_id",
        "ordinal",
        "error_card_id",
        "description",
        "error_card_id != card_id AS misplaced",
    )
