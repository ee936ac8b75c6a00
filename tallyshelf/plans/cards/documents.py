"""Schemas and parsing for the four JSON columns of an OZON card."""

from pyspark.sql import DataFrame

from tallyshelf.operators.documents import with_json

STOCK_FIELDS = ("coming", "present", "reserved")
COMMISSION_FIELDS = (
    "sale_schema",
    "percent",
    "min_value",
    "value",
    "delivery_amount",
    "return_amount",
)

_STOCKS = "struct<coming bigint, present bigint, reserved bigint>"

DOCUMENT_TYPES = {
    "status": """struct<
        state string, state_failed string, moderate_status string, decline_reasons array<string>,
        validation_state string, state_name string, state_description string, is_failed boolean,
        is_created boolean, state_tooltip string,
        item_errors array<struct<code string, field string, attribute_id bigint, state string,
            level string, attribute_name string, description string>>>""",
    "stocks": _STOCKS,
    "discounted_stocks": _STOCKS,
    "commissions": """array<struct<sale_schema string, percent double, min_value double,
        value double, delivery_amount double, return_amount double>>""",
}


def parse_documents(cards: DataFrame, *columns: str) -> DataFrame:
    """Replace the given JSON string columns with their parsed values, or null if malformed."""
    for column in columns:
        cards = with_json(cards, column, column, DOCUMENT_TYPES[column])
    return cards
