"""Email digests that notify managers of their low-stock items."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.functions.literals import map_lookup
from tallyshelf.functions.numbers import plain_decimal
from tallyshelf.functions.text import escape_html
from tallyshelf.operators.grouping import first_per_key
from tallyshelf.operators.joins import matching
from tallyshelf.operators.ordering import with_running_total
from tallyshelf.plans.catalog.products import get_staff, surname
from tallyshelf.plans.common import OZON, REPORT_DAY, WB
from tallyshelf.plans.stock.low_stock import (
    BLOCKS,
    COVER_THRESHOLD,
    find_low_stock_items,
)
from tallyshelf.session import checkpoint, output_folder
from tallyshelf.sinks.reports import publish_table
from tallyshelf.sources.tables import read_table

SENDER = "stock@seller.example"
SUBJECT = "Остатки"

# Maps each report column to its label on the card, in display order.
CARD_LINES = {
    "manager": "КМ",
    "marketplace": "МП",
    "brand": "Бренд",
    "card_name": "Наименование {name}",
    "sku": "Артикул",
    "item_code": "ЛЮМ",
    "main_warehouse": "Главный склад по заказам",
    "warehouse": "Склад",
    "velocity": "Ср заказы общие для карточки (за 3 дня)",
    "cover": "Оборачиваемость общая",
    "own_stock": "Остаток 1с",
    "stock": "Остаток МП: {name}",
    "receiving": "На приемке",
    "price": "Ваша цена {code}",
    "margin_label": "ВП {code}",
}

# Per-marketplace values for the label placeholders above.
_MARKETPLACE_LABELS = {
    WB: {"name": "ВБ", "code": "WB"},
    OZON: {"name": "Озон", "code": "Озон"},
}

_FRACTIONAL_COLUMNS = {"velocity", "cover", "stock", "receiving", "price"}


def low_stock_cards(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORT_DAY,
    blocks: Sequence[str] = BLOCKS,
    threshold: int = COVER_THRESHOLD,
) -> DataFrame:
    """Render each low-stock item as an HTML card with its image, metrics and marketplace labels."""
    items = find_low_stock_items(spark, data_dir, as_of, blocks, threshold)
    return items.select(
        "item_code", "barcode", "marketplace", "last_name", _render_card().alias("card")
    )


def manager_digests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = REPORT_DAY,
    blocks: Sequence[str] = BLOCKS,
    threshold: int = COVER_THRESHOLD,
    sender: str = SENDER,
) -> DataFrame:
    """Overwrite the outbox with one email per manager address, with all their low-stock cards.

    Managers with no low-stock items get an empty email. No emails are sent. Each body is a single
    column value, so use :func:`manager_digest_pages` if a manager has too many items for one email.
    """
    recipients, cards = _build_recipients_and_cards(
        spark, data_dir, as_of, blocks, threshold
    )
    outbox = _build_emails(recipients, cards.withColumn("page", F.lit(1)), sender).drop(
        "page"
    )
    return publish_table(outbox, output_folder(spark, out_dir, "manager_digests"))


def manager_digest_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = REPORT_DAY,
    blocks: Sequence[str] = BLOCKS,
    threshold: int = COVER_THRESHOLD,
    sender: str = SENDER,
    cards_per_mail: int = 50,
) -> DataFrame:
    """Overwrite the outbox with digests paginated to at most ``cards_per_mail`` cards per email."""
    recipients, cards = _build_recipients_and_cards(
        spark, data_dir, as_of, blocks, threshold
    )
    cards = with_running_total(
        checkpoint(cards), "place", F.lit(1), ["last_name"], ["ordinal"]
    )
    page = F.ceil(F.col("place") / cards_per_mail)
    outbox = _build_emails(recipients, cards.withColumn("page", page), sender)
    return publish_table(outbox, output_folder(spark, out_dir, "manager_digest_pages"))


def _render_card() -> Column:
    labels = {
        marketplace: [label.format(**placeholders) for label in CARD_LINES.values()]
        for marketplace, placeholders in _MARKETPLACE_LABELS.items()
    }
    values = [
        plain_decimal(c) if c in _FRACTIONAL_COLUMNS else F.col(c).cast("string")
        for c in CARD_LINES
    ]
    lines = F.zip_with(
        map_lookup("marketplace", labels, "array<string>"),
        F.array(*values),
        lambda label, value: F.format_string(
            "<b>%s: %s</b><br>", label, escape_html(value)
        ),
    )
    template = '<img src="%s" width="20%%" height="20%%"><br>%s<br><br>'
    return F.format_string(template, escape_html("image"), F.array_join(lines, ""))


def _build_recipients_and_cards(
    spark: SparkSession,
    data_dir: str,
    as_of: date,
    blocks: Sequence[str],
    threshold: int,
) -> tuple[DataFrame, DataFrame]:
    """Return recipients, deduplicated by email keeping the first entry, and the managers' cards."""
    managers = read_table(spark, data_dir, "products").select(
        surname("manager").alias("last_name")
    )
    addresses = get_staff(read_table(spark, data_dir, "dictionaries")).dropna(
        subset="email"
    )
    recipients = first_per_key(
        matching(addresses, managers, ["last_name"]), ["email"], ["entry_id"]
    )
    items = find_low_stock_items(spark, data_dir, as_of, blocks, threshold)
    items = matching(items, addresses, ["last_name"])
    return recipients, items.select(
        "last_name", "ordinal", _render_card().alias("card")
    )


def _build_emails(recipients: DataFrame, cards: DataFrame, sender: str) -> DataFrame:
    sorted_cards = F.sort_array(F.collect_list(F.struct("ordinal", "card")))
    bodies = cards.groupBy("last_name", "page").agg(
        F.count("*").alias("cards"),
        F.array_join(sorted_cards["card"], "").alias("html"),
    )
    emails = recipients.join(bodies, "last_name", "left").select(
        F.col("email").alias("recipient"),
        "last_name",
        F.lit(sender).alias("sender"),
        F.lit(SUBJECT).alias("subject"),
        "page",
        "cards",
        "html",
    )
    return emails.fillna({"page": 1, "cards": 0, "html": ""})
