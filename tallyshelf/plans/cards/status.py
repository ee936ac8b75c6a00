"""The flattened, localised status report for OZON cards, and its summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshelf.functions.labels import recode, yes_no
from tallyshelf.functions.times import truncate_to_second
from tallyshelf.operators.grouping import last_per_key
from tallyshelf.operators.joins import lookup
from tallyshelf.operators.partitioning import repartition_small_scan
from tallyshelf.plans.cards.documents import (
    COMMISSION_FIELDS,
    DOCUMENT_TYPES,
    STOCK_FIELDS,
    parse_documents,
)
from tallyshelf.plans.catalog.products import get_listings
from tallyshelf.plans.common import OZON, filter_marketplaces
from tallyshelf.session import checkpoint, output_folder
from tallyshelf.sinks.reports import column_widths, publish_report
from tallyshelf.sources.tables import read_table

# Display labels for the marketplace's status codes, keyed by status field.
STATUS_LABELS = {
    "state": {
        "price_sent": "цена отправлена",
        "pdf_delivered": "pdf доставлено",
        "declined": "отклонено",
        "unmatched": "нет совпадений",
        "moderated": "модерируется",
        "sku_created": "артикуль создан",
        "create_variant": "создать вариант",
        "imported": "импортирован",
    },
    "state_failed": {
        "price_sent": "цена отправлена",
        "pdf_delivered": "pdf доставлено",
        "create_variant": "создать вариант",
        "imported": "импортирован",
        "pics_delivered": "фото доставлены",
        "pics_stored": "фото сохранены",
        "validated": "проверено",
        "hang": "висит",
        "item_created": "товар создан",
        "offer_validated": "предложение подтверждено",
        "variant_wait": "ожидание варианта",
    },
    "moderate_status": {
        "approved": "одобрено",
        "declined": "отклонено",
        "in-moderating": "в модерации",
        "postmoderation": "постмодерация",
    },
    "validation_state": {
        "success": "успешно",
        "fail": "неуспешно",
        "pending": "в процессе",
    },
}

# Placeholders for a missing catalogue field and a card without errors, spelled as in the report.
NOT_IN_CATALOG = "отсуствует"
NO_ERRORS = "отсуствуют"

_CATALOG_FIELDS = ("item_code", "brand", "line")
_LISTING_FLAGS = ("is_fbo_visible", "is_fbs_visible", "archived", "is_discounted")


def card_status_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one human-readable row per OZON card, most recently updated first.

    Each row has the card's status, errors, stock and first commission. Malformed JSON nulls only
    the fields parsed from it, and the affected cards are listed in a second part of the report.
    """
    status_rows = checkpoint(build_status_rows(spark, data_dir))
    report = status_rows.drop("unreadable")
    parts = {
        "cards": report.orderBy(F.desc_nulls_last("updated_at"), "card_id"),
        "unreadable_json": status_rows.select(
            "card_id", F.explode("unreadable").alias("column_name")
        ),
    }
    publish_report(spark, output_folder(spark, out_dir, "card_status_report"), parts)
    return report


def report_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the width in characters needed by each string and integer column of the report."""
    return column_widths(build_status_rows(spark, data_dir))


def card_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise products, products with errors and the affected stock by legal entity and state.

    Cards are deduplicated by product, keeping the most recently updated one.
    """
    card_columns = ["product_id", "updated_at", "card_id", "entity_name", "archived"]
    cards = read_table(spark, data_dir, "ozon_cards").select(
        *card_columns, "status", "stocks"
    )
    cards = parse_documents(
        repartition_small_scan(cards), "status", "stocks"
    ).selectExpr(
        *card_columns,
        "status.state",
        "array_size(status.item_errors) > 0 AS failing",
        "stocks.present",
    )
    stock_with_errors = F.sum(F.when(F.col("failing"), F.col("present")))
    return (
        last_per_key(cards, ["product_id"], ["updated_at", "card_id"])
        .groupBy("entity_name", "state")
        .agg(
            F.count("*").alias("products"),
            F.count_if("archived").alias("archived"),
            F.count_if("failing").alias("with_errors"),
            F.zeroifnull(stock_with_errors).alias("stock_with_errors"),
        )
    )


def build_status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report rows, with ``unreadable`` listing the JSON columns that failed to parse."""
    products = filter_marketplaces(read_table(spark, data_dir, "products"), OZON)
    catalog = get_listings(products, *_CATALOG_FIELDS).withColumnRenamed(
        "sku", "fbo_sku"
    )
    cards = repartition_small_scan(
        read_table(spark, data_dir, "ozon_cards")
    ).withColumn("sent", _non_null_documents())
    cards = lookup(parse_documents(cards, *DOCUMENT_TYPES), catalog, ["fbo_sku"])

    errors = F.array_compact("status.item_errors.description")
    flattened = cards.select(
        "card_id",
        truncate_to_second("updated_at").alias("updated_at"),
        "fbo_sku",
        "product_id",
        *_CATALOG_FIELDS,
        "name",
        *_LISTING_FLAGS,
        "status.*",
        F.when(F.array_size(errors) > 0, F.array_join(errors, "; ")).alias("errors"),
        *(F.col(f"stocks.{name}").alias(f"stock_{name}") for name in STOCK_FIELDS),
        *(
            F.col(f"discounted_stocks.{name}").alias(f"discounted_{name}")
            for name in STOCK_FIELDS
        ),
        *(
            F.get("commissions", 0)[name].alias(f"commission_{name}")
            for name in COMMISSION_FIELDS
        ),
        F.array_except("sent", _non_null_documents()).alias("unreadable"),
    )
    return (
        flattened.drop("item_errors")
        .withColumns(
            {name: recode(name, labels) for name, labels in STATUS_LABELS.items()}
        )
        .withColumns(
            {
                name: yes_no(name)
                for name in (*_LISTING_FLAGS, "is_failed", "is_created")
            }
        )
        .fillna({**dict.fromkeys(_CATALOG_FIELDS, NOT_IN_CATALOG), "errors": NO_ERRORS})
    )


def _non_null_documents() -> Column:
    return F.array_compact(
        F.array(*(F.when(F.isnotnull(name), name) for name in DOCUMENT_TYPES))
    )
