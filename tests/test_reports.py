"""Test the outputs and options of reporting jobs, mostly against hand-computed results."""

import gzip
import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyshelf.jobs import JOBS
from tallyshelf.operators.keys import DataError
from tallyshelf.sinks.reports import latest_version_path
from tests.helpers import (
    assert_same_rows,
    read_report_rows,
    query_expected_rows,
    values,
)

DAY = date(2024, 1, 10)


@pytest.fixture
def shop(landing):
    """Seed shop data. Days of cover on 10 January: pot 6.5 (WB), pan exactly 7 (WB), lid 0 (OZON)."""
    pot = {"item_code": "pot", "barcode": "1", "marketplace": "WB", "wb_id": " 011"}
    pan = {"item_code": "pan", "barcode": "2", "marketplace": "WB", "wb_id": "12.0"}
    lid = {"item_code": "lid", "barcode": None, "marketplace": "OZON", "ozon_sku": "11"}
    orders = [(product, day, 3) for day in range(6, 11) for product in (pot, pan)] + [
        (lid, 10, 1)
    ]
    order_fields = {
        "operation": "Заказ",
        "block": "kitchen",
        "loaded_at": datetime(2024, 1, 11),
    }
    landing.add(
        "order_lines",
        [
            product
            | order_fields
            | {"line_id": n, "ordered_at": datetime(2024, 1, day), "qty": qty}
            for n, (product, day, qty) in enumerate(orders)
        ],
    )
    inventory_rows = [
        {"ledger": "wb", "sku": 11, "qty": 20},
        {"ledger": "wb", "sku": 12, "qty": 28},
        {"ledger": "shipment", "barcode": "1", "qty": 6, "ship_date": DAY},
        {
            "ledger": "shipment",
            "barcode": "1",
            "qty": 99,
            "ship_date": DAY + timedelta(days=1),
        },
        {"ledger": "own", "article": "pot_red", "qty": Decimal("0.5")},
        {"ledger": "receipt", "article": "pot", "warehouse": "ОСНОВНОЙ 2", "qty": 4},
    ]
    landing.add(
        "inventory_rows", [row | {"row_id": n} for n, row in enumerate(inventory_rows)]
    )
    cost_fields = {"marketplace": "WB", "fbo_sku": 11, "a": Decimal("0.5"), "b": -100}
    landing.add(
        "products",
        [
            {"row_id": 1, "item_code": "pot_red", "manager": "Orlova <A&B>"}
            | cost_fields,
            {"row_id": 2, "item_code": "lid", "manager": "Orlova"},
            {"row_id": 3, "item_code": "pan", "manager": "Petrov"},
        ],
    )
    price_fields = {
        "wb_id": 11,
        "price": 1000,
        "discount": 20,
        "actual_date": datetime(2024, 1, 7),
    }
    landing.add("prices", [{"price_id": 1, "marketplace": "WB"} | price_fields])
    # Synthetic users. Petrov shares Orlova's email address and also has a separate one.
    users = [
        ("Orlova", "o@shop.example"),
        ("Petrov", "o@shop.example"),
        ("Petrov", "p@shop.example"),
    ]
    landing.add(
        "dictionaries",
        [
            {"entry_id": n, "kind": "user", "last_name": name, "email": email}
            for n, (name, email) in enumerate(users)
        ],
    )
    return landing.dir


def test_low_stock_report_is_replaced_per_marketplace(spark, shop, out_dir):
    def read_published_rows(marketplace: str, *columns: str) -> list[tuple]:
        rows = read_report_rows(spark, f"{out_dir}/low_stock_report", marketplace)
        return sorted(tuple(row[name] for name in columns) for row in rows)

    JOBS["low_stock_report"](spark, shop, out_dir, as_of=DAY, blocks=["kitchen"])
    columns = (
        "item_code",
        "stock",
        "velocity",
        "cover",
        "margin_label",
        "main_warehouse",
        "trend",
    )
    assert read_published_rows("WB", *columns) == [
        ("pot", "20.0", "4.0", "6.5", "37.5%", "ОСНОВНОЙ 2", "Нейтрально")
    ]
    assert read_published_rows("OZON", *columns) == [
        ("lid", "NaN", "0.3", "0.0", "%", "Отсутствует", "Падение")
    ]

    JOBS["low_stock_report"](
        spark, shop, out_dir, as_of=DAY, blocks=["kitchen"], threshold=8
    )
    assert read_published_rows("WB", "item_code") == [("pan",), ("pot",)]


def test_own_stock_partially_covers_replenishment_needs(spark, shop):
    needs_df = JOBS["replenishment_needs"](spark, shop, as_of=DAY, blocks=["kitchen"])
    assert values(needs_df, "item_code", "needed", "allocated", "shortfall") == [
        ("lid", 3, 0, 3),
        ("pot", 2, 1, 1),
    ]


def test_outbox_has_one_email_per_recipient_or_page(spark, shop, out_dir):
    options = {"as_of": DAY, "blocks": ["kitchen"], "sender": "robot@shop.example"}
    for _ in range(2):
        JOBS["manager_digests"](spark, shop, out_dir, **options)
    outbox_df = spark.read.parquet(
        latest_version_path(spark, f"{out_dir}/manager_digests")
    )
    full_digest, empty_digest = values(
        outbox_df, "recipient", "sender", "cards", "html"
    )
    assert empty_digest == ("p@shop.example", "robot@shop.example", 0, "")
    assert full_digest[2] == 2
    assert full_digest[3].index("КМ: Orlova &lt;A&amp;B&gt;") < full_digest[3].index(
        "<b>Остаток МП: Озон: </b>"
    )

    pages_df = JOBS["manager_digest_pages"](
        spark, shop, out_dir, cards_per_mail=1, **options
    )
    first_page, second_page, _ = values(pages_df, "recipient", "page", "html")
    assert (first_page[1], second_page[1], first_page[2] + second_page[2]) == (
        1,
        2,
        full_digest[3],
    )


def test_sku_requests_are_batched_for_large_account(spark, landing, like_a_cluster):
    cards = [
        {"card_id": n, "product_id": n, "fbo_sku": 200 - n, "entity_name": "Ltd"}
        for n in range(201)
    ]
    landing.add("ozon_cards", cards)
    landing.add(
        "dictionaries",
        [{"entry_id": 1, "kind": "account", "entity_name": "Ltd", "account_id": "7"}],
    )
    batches = values(
        JOBS["sku_request_batches"](spark, landing.dir),
        "batch_no",
        "sku_count",
        "payload",
    )
    assert [batch[:2] for batch in batches] == [(0, 99), (1, 100), (2, 1)]
    assert (
        batches[0][2].startswith('{"skus":["1","2",')
        and batches[2][2] == '{"skus":["200"]}'
    )


def test_card_report_is_sorted_and_lists_unreadable_json(
    spark, landing, out_dir, like_a_cluster
):
    item_errors = [{"description": "a"}, {}, {"description": "b"}]
    status_json = json.dumps({"state": "declined", "item_errors": item_errors})
    # The first card's JSON is intentionally malformed.
    cards = [
        {
            "updated_at": None,
            "status": status_json[:-2],
            "stocks": '{"present": 3}',
            "commissions": "{}",
        },
        {"updated_at": datetime(2025, 3, 1), "status": status_json},
        {
            "updated_at": datetime(2025, 3, 2),
            "status": '{"state": "new", "item_errors": {}}',
        },
    ]
    landing.add(
        "ozon_cards",
        [card | {"card_id": n, "product_id": n} for n, card in enumerate(cards)],
    )
    JOBS["card_status_report"](spark, landing.dir, out_dir)

    report_dir = f"{out_dir}/card_status_report"
    published_rows = read_report_rows(spark, report_dir, "cards")
    assert [
        (row["state"], row["errors"], row["stock_present"]) for row in published_rows
    ] == [
        ("new", "отсуствуют", "NaN"),
        ("отклонено", "a; b", "NaN"),
        ("NaN", "отсуствуют", "3"),
    ]
    unreadable_rows = read_report_rows(spark, report_dir, "unreadable_json")
    assert [tuple(row.values()) for row in unreadable_rows] == [
        ("0", "status"),
        ("0", "commissions"),
    ]


def test_only_reviews_that_are_still_negative_are_reported(spark, landing, out_dir):
    noon = datetime(2024, 1, 10, 12)
    # (review_id, created_at offset, parsed_at offset, rating), with offsets in hours from noon.
    snapshots = [
        (1, -3, 0, 2),
        (1, -3, 0, 2),
        (2, 0, 1, 1),
        (3, -1, 0, 1),
        (3, -1, 99, 5),
    ]
    snapshots += [
        (4, -1, 0, 5),
        (4, -1, 1, 1),
        (5, -1, 0, 3),
        (6, -1, 0, None),
        (7, -4, 0, 1),
    ]
    landing.add(
        "reviews",
        [
            {"review_id": review_id, "marketplace": "WB", "rating": rating}
            | {
                "created_at": noon + timedelta(hours=created_offset),
                "parsed_at": noon + timedelta(hours=parsed_offset),
            }
            for review_id, created_offset, parsed_offset, rating in snapshots
        ],
    )
    JOBS["negative_reviews_report"](
        spark, landing.dir, out_dir, as_of=noon, hours=3, max_rating=2
    )
    rows = read_report_rows(spark, f"{out_dir}/negative_reviews_report", "reviews")
    assert sorted(row["review_id"] for row in rows) == ["1", "4"]


def test_checklist_uses_custom_conditions(spark, sample_dir, out_dir):
    conditions = {"clip": "Добавлено видео", "hologram": "No card has this"}
    report_df = JOBS["content_rating_report"](
        spark, sample_dir, out_dir, conditions=conditions
    )
    default_rows = query_expected_rows(sample_dir, "content_rating_report")
    assert "video" not in report_df.columns
    assert_same_rows(
        report_df,
        [
            r | {"clip": r["video"], "hologram": r["video"] and "Нет"}
            for r in default_rows
        ],
    )
    assert len(
        read_report_rows(spark, f"{out_dir}/content_rating_report", "checklist")
    ) == len(default_rows)


def make_sheet_rows(sheet_name: str, *rows: list) -> list[dict]:
    export_fields = {"export_id": 1, "sheet": sheet_name, "run_date": DAY}
    return [
        export_fields | {"row_no": n, "cells": cells}
        for n, cells in enumerate(rows, start=1)
    ]


def test_watchlist_reports_invalid_sku_cells(spark, landing, out_dir):
    cells = [["", "", text] for text in ("1", "2", " 007.0", "n/a", " ")]
    landing.add("sheet_rows", make_sheet_rows("watchlist", *cells, ["short"]))
    assert values(JOBS["watchlist_skus"](spark, landing.dir, out_dir), "sku") == [(7,)]
    rejects = read_report_rows(spark, f"{out_dir}/watchlist_rejects", "cells")
    assert [row["cell"] for row in rejects] == ["n/a"]


def test_strict_sheet_checks_raise_data_error(spark, landing, out_dir):
    landing.add(
        "sheet_rows", make_sheet_rows("site", ["Day", "Revenue"], ["31.03.2025", " "])
    )
    with pytest.raises(DataError, match="Visitors"):
        JOBS["sheet_header_check"](spark, landing.dir, strict=True)
    with pytest.raises(DataError, match="31.03.2025"):
        JOBS["sheet_cell_rejects"](spark, landing.dir, out_dir, strict=True)
    assert (
        spark.read.parquet(
            latest_version_path(spark, f"{out_dir}/sheet_cell_rejects")
        ).count()
        == 1
    )


def test_manager_reports_use_custom_headers_and_row_key(spark, shop, out_dir):
    options = {
        "as_of": DAY,
        "blocks": ["kitchen"],
        "row_key": ["item_code", "ordered_at"],
    }
    headers = {"cover": "Days, left", "item_code": "Item no.", "brand": "Brand"}
    sheets_df = JOBS["report_publication"](
        spark, shop, out_dir, wb_headers=headers, **options
    )
    pot = {"Days, left": "6.5", "Item no.": "pot", "Brand": "NaN"}
    assert (
        read_report_rows(spark, f"{out_dir}/manager_reports", "low_stock_WB")
        == [pot] * 4
    )
    assert values(sheets_df.filter("marketplace = 'WB'"), "row_no", "cells") == [
        (1, list(pot)),
        *((row_no, list(pot.values())) for row_no in range(2, 6)),
    ]
    (lid,) = read_report_rows(spark, f"{out_dir}/manager_reports", "low_stock_OZON")
    assert (lid["sku OZON"], lid["Баркод"]) == ("11", "NaN")


def test_card_report_is_published_with_display_headers(spark, sample_dir, out_dir):
    JOBS["report_publication"](spark, sample_dir, out_dir)
    cards = read_report_rows(spark, f"{out_dir}/manager_reports", "card_status")
    assert len(cards) == len(query_expected_rows(sample_dir, "card_status_report"))
    assert {"Наименование", "Минимальная комиссия"} < cards[0].keys()
