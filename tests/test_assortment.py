"""Test assortment classes and catalog conflicts against hand-computed results on synthetic rows."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyshelf.jobs import JOBS
from tests.helpers import read_report_rows, values


def test_listings_at_class_boundaries_are_classified_using_exact_sums(
    spark, landing, out_dir
):
    weekly_units = {
        1: [60, 20],
        2: [15, 0],
        3: [2, 0],
        4: [1, 1],
        5: [3, -2],
        6: [1, -1],
    }
    order_lines = [
        {
            "line_id": 10 * sku + week,
            "operation": "Заказ",
            "marketplace": "WB",
            "qty": qty,
        }
        | {
            "wb_id": str(sku),
            "ordered_at": datetime(2025, 3, 23, 23) + timedelta(hours=week),
        }
        for sku, units in weekly_units.items()
        for week, qty in enumerate(units)
    ]
    landing.add(
        "order_lines",
        [*order_lines, order_lines[0] | {"ordered_at": datetime(2025, 3, 31)}],
    )
    price = {
        "marketplace": "WB",
        "price": Decimal("0.7001"),
        "discount": Decimal("33.3333"),
    }
    price |= {"actual_date": datetime(2025, 1, 1)}
    landing.add(
        "prices", [price | {"price_id": sku, "wb_id": sku} for sku in weekly_units]
    )
    landing.add(
        "inventory_rows", [{"row_id": 1, "ledger": "ozon", "sku": 7, "qty": Decimal(4)}]
    )

    options = {"last_day": date(2025, 3, 30), "weeks": 2}
    classes_df = JOBS["assortment_classes"](spark, landing.dir, out_dir, **options)
    assert values(
        classes_df, "sku", "revenue_class", "variation", "demand_class", "stock"
    ) == [
        (1, "A", 0.5, "X", 0),
        (2, "B", 1.0, "Y", 0),
        (3, "C", 1.0, "Y", 0),
        (4, "C", 0.0, "X", 0),
        (5, "C", 5.0, "Z", 0),
        (6, "C", None, "idle", 0),
        (7, "C", None, "idle", 4),
    ]
    ozon_rows = read_report_rows(spark, f"{out_dir}/assortment_classes", "OZON")
    assert [(row["sku"], row["share_above"]) for row in ozon_rows] == [("7", "NaN")]


def test_null_and_whitespace_differences_are_conflicts_but_duplicates_are_not(
    spark, landing
):
    brands = [
        (1, None),
        (1, "A"),
        (1, "A "),
        (1, "A"),
        (2, "B"),
        (2, "B"),
        (0, "C"),
        (0, "D"),
    ]
    rows = [
        {
            "row_id": n,
            "marketplace": "WB",
            "fbo_sku": sku,
            "brand": brand,
            "line": str(n),
        }
        for n, (sku, brand) in enumerate(brands)
    ]
    landing.add("products", rows)
    conflicts_df = JOBS["catalog_conflicts"](spark, landing.dir, fields=["brand", "a"])
    assert values(conflicts_df.drop("marketplace")) == [
        (1, "brand", None, 1, 0, True),
        (1, "brand", "A", 2, 1, False),
        (1, "brand", "A ", 1, 2, False),
    ]
