"""Test approximate jobs against exact results and evaluate models on held-out data."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tallyshelf.jobs import JOBS
from tallyshelf.operators.classifier import TokenClassifier
from tallyshelf.plans.reviews.wording import terms
from tallyshelf.sinks.reports import latest_version_path
from tests.brute_force.conversions import parse_timestamp
from tests.helpers import (
    create_df,
    read_landed_rows,
    collect_rows,
    query_expected_rows,
    values,
)


def area_under_roc(labelled_scores: list[tuple[bool | None, float]]) -> float:
    positives, negatives = (
        [score for label, score in labelled_scores if label is target]
        for target in (True, False)
    )
    return fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def metrics(spark, report_dir: str) -> dict:
    return json.loads(
        Path(latest_version_path(spark, report_dir), "metrics.json").read_text()
    )


def read_placed_orders(data_dir: str) -> list[dict]:
    lines = read_landed_rows(data_dir, "order_lines")
    return [
        line
        for line in lines
        if line["operation"] == "Заказ" and line["item_code"] is not None
    ]


def test_approx_best_sellers_are_within_error_bound(spark, rough_dir):
    actual = values(JOBS["approx_best_sellers"](spark, rough_dir))
    assert {row[0] for row in actual} == {"WB", "OZON"}
    for marketplace in ("WB", "OZON"):
        exact_counts = Counter(
            o["item_code"]
            for o in read_placed_orders(rough_dir)
            if o["marketplace"] == marketplace
        )
        tolerance = exact_counts.total() * 0.005
        estimates = {
            item: (count, total)
            for row_marketplace, item, count, total in actual
            if row_marketplace == marketplace
        }
        assert estimates.keys() >= {
            item for item, count in exact_counts.items() if count >= 2 * tolerance
        }
        for item, (count, total) in estimates.items():
            assert exact_counts[item] >= tolerance
            assert (count, total) == (
                pytest.approx(exact_counts[item], abs=tolerance),
                exact_counts.total(),
            )


def test_approx_device_counts_merge_sketches_across_runs(spark, rough_dir, out_dir):
    devices_by_group = defaultdict(list)
    for row in query_expected_rows(rough_dir, "device_rows"):
        source = row["media_source"]
        campaign = row["campaign_id"]
        if row["feed"] == "conversions":
            for group in ((0, None, None), (1, source, None), (2, source, campaign)):
                devices_by_group[group].append(row["appsflyer_id"])

    JOBS["approx_campaign_devices"](
        spark, rough_dir, out_dir, feed_date=date(2025, 3, 24)
    )
    actual = values(JOBS["approx_campaign_devices"](spark, rough_dir, out_dir))
    assert len(actual) == len(devices_by_group)
    for *group, conversions, estimate in actual:
        device_ids = devices_by_group[tuple(group)]
        assert conversions == len(device_ids)
        assert estimate == pytest.approx(len(set(device_ids)), rel=0.05, abs=1)


def test_approx_install_delay_quantiles_are_within_rank_error(spark, rough_dir):
    delays_by_source = defaultdict(list)
    for row in read_landed_rows(rough_dir, "attribution_rows"):
        touch_time = parse_timestamp(row["attributed_touch_time"])
        install_time = parse_timestamp(row["install_time_dt"])
        if row["feed"] == "conversions" and touch_time and install_time:
            delay = install_time.replace(microsecond=0) - touch_time.replace(
                microsecond=0
            )
            delays_by_source[row["media_source"]].append(delay.total_seconds())

    actual = values(JOBS["approx_install_delays"](spark, rough_dir))
    assert {row[0]: row[1] for row in actual} == {
        source: len(delays) for source, delays in delays_by_source.items()
    }
    for source, count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            ranks = [
                n
                for n, delay in enumerate(sorted(delays_by_source[source]), start=1)
                if delay == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_fraud_screen_has_no_false_negatives_and_few_false_positives(
    spark, rough_dir, out_dir
):
    rows = query_expected_rows(rough_dir, "device_rows")
    fraud_devices = {row["appsflyer_id"] for row in rows if row["fraud"]}
    conversion_counts = Counter(
        row["appsflyer_id"] for row in rows if row["feed"] == "conversions"
    )

    actual = values(JOBS["approx_fraud_screen"](spark, rough_dir, out_dir))
    assert [row[:2] for row in actual] == sorted(conversion_counts.items())
    assert all(
        is_suspect for device, _, is_suspect in actual if device in fraud_devices
    )
    assert (
        fmean(
            is_suspect
            for device, _, is_suspect in actual
            if device not in fraud_devices
        )
        < 0.01
    )
    stored_filter_df = spark.read.parquet(
        latest_version_path(spark, f"{out_dir}/fraud_screen")
    )
    assert {data_type for _, data_type in stored_filter_df.dtypes} == {"bigint"}
    assert stored_filter_df.count() < len(fraud_devices) / 2


def test_fraud_risk_model_ranks_new_devices_without_label_leakage(
    spark, sample_dir, landing, out_dir
):
    scores_df = JOBS["fraud_risk_model"](spark, sample_dir, out_dir)
    auc = area_under_roc(values(scores_df, "reported", "score"))
    assert auc > 0.78
    assert metrics(spark, f"{out_dir}/fraud_risk_model")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)

    holdout_start, first_seen = date(2025, 3, 28), {}
    for row in sorted(
        query_expected_rows(sample_dir, "device_rows"), key=lambda row: row["feed_date"]
    ):
        if row["feed"] == "conversions":
            first_seen.setdefault(row["appsflyer_id"], row["feed_date"])
    new_devices = sorted(
        device for device in first_seen.items() if device[1] >= holdout_start
    )
    assert values(scores_df, "appsflyer_id", "first_seen") == new_devices

    feed_rows = read_landed_rows(sample_dir, "attribution_rows")
    landing.add(
        "attribution_rows",
        [
            r
            for r in feed_rows
            if r["feed"] == "conversions" or r["feed_date"] < holdout_start
        ],
    )
    leakage_free_df = JOBS["fraud_risk_model"](spark, landing.dir)
    assert values(leakage_free_df, "appsflyer_id", "score") == values(
        scores_df, "appsflyer_id", "score"
    )


def test_saved_review_model_scores_new_text(spark, rough_dir, out_dir):
    scores_df = JOBS["negative_review_model"](spark, rough_dir, out_dir)
    assert area_under_roc(values(scores_df, "negative", "score")) > 0.88
    assert scores_df.filter("score IS NULL OR score NOT BETWEEN 0 AND 1").isEmpty()
    assert values(scores_df, "review_id", "negative") == sorted(
        (row["review_id"], row["rating"] and row["rating"] <= 3)
        for row in query_expected_rows(rough_dir, "latest_reviews")
        if (row["text"] or "").strip()
        and (row["created_at"] or datetime.min) >= datetime(2025, 3, 24)
    )

    version_path = latest_version_path(spark, f"{out_dir}/negative_review_model")
    # Synthetic reviews. The last one has its negative term at the very end.
    texts = [
        "Сборка не подвела",
        "👍",
        "Сборка подвела",
        " СБОРКА\tПОДВЕЛА\n",
        "сборка " * 9999 + "подвела",
    ]
    new_reviews_df = create_df(spark, "n int, text string", enumerate(texts))
    new_reviews_df = new_reviews_df.select(
        "n", F.array_distinct(terms("text")).alias("terms")
    )
    new_scores_df = TokenClassifier.load(spark, f"{version_path}/model").score(
        new_reviews_df, "terms"
    )
    praise_score, emoji_score, *complaint_scores = (
        score for _, score in values(new_scores_df)
    )
    assert (
        praise_score
        < emoji_score
        < complaint_scores[0]
        == complaint_scores[1]
        == complaint_scores[2]
    )


def test_forecast_beats_velocity_baseline_without_data_leakage(
    spark, sample_dir, landing, out_dir
):
    holdout_start = date(2025, 3, 25)
    units_sold = Counter()
    for line in read_placed_orders(sample_dir):
        if line["ordered_at"] and line["qty"] is not None:
            units_sold[line["item_code"], line["ordered_at"].date()] += line["qty"]

    forecast_df = JOBS["demand_forecast"](spark, sample_dir, out_dir)
    rows = collect_rows(forecast_df)
    assert len(rows) == 7 * len(
        {item for item, day in units_sold if day < holdout_start}
    )
    for row in rows:
        recent_units = sum(
            units_sold[row["item_code"], date(2025, 3, day)] for day in (21, 22, 23, 24)
        )
        assert row["actual"] == units_sold[row["item_code"], row["forecast_date"]]
        assert (
            row["baseline"] == pytest.approx(recent_units / 3) and row["forecast"] >= 0
        )
    forecast_mae, baseline_mae = (
        fmean(abs(r[name] - r["actual"]) for r in rows)
        for name in ("forecast", "baseline")
    )
    assert forecast_mae < 0.85 * baseline_mae
    assert sum(r["forecast"] for r in rows) == pytest.approx(
        sum(r["actual"] for r in rows), rel=0.1
    )
    saved_metrics = metrics(spark, f"{out_dir}/demand_forecast")
    assert saved_metrics["forecast_mean_absolute_error"] == pytest.approx(forecast_mae)

    training_orders = [
        o
        for o in read_placed_orders(sample_dir)
        if o["ordered_at"] and o["ordered_at"].date() < holdout_start
    ]
    landing.add("order_lines", training_orders)
    leakage_free_forecast = [
        row[-1] for row in values(JOBS["demand_forecast"](spark, landing.dir))
    ]
    assert leakage_free_forecast == pytest.approx(
        [row[-1] for row in values(forecast_df)]
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outlier(spark, landing):
    days = [datetime(2025, 3, 24) - timedelta(days=n) for n in range(35)]
    volume = {day: 8 if day.weekday() == 5 else 4 for day in days} | {
        datetime(2025, 3, 19): 400
    }
    sales = [
        (item, day, volume[day] * weight // 4)
        for day in days
        for item, weight in zip("ab", (1, 3))
    ]
    landing.add(
        "order_lines",
        [
            {"operation": "Заказ", "item_code": item, "ordered_at": day, "qty": qty}
            for item, day, qty in sales
        ],
    )
    forecast = [row[-1] for row in values(JOBS["demand_forecast"](spark, landing.dir))]
    assert forecast == pytest.approx([1, 1, 1, 1, 2, 1, 1, 3, 3, 3, 3, 6, 3, 3])


def test_extracts_complaint_topics_per_brand(spark, landing):
    # Synthetic reviews as (SKU, rating, text, review count).
    review_specs = [
        (1, 1, "Lid leaks. Colour fine", 30),
        (1, 2, "cracked lid, parcel late", 10),
        (2, 2, "Parcel late!", 20),
        (2, 3, None, 5),
        (1, 5, "Lid fine, colour fine, parcel fine", 60),
        (2, 5, "Lid great; parcel early", 60),
    ]
    reviews = [review for *review, count in review_specs for _ in range(count)]
    common_fields = {"marketplace": "WB", "parsed_at": datetime(2025, 3, 1)}
    landing.add(
        "reviews",
        [
            common_fields | {"review_id": n, "sku": sku, "rating": rating, "text": text}
            for n, (sku, rating, text) in enumerate(reviews)
        ],
    )
    landing.add(
        "products", [{"row_id": 1, "marketplace": "WB", "fbo_sku": 1, "brand": "Pots"}]
    )
    assert values(JOBS["review_complaint_topics"](spark, landing.dir)) == [
        (None, None, 5, 0.2, 3.0, None, 60),
        (None, "parcel", 20, 0.8, 2.0, "late", 40),
        ("Pots", "lid", 40, 1.0, 1.25, "leaks", 0),
        ("Pots", "parcel", 10, 0.25, 2.0, "late", 30),
    ]
