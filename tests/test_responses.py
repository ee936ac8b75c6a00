"""Test jobs on synthetic API responses against hand-computed results."""

import gzip
import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tallyshelf.jobs import JOBS
from tallyshelf.operators.keys import DataError
from tallyshelf.plans.ads.campaign_stats import INCOMPLETE_PULLS
from tallyshelf.sinks.warehouse import Warehouse
from tests.brute_force import ads
from tests.helpers import assert_same_rows, values


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(2025, 3, 31, hour)


def make_response(
    response_id: int, endpoint: str, body: dict | str | bytes, hour: int = 9
) -> dict:
    row = {
        "response_id": response_id,
        "endpoint": endpoint,
        "pulled_at": timestamp_at_hour(hour),
        "account": "7",
    }
    if isinstance(body, bytes):
        return row | {"page": 1, "gz_body": body}
    return row | {
        "page": 1,
        "body": body if isinstance(body, str) else json.dumps(body),
    }


def make_report_body(*records: tuple[dict, dict]) -> dict:
    entries = [
        {"dimensions": dimensions, "metrics": metrics}
        for dimensions, metrics in records
    ]
    return {"code": 0, "data": {"list": entries}}


def make_rating_body(*skus: int) -> dict:
    groups = [{"key": "media", "conditions": [{"key": "video", "fulfilled": True}]}]
    return {"products": [{"sku": sku, "rating": 50, "groups": groups} for sku in skus]}


def test_trailing_text_invalidates_card_status_json(spark, landing):
    status = '{"item_errors":[{"code":"x"}]}'
    statuses = enumerate([status, f'{status},"state":"y"'])
    landing.add(
        "ozon_cards",
        [{"card_id": n, "product_id": n, "status": s} for n, s in statuses],
    )
    assert values(JOBS["card_errors"](spark, landing.dir), "card_id", "code") == [
        (0, "x")
    ]


def test_null_metric_overrides_dimension_with_same_name(spark, landing):
    body = make_report_body(({"spend": "9", "clicks": "4"}, {"spend": None}))
    landing.add("api_responses", [make_response(1, "report", body)])
    assert values(JOBS["report_page_rows"](spark, landing.dir), "spend", "clicks") == [
        (None, 4.0)
    ]


def test_campaign_load_stores_requested_metrics(spark, landing, out_dir):
    record = {"campaign_id": "c", "stat_time_day": "2025-03-31"}, {
        "spend": "2",
        "reach": "30",
    }
    landing.add("api_responses", [make_response(1, "report", make_report_body(record))])
    load_stats = JOBS["campaign_stats_load"]
    stats_df = load_stats(
        spark, landing.dir, out_dir, metrics=["spend", "reach", "likes"]
    )
    assert values(stats_df, "id", "spend", "reach", "likes") == [(1, 2.0, 30.0, None)]
    assert "clicks" not in stats_df.columns
    with pytest.raises(DataError, match="use another folder"):
        load_stats(spark, landing.dir, out_dir)


def test_failures_at_every_endpoint_are_recorded_with_their_message(
    spark, landing, out_dir
):
    responses = [
        make_response(1, "report", {"code": 40100, "message": "Slow down"}),
        make_response(2, "campaigns", {"code": 40105, "message": "No access"}),
        make_response(3, "report", '{"code": 0', hour=10),
        make_response(4, "report", make_report_body(({}, {})), hour=11),
        make_response(5, "rating", {"code": "3", "message": 5, "products": {}}),
        make_response(6, "rating", {"products": [5]}, hour=8),
    ]
    landing.add("api_responses", responses)
    JOBS["campaign_stats_load"](spark, landing.dir, out_dir)
    incomplete_pulls_df = Warehouse(spark, out_dir, "campaign_stats").read(
        INCOMPLETE_PULLS
    )
    assert values(
        incomplete_pulls_df, "endpoint", "stop_reason", "code", "message"
    ) == [
        ("campaigns", "api_error", 40105, "No access"),
        ("report", "api_error", 40100, "Slow down"),
        ("report", "bad_body", None, None),
    ]
    failure_log_df = JOBS["api_failure_log"](spark, landing.dir)
    assert values(
        failure_log_df, "response_id", "problem", "code", "message", "next_clean_pull"
    ) == [
        (1, "api_error", 40100, "Slow down", timestamp_at_hour(11)),
        (2, "api_error", 40105, "No access", None),
        (3, "bad_body", -1, None, timestamp_at_hour(11)),
        (5, "api_error", None, None, None),
    ]


def test_advertiser_report_accepts_arbitrary_field_names(spark, landing):
    export_fields = {
        "export_id": 1,
        "sheet": "advertisers",
        "run_date": date(2025, 3, 31),
    }
    sheet_rows = enumerate([["data.advertiser_ids"], ["['7', '8']"]], start=1)
    landing.add(
        "sheet_rows",
        [export_fields | {"row_no": n, "cells": cells} for n, cells in sheet_rows],
    )
    records = [
        ({"geo.country": "DE"}, {"cost per `x`": cost}) for cost in ("1.5", "2", "-")
    ]
    bodies = [make_report_body(records[0]), make_report_body(*records), {"code": 1}]
    landing.add(
        "api_responses",
        [make_response(n, "report", body, n) for n, body in enumerate(bodies)],
    )
    fields = {"dimensions": ["geo.country"], "metrics": ["cost per `x`"]}
    report_df = JOBS["advertiser_report"](spark, landing.dir, **fields)
    assert values(report_df) == [
        ("7", "DE", timestamp_at_hour(1), 3, 3.5),
        ("8", None, None, 0, None),
    ]


@pytest.mark.parametrize("job", ["stream_rating_refresh"])
def test_rating_refresh_rewrites_only_affected_partition(spark, landing, out_dir, job):
    skus = range(0, 30_000, 10)
    landing.add("api_responses", [make_response(1, "rating", make_rating_body(*skus))])
    files_before = set(JOBS[job](spark, landing.dir, out_dir).inputFiles())
    landing.add(
        "api_responses",
        [make_response(2, "rating", make_rating_body(*skus[:100]), hour=10)],
    )
    ratings_df = JOBS[job](spark, landing.dir, out_dir)
    assert values(ratings_df, "sku", "pulled_at") == [
        (n, timestamp_at_hour(10 if n < 1000 else 9)) for n in skus
    ]
    assert (
        len(
            {
                Path(file).parent.name
                for file in files_before ^ set(ratings_df.inputFiles())
            }
        )
        == 1
    )
    assert len(files_before) >= 15


def test_spend_alerts_with_custom_window_and_factor(spark, sample_dir):
    options = {"window_days": 4, "min_history_days": 2, "factor": Decimal("1.1")}
    expected = list(ads.spend_alerts(sample_dir, *options.values()))
    assert len({row["channel"] for row in expected}) == 5
    assert_same_rows(JOBS["ad_spend_alerts"](spark, sample_dir, **options), expected)


def test_extreme_spend_triggers_alert_without_error(spark, landing):
    daily_spend = enumerate([1, 1, 1, 1, 1e20], start=20)
    records = [
        {"campaignId": 1, "date": f"2025-03-{day}", "spend": spend}
        for day, spend in daily_spend
    ]
    body = gzip.compress(json.dumps(records).encode())
    landing.add("api_responses", [make_response(1, "sponsored", body)])
    alerts_df = JOBS["ad_spend_alerts"](spark, landing.dir)
    assert values(alerts_df, "spend", "usual_spend") == [(1e20, 1)]
