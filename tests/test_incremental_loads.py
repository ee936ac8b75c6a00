"""Test that nightly loads, backfills and reruns after a failure produce the same tables."""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pytest

from tallyshelf.jobs import JOBS
from tallyshelf.plans.ads.campaign_stats import campaign_stats_load
from tallyshelf.plans.attribution.mailbox import mail_skipped_files
from tallyshelf.plans.worksheets.loads import (
    worksheets_warehouse_run,
)
from tallyshelf.sinks.files import Folder
from tests.brute_force import ads
from tests.helpers import assert_same_rows


@pytest.fixture
def stop_before(monkeypatch):
    """Inject a one-time failure before publishing the version with the given path suffix."""
    original_create = Folder.create

    def inject_failure(path_suffix: str) -> None:
        def fail_once(folder: Folder, name: str, text: str = "") -> None:
            if f"{folder.path}/{name}".endswith(path_suffix):
                monkeypatch.setattr(Folder, "create", original_create)
                raise InterruptedError
            original_create(folder, name, text)

        monkeypatch.setattr(Folder, "create", fail_once)

    return inject_failure


def test_campaign_stats_load_with_custom_window_and_delete_key(
    spark, sample_dir, out_dir
):
    options = {"window_days": 3, "delete_key": ["campaign_id"]}
    campaign_stats_load(
        spark, sample_dir, out_dir, pulled_at=datetime(2025, 3, 30, 14), **options
    )
    result_df = campaign_stats_load(spark, sample_dir, out_dir, **options)
    assert_same_rows(result_df, ads.campaign_table(sample_dir, 3, ["campaign_id"]))


def generate_high_churn_feeds(rng: Random) -> list[dict]:
    """Generate many days of rows for a few devices, each repeatedly blocked, purged and re-added."""
    rows = []
    for day in rng.sample(
        [datetime(2025, 2, 1) + timedelta(days=n) for n in range(40)], 24
    ):
        feeds = ["conversions"] * rng.choice([0, 40]) + ["postattr_fraud"] * rng.choice(
            [0, 5]
        )
        for feed in feeds:
            install_time = day - timedelta(
                hours=rng.choice([0, 200, 239, 240, 241, 400])
            )
            event_time = day - timedelta(hours=rng.randrange(400))
            rows.append(
                {
                    "row_id": len(rows),
                    "feed": feed,
                    "feed_date": day.date(),
                    "agency": str(len(rows)),
                }
                | {
                    "appsflyer_id": f" Device-{rng.randrange(15)}",
                    "event_time_dt": str(event_time),
                }
                | {"event_name": "af_realtime_activation"}
                | {
                    "install_time": (
                        str(install_time) if rng.random() < 0.97 else "unknown"
                    )
                }
            )
    return rows


def test_late_arriving_export_reloads_only_dependent_table(spark, landing, out_dir):
    def load_and_list_versions(export_id: int, sheet: str) -> list[str]:
        export = {"export_id": export_id, "sheet": sheet, "run_date": date(2025, 3, 31)}
        rows = enumerate([["Day", "Revenue"], ["2025-03-30", str(export_id)]], start=1)
        landing.add(
            "sheet_rows", [export | {"row_no": n, "cells": cells} for n, cells in rows]
        )
        worksheets_warehouse_run(spark, landing.dir, out_dir)
        return sorted(
            file.parts[-3] for file in Path(out_dir).glob("*/_versions/*.json")
        )

    initial_versions = load_and_list_versions(1, "site")
    assert load_and_list_versions(2, "watchlist") == initial_versions
    assert load_and_list_versions(3, "site") == sorted(
        [*initial_versions, "site_daily"]
    )
