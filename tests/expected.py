"""Expected output rows for jobs with exact results, computed from a data directory."""

from collections import defaultdict
from datetime import date, datetime

from tallyshelf.jobs import JOBS
from tests.brute_force.conversions import (
    FilterResult,
    filter_day_by_day,
    normalize_text,
    parse_timestamp,
)
from tests.helpers import read_landed_rows


def _read_messages(data_dir: str) -> list[dict]:
    return read_landed_rows(data_dir, "mail_messages")


def _expected_filter_outcome(data_dir: str) -> FilterResult:
    return filter_day_by_day(read_landed_rows(data_dir, "attribution_rows"))


def _expected_clean_rows(data_dir: str) -> list[dict]:
    return list(_expected_filter_outcome(data_dir).clean.values())


def _expected_leaks(data_dir: str) -> list[dict]:
    report_dates_by_device = defaultdict(list)
    for row in read_landed_rows(data_dir, "attribution_rows"):
        if row["feed"].endswith("_fraud"):
            report_dates_by_device[normalize_text(row["appsflyer_id"])].append(
                row["feed_date"]
            )
    return [
        row | {"first_reported": min(report_dates), "reports": len(report_dates)}
        for row in _expected_clean_rows(data_dir)
        if (report_dates := report_dates_by_device[row["appsflyer_id"]])
    ]


def _expected_cohorts(data_dir: str) -> list[dict]:
    latest_first = sorted(
        _expected_clean_rows(data_dir), key=lambda row: row["event_date"], reverse=True
    )
    cohorts = defaultdict(list)
    for row in {row["appsflyer_id"]: row for row in latest_first}.values():
        if row["install_time"]:
            install_date = row["install_time"].date()
            cohorts[install_date, row["media_source"]].append(
                (row["event_date"] - install_date).days
            )
    return [
        {"install_date": install_date, "media_source": source, "age_days": age}
        | {
            "devices": ages.count(age),
            "devices_so_far": sum(other <= age for other in ages),
        }
        for (install_date, source), ages in cohorts.items()
        for age in set(ages)
    ]


def _expected_purge_preview(data_dir: str) -> list[dict]:
    rows = read_landed_rows(data_dir, "attribution_rows")
    unexpired_by_device = defaultdict(list)
    for row in rows:
        if row["feed"].endswith("_fraud") and row["feed_date"] == date(2025, 3, 31):
            install_time = parse_timestamp(row["install_time"]) or datetime.max
            unexpired_by_device[normalize_text(row["appsflyer_id"])].append(
                install_time >= datetime(2025, 3, 21)
            )
    prior_result = filter_day_by_day(
        [row for row in rows if row["feed_date"] < date(2025, 3, 31)]
    )
    return [
        row | {"reports": len(unexpired_flags), "will_be_purged": any(unexpired_flags)}
        for row in prior_result.clean.values()
        if (unexpired_flags := unexpired_by_device[row["appsflyer_id"]])
    ]
