import gzip
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

from tests.helpers import read_landed_rows, query_expected_rows

SHEET_KEYS = {
    "product_dictionary": ("id", "asin"),
    "site_daily": ("revenue", "site_date"),
    "shopping_ads": ("item_id", "ad_date"),
    "search_ads": ("campaign_name", "ad_date"),
    "social_ads": ("purchases_value", "ad_date"),
}


def delete_by_key_sets(table: list[dict], batch: list[dict], keys) -> list[dict]:
    """Return the table without rows where every key column matches some value in the batch."""
    key_sets = {key: {row[key] for row in batch} - {None, "", " "} for key in keys}
    if keys == SHEET_KEYS["product_dictionary"]:
        key_sets = {
            key: set(filter(str.strip, values)) for key, values in key_sets.items()
        }
    return [row for row in table if not all(row[key] in key_sets[key] for key in keys)]


def worksheet_log(data_dir: str) -> list[dict]:
    run_dates = sorted(
        {row["run_date"] for row in read_landed_rows(data_dir, "sheet_rows")}
    )
    log = []
    for target, keys in SHEET_KEYS.items():
        rows, table = query_expected_rows(data_dir, f"{target}_runs"), []
        for run_date in run_dates:
            batch = [row for row in rows if row["run_date"] == run_date]
            rows_before = len(table)
            table = delete_by_key_sets(table, batch, keys) + batch
            counts = {
                "rows_before": rows_before,
                "appended": len(batch),
                "rows_after": len(table),
            }
            deleted = rows_before + len(batch) - len(table)
            log.append(
                {"run_date": run_date, "target": target, "deleted": deleted} | counts
            )
    return log


def sponsored_files(data_dir: str) -> list[dict]:
    responses = read_landed_rows(data_dir, "api_responses")
    return [
        row | _parse_report(row) for row in responses if row["endpoint"] == "sponsored"
    ]


def sponsored_table(data_dir: str) -> list[dict]:
    rows = [row for file in sponsored_files(data_dir) for row in file["rows"]]
    table = []
    for pulled_at in sorted({row["pulled_at"] for row in rows}):
        batch = [row for row in rows if row["pulled_at"] == pulled_at]
        table = delete_by_key_sets(table, batch, ("advertised_asin", "ad_date")) + batch
    return table


def sponsored_withdrawals(data_dir: str) -> list[dict]:
    keys = ("advertised_asin", "ad_date", "pulled_at")
    rows = [row for file in sponsored_files(data_dir) for row in file["rows"]]
    table, withdrawn = [], defaultdict(float)
    for pulled_at in sorted({row["pulled_at"] for row in rows}):
        batch = [row for row in rows if row["pulled_at"] == pulled_at]
        merged = delete_by_key_sets(table, batch, keys[:2]) + batch
        merged_keys = {(row["advertised_asin"], row["ad_date"]) for row in merged}
        for row in table:
            if (row["advertised_asin"], row["ad_date"]) not in merged_keys:
                withdrawn[(*(row[key] for key in keys), pulled_at)] += row["spend"]
        table = merged
    return [
        dict(zip((*keys, "withdrawn_at"), key), spend=spend)
        for key, spend in withdrawn.items()
    ]


def campaign_table(
    data_dir: str, lookback_days=7, key=("campaign_id", "stat_day", "spend")
) -> list[dict]:
    def get_key(row: dict) -> tuple:
        return tuple(row[name] for name in key)

    campaign_names = {
        (row["pulled_at"], row["campaign_id"]): row["campaign_name"]
        for row in query_expected_rows(data_dir, "campaign_names")
    }
    records = [
        row
        for row in query_expected_rows(data_dir, "report_page_rows")
        if row["stat_day"]
    ]
    records.sort(key=lambda row: (row["response_id"], row["position"]))
    table = []
    for pulled_at in sorted({row["pulled_at"] for row in records}):
        start = pulled_at - timedelta(days=lookback_days)
        batch = [row for row in records if row["pulled_at"] == pulled_at]
        batch = [
            row for row in batch if datetime.combine(row["stat_day"], time()) >= start
        ]
        delete_keys = {get_key(row) for row in batch if None not in get_key(row)}
        table = [
            row
            for row in table
            if get_key(row) not in delete_keys
            or not start.date() <= row["stat_day"] <= pulled_at.date()
        ]
        for row_id, row in enumerate(
            batch, start=max((r["id"] for r in table), default=0) + 1
        ):
            name = campaign_names.get((pulled_at, row["campaign_id"]))
            table.append(
                row | {"id": row_id, "campaign_name": name, "source": "TikTok"}
            )
    return table


def latest_delivery_rows(
    data_dir: str,
) -> Iterator[tuple[str, date, list[dict], tuple]]:
    """Yield ``(channel, day, rows, measure columns)`` for each channel's latest delivery per day."""
    search_measures = ("cost", "clicks", "conversions")
    channels = {
        "sponsored": (
            sponsored_table(data_dir),
            "pulled_at",
            ("spend", "clicks", "purchases30d"),
        ),
        "shopping": (
            _with_cost(data_dir, "shopping_ads_load"),
            "run_date",
            search_measures,
        ),
        "search": (
            _with_cost(data_dir, "search_ads_load"),
            "run_date",
            search_measures,
        ),
        "social": (
            query_expected_rows(data_dir, "social_ads_load"),
            "run_date",
            ("amount_spent", "link_clicks", "purchases"),
        ),
        "video": (
            [
                row | {"ad_date": row["stat_day"]}
                for row in query_expected_rows(data_dir, "campaign_daily_latest")
            ],
            "ad_date",
            ("spend", "clicks", "conversion"),
        ),
    }
    for channel, (rows, delivery_col, measures) in channels.items():
        for day in {row["ad_date"] for row in rows} - {None}:
            day_rows = [row for row in rows if row["ad_date"] == day]
            latest = max(row[delivery_col] for row in day_rows)
            yield channel, day, [
                row for row in day_rows if row[delivery_col] == latest
            ], measures


def channel_days(data_dir: str) -> list[dict]:
    site_rows = sorted(
        query_expected_rows(data_dir, "site_daily_load"),
        key=lambda row: row["run_date"],
    )
    revenue_by_date = {row["site_date"]: row["revenue"] for row in site_rows}
    daily_totals = []
    for channel, day, rows, measures in latest_delivery_rows(data_dir):
        spend, clicks, conversions = (
            sum(r[m] or 0 for r in rows) * 1.0 for m in measures
        )
        revenue = revenue_by_date.get(day)
        daily_totals.append(
            {"channel": channel, "ad_date": day, "site_revenue": revenue}
            | {"spend": spend, "clicks": clicks, "conversions": conversions}
            | {"spend_share": spend / revenue if revenue else None}
        )
    return daily_totals


def spend_alerts(
    data_dir: str, lookback_days=7, min_history_days=4, factor=3
) -> Iterator[dict]:
    totals = defaultdict(Decimal)
    for channel, day, rows, (spend_col, *_) in latest_delivery_rows(data_dir):
        for row in rows:
            name = row[
                "campaign_id" if channel in ("sponsored", "video") else "campaign_name"
            ]
            if name is not None and str(name).strip():
                totals[channel, str(name), day] += Decimal(str(row[spend_col] or 0))
    totals = {
        key: total.quantize(Decimal("0.01"), ROUND_HALF_UP)
        for key, total in totals.items()
    }
    for (channel, name, day), total in totals.items():
        prior_keys = [
            (channel, name, day - timedelta(days=lag))
            for lag in range(1, lookback_days + 1)
        ]
        history = [totals[key] for key in prior_keys if key in totals]
        if len(history) >= min_history_days and 0 < factor * median(history) < total:
            yield {
                "channel": channel,
                "campaign": name,
                "ad_date": day,
                "spend": float(total),
            } | {
                "usual_spend": float(median(history)),
                "history_days": len(history),
            }


def key_reconciliation(data_dir: str) -> Iterator[dict]:
    def load_stored_and_rekeyed(
        target: str, keys: tuple
    ) -> tuple[list[dict], list[dict]]:
        rows = query_expected_rows(data_dir, f"{target}_runs")
        table = []
        for run_date in sorted({row["run_date"] for row in rows}):
            batch = [row for row in rows if row["run_date"] == run_date]
            table = delete_by_key_sets(table, batch, keys) + batch
        return query_expected_rows(data_dir, f"{target}_load"), table

    social = load_stored_and_rekeyed("social_ads", ("campaign_name", "ad_date"))
    video = campaign_table(data_dir), campaign_table(
        data_dir, key=("campaign_id", "stat_day")
    )
    for target, tables, date_col, amount_col in [
        (
            "site_daily",
            load_stored_and_rekeyed("site_daily", ("site_date",)),
            "site_date",
            "revenue",
        ),
        ("social_ads", social, "ad_date", "amount_spent"),
        ("campaign_stats", video, "stat_day", "spend"),
    ]:
        for day in {row[date_col] for table in tables for row in table}:
            stored, rekeyed = (
                [r[amount_col] or 0.0 for r in table if r[date_col] == day]
                for table in tables
            )
            yield {"target": target, "day": day, "stored_rows": len(stored)} | {
                "stored_amount": sum(stored, 0.0),
                "rekeyed_rows": len(rekeyed),
                "rekeyed_amount": sum(rekeyed, 0.0),
                "overstatement": sum(stored) / sum(rekeyed) if sum(rekeyed) else None,
            }


def product_returns(data_dir: str) -> list[dict]:
    totals = defaultdict(float)
    for row in _with_cost(data_dir, "shopping_ads_load"):
        revenue = (row["conversions"] or 0) * (row["value_per_conversion"] or 0)
        totals["shopping_spend", row["item_id"]] += row["cost"]
        totals["shopping_revenue", row["item_id"]] += revenue
    for row in sponsored_table(data_dir):
        if row["advertised_asin"]:
            totals["sponsored_spend", row["advertised_asin"]] += row["spend"] or 0
            totals["sponsored_revenue", row["advertised_asin"]] += row["sales30d"] or 0

    product_rows = query_expected_rows(data_dir, "product_dictionary_load")
    product_rows.sort(key=lambda row: (-row["run_date"].toordinal(), row["asin"]))
    asin_by_id = {
        row["id"]: row["asin"] for row in reversed(product_rows) if row["asin"].strip()
    }
    results = []
    for product_id in {row["id"] for row in product_rows if row["id"].strip()}:
        row = {"id": product_id, "asin": asin_by_id.get(product_id)}
        row |= {
            name: totals[name, product_id]
            for name in ("shopping_spend", "shopping_revenue")
        }
        row |= {
            name: totals[name, row["asin"]]
            for name in ("sponsored_spend", "sponsored_revenue")
        }
        spend = row["shopping_spend"] + row["sponsored_spend"]
        revenue = row["shopping_revenue"] + row["sponsored_revenue"]
        results.append(row | {"roas": revenue / spend if spend else None})
    return results


def _with_cost(data_dir: str, query_name: str) -> list[dict]:
    return [
        row | {"cost": (row["cost_micros"] or 0) / 1e6}
        for row in query_expected_rows(data_dir, query_name)
    ]


def _parse_report(response: dict) -> dict:
    empty_report = dict.fromkeys(("records", "first_date", "last_date", "spend")) | {
        "rows": []
    }
    try:
        content = gzip.decompress(response["gz_body"] or b"none")
    except (OSError, EOFError):
        return empty_report | {"status": "bad_gzip"}
    try:
        records = json.loads(content.decode())
    except ValueError:
        records = None
    if not isinstance(records, list):
        return empty_report | {"status": "bad_json"}

    rows = []
    for record in records:
        row = defaultdict(
            lambda: None, platform="Amazon", pulled_at=response["pulled_at"]
        )
        row.update(
            {
                re.sub("([A-Z])", r"_\1", name).lower(): value
                for name, value in record.items()
            }
        )
        if re.fullmatch(r"\d{4}-\d\d-\d\d", row["date"] or ""):
            row["ad_date"] = date.fromisoformat(row["date"])
        rows.append(row)
    ad_dates = [row["ad_date"] for row in rows if row["ad_date"]]
    amounts = [row["spend"] for row in rows if row["spend"] is not None]
    return {
        "status": "ok",
        "rows": rows,
        "records": len(rows),
        "first_date": min(ad_dates, default=None),
        "last_date": max(ad_dates, default=None),
        "spend": sum(amounts) if amounts else None,
    }
