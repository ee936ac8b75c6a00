import re
from dataclasses import dataclass, field
from datetime import datetime, time, timedelta

_TIME = re.compile(
    r"(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d:\d\d)?", re.ASCII
)


@dataclass
class FilterResult:
    clean: dict[tuple, dict] = field(default_factory=dict)
    blocklist: list[dict] = field(default_factory=list)
    audit: list[dict] = field(default_factory=list)
    retractions: list[dict] = field(default_factory=list)


def normalize_text(text: str | None) -> str:
    return (text or "").strip().lower()


def parse_timestamp(text: str | None) -> datetime | None:
    match = _TIME.fullmatch((text or "").strip())
    try:
        return match and datetime.fromisoformat(match[1])
    except ValueError:
        return None


def filter_day_by_day(feed_rows: list[dict]) -> FilterResult:
    result = FilterResult()
    for day in sorted({row["feed_date"] for row in feed_rows}):
        rows = sorted(
            (r for r in feed_rows if r["feed_date"] == day), key=lambda r: r["row_id"]
        )
        conversions = [row for row in rows if row["feed"] == "conversions"]
        reports = (
            row for row in rows if row["feed"] in ("postattr_fraud", "realtime_fraud")
        )
        fraud_entries = [
            _blocklist_entry(row)
            for row in reports
            if normalize_text(row["appsflyer_id"])
        ]
        activations = [row for row in map(_clean_row, conversions) if row]
        counts = {
            "feed_date": day,
            "received": len(conversions),
            "activations": len(activations),
        }
        counts |= _upsert_activations(
            result, day, activations, fraud_entries
        ) | _apply_fraud_reports(result, day, fraud_entries)
        table_sizes = {
            "clean_rows": len(result.clean),
            "blocklist_rows": len(result.blocklist),
        }
        result.audit.append(counts | table_sizes)
    return result


def _blocklist_entry(row: dict) -> dict:
    entry = row | {"appsflyer_id": normalize_text(row["appsflyer_id"])}
    for suffix in ("reason", "sub_reason"):
        if row[f"blocked_{suffix}"] is None:
            entry[f"blocked_{suffix}"] = row[f"fraud_{suffix}"]
    return entry | {"install_time": parse_timestamp(row["install_time"])}


def _clean_row(row: dict) -> dict | None:
    event_ts = parse_timestamp(row.get("dated_by", row["event_time_dt"]))
    device_id = normalize_text(row["appsflyer_id"])
    event_name = normalize_text(row["event_name"])
    if not device_id or not event_ts or event_name != "af_realtime_activation":
        return None
    return row | {
        "appsflyer_id": device_id,
        "event_name": event_name,
        "event_date": event_ts.date(),
        "event_time": parse_timestamp(row["event_time_dt"]),
        "install_time": parse_timestamp(row["install_time_dt"]),
        "attributed_touch_time": parse_timestamp(row["attributed_touch_time"]),
        "partner": row["agency"],
        "site_id": row["af_siteid"],
        "adset_id": row["af_adset_id"],
        "adset": row["af_adset"],
    }


def _upsert_activations(
    result: FilterResult, day, activations: list[dict], fraud_entries: list[dict]
) -> dict:
    blocked_ids = {entry["appsflyer_id"] for entry in result.blocklist + fraud_entries}
    allowed = [row for row in activations if row["appsflyer_id"] not in blocked_ids]
    first_by_key = {
        (row["appsflyer_id"], row["event_date"]): row for row in reversed(allowed)
    }
    updated = len(first_by_key.keys() & result.clean.keys())
    for key, row in first_by_key.items():
        result.clean[key] = row | {
            "stored_on": result.clean.get(key, {}).get("stored_on", day)
        }
    blocked = len(activations) - len(allowed)
    return {
        "blocked": blocked,
        "inserted": len(first_by_key) - updated,
        "updated": updated,
    }


def _apply_fraud_reports(result: FilterResult, day, fraud_entries: list[dict]) -> dict:
    entries = result.blocklist + fraud_entries
    if fraud_entries:
        cutoff = datetime.combine(day - timedelta(days=10), time())
        result.blocklist = [
            e for e in entries if (e["install_time"] or cutoff) >= cutoff
        ]
    blocked_ids = {entry["appsflyer_id"] for entry in result.blocklist}
    purged = [
        result.clean.pop(key) for key in list(result.clean) if key[0] in blocked_ids
    ]
    for row in purged:
        result.retractions.append(
            row | {"purged_on": day, "days_counted": (day - row["stored_on"]).days}
        )
    expired = len(entries) - len(result.blocklist)
    return {
        "purged": len(purged),
        "fraud_added": len(fraud_entries),
        "fraud_expired": expired,
    }
