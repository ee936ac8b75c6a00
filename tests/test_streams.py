"""Test that streams produce the same table regardless of batching, restarts or redelivery."""

import random
from pathlib import Path

import pytest

from tallyshelf.jobs import JOBS
from tallyshelf.sources.tables import read_table

# Maps each stream to its source table and the column that defines arrival order, if any.
STREAMS = {
    "stream_campaign_refresh": ("api_responses", "pulled_at"),
    "stream_sponsored_refresh": ("api_responses", "pulled_at"),
    "stream_rating_refresh": ("api_responses", None),
    "stream_fraud_filter": ("attribution_rows", "feed_date"),
    "stream_mail_intake": ("mail_messages", None),
    "stream_negative_reviews": ("reviews", None),
    "stream_review_alerts": ("reviews", "parsed_at"),
    "stream_low_stock": ("order_lines", "loaded_at"),
}


def split_into_three_batches(
    rows: list[dict], order_column: str | None
) -> list[list[dict]]:
    if order_column is None:
        shuffled = random.Random(5).sample(rows, len(rows))
        return [shuffled[batch_id::3] for batch_id in range(3)]
    times = sorted({row[order_column] for row in rows})
    batch_by_time = {time: 3 * index // len(times) for index, time in enumerate(times)}
    return [
        [row for row in rows if batch_by_time[row[order_column]] == batch_id]
        for batch_id in range(3)
    ]


def test_stream_without_input_files_returns_empty_table(spark, landing, out_dir):
    assert JOBS["stream_review_alerts"](spark, landing.dir, out_dir).isEmpty()
