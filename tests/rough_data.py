"""Generate a test copy of the sample tables with synthetic nulls, duplicates and key skew.

Only the landing layer's guarantees are preserved: row IDs and ingestion timestamps are non-null,
and rows with the same ID are exact duplicates.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_NON_NULLABLE_COLUMNS = {
    "order_lines": {"line_id", "loaded_at"},
    "inventory_rows": {"row_id", "ledger"},
    "products": {"row_id"},
    "prices": {"price_id", "marketplace"},
    "ozon_cards": {"card_id", "product_id"},
    "wb_cards": {"card_id"},
    "dictionaries": {"entry_id", "kind"},
    "reviews": {"review_id", "marketplace", "parsed_at"},
    "api_responses": {"response_id", "endpoint", "pulled_at", "account", "page"},
    "sheet_rows": {"export_id", "row_no", "sheet", "run_date", "cells"},
    "attribution_rows": {"row_id", "feed", "feed_date"},
    "mail_messages": {"message_id", "received_at"},
}

# To simulate skew, about a third of each table's rows copy these columns from a single row.
_HOT_KEYS = {
    "order_lines": ["item_code"],
    "products": ["manager"],
    "prices": ["marketplace", "wb_id"],
    "ozon_cards": ["entity_name"],
    "reviews": ["marketplace", "sku"],
    "attribution_rows": ["media_source"],
}

_NULL_RATE = 0.04
_DUPLICATE_RATE = 0.04


def write_dirty_copy(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    for table_name in _NON_NULLABLE_COLUMNS:
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        hot_key = next(
            row
            for row in table.select(_HOT_KEYS.get(table_name, [0]))
            .drop_null()
            .to_pylist()
        )
        rows = [
            _corrupt_row(table_name, row, hot_key, seed) for row in table.to_pylist()
        ]
        rows += [
            _duplicate_row(table_name, row)
            for row in rows
            if rng.random() < _DUPLICATE_RATE
        ]
        rng.shuffle(rows)
        table_dir = target_dir / f"{table_name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                table_dir / f"{part}.parquet",
            )


def _corrupt_row(table_name: str, row: dict, hot_key: dict, seed: int) -> dict:
    """Inject key skew and nulls, seeding by row content so that duplicates stay identical."""
    rng = random.Random(f"{seed} {row}")
    if table_name in _HOT_KEYS and rng.random() < 1 / 3:
        row = row | hot_key
    nullable_columns = (
        column for column in row if column not in _NON_NULLABLE_COLUMNS[table_name]
    )
    row = row | {
        column: None for column in nullable_columns if rng.random() < _NULL_RATE
    }
    if table_name == "sheet_rows":
        row["cells"] = [
            None if rng.random() < _NULL_RATE else cell for cell in row["cells"]
        ]
    return row


def _duplicate_row(table_name: str, row: dict) -> dict:
    """Return a duplicate of the row, with a new ID if the table requires unique IDs."""
    if table_name in ("order_lines", "reviews"):
        return row
    if table_name == "mail_messages":
        return row | {"message_id": row["message_id"] + "-again"}
    id_column = "row_no" if table_name == "sheet_rows" else next(iter(row))
    return row | {id_column: row[id_column] + 10**9}
