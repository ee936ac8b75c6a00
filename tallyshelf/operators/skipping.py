"""Data skipping for looking up a few ids in a large Parquet table.

Files are sorted by id and written in small row groups, each with a Bloom filter on the id. When
the ids are pushed down as a predicate, the reader prunes row groups by min/max statistics or by
Bloom filter, and decodes only the rest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.operators.joins import adaptive_semi_join
from tallyshelf.session import checkpoint

ROW_GROUP_ROWS = 100_000

# At a false positive rate of about 1 in 100,000, this many ids still skip 90% of row groups.
MAX_PUSHDOWN_IDS = 10_000
_BLOOM_FILTER_FPP = 1e-5

# Pushed-down ids are collected to the driver, so their total size is capped as well.
_BYTES_PER_PUSHDOWN_ID = 256


def index_options(
    id_col: str, row_group_rows: int = ROW_GROUP_ROWS
) -> dict[str, object]:
    """Return the Parquet writer options for data skipping on rows sorted by ``id_col``.

    Dictionary encoding is disabled because Parquet omits the Bloom filter when the dictionary
    holds all ids, which forces readers to load the dictionary instead.
    """
    return {
        "parquet.block.row.count.limit": row_group_rows,
        f"parquet.enable.dictionary#{id_col}": False,
        f"parquet.bloom.filter.enabled#{id_col}": True,
        f"parquet.bloom.filter.fpp#{id_col}": _BLOOM_FILTER_FPP,
        "parquet.bloom.filter.max.bytes": 1 << 19,
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.candidates.number#{id_col}": 8,
    }


def semi_join_with_pushdown(
    scan: DataFrame, others: DataFrame, id_col: str, max_ids: int = MAX_PUSHDOWN_IDS
) -> DataFrame:
    """Return the rows of a Parquet ``scan`` whose ``id_col`` is in ``others``. Nulls never match.

    Ids may be strings or integers. Up to ``max_ids`` distinct ids are pushed down to the scan.
    Larger sets would skip few row groups, so they fall back to a semi join with the same result.
    """
    ids = checkpoint(others.select(id_col).dropna().distinct())
    id_str = F.col(id_col).cast("string")
    id_type = scan.schema[id_col].dataType.simpleString()
    num_ids, total_bytes = ids.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length(id_str)))
    ).first()
    if num_ids > max_ids or total_bytes > max_ids * _BYTES_PER_PUSHDOWN_ID:
        return adaptive_semi_join(scan, ids, [id_col])
    # Hex literals can represent any bytes, and a single SQL expression avoids a JVM call per id.
    literals = [
        f"x'{hex_id}'::string::{id_type}"
        for (hex_id,) in ids.select(F.hex(id_str)).collect()
    ]
    return scan.filter(
        f"`{id_col}` IN ({', '.join(literals)})" if literals else "false"
    )
