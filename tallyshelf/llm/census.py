"""Distributed detection of 64-bit keys that occur more than once in a corpus.

Rows are grouped into bundles of bounded size. Each bundle pre-aggregates its keys and shuffles the
serialized records by key range. The task for each range returns totals only for repeated keys. Even
a hot key therefore costs one record per bundle, and the bundles themselves are shuffled only once.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyshelf.llm.arrays import (
    binary_array,
    concat_with_offsets,
    lengths_to_offsets,
    run_starts,
)
from tallyshelf.llm.hashing import mix64

_RECORD_DTYPE = np.dtype([("key", "<u8"), ("label", "<i8"), ("count", "<i8")])


class RepeatedKeys:
    """Lookup of corpus-wide totals for a bundle's keys that occur more than once in the corpus."""

    def __init__(self, responses: pa.Table):
        records, _ = _deserialize_records(responses)
        self._records = records[np.argsort(records["key"])]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indexes, merged labels and counts of the repeated ``keys``."""
        repeated_keys = np.ascontiguousarray(self._records["key"])
        keys = mix64(keys)
        positions = np.searchsorted(repeated_keys, keys)
        in_bounds = np.flatnonzero(positions < len(repeated_keys))
        found = in_bounds[repeated_keys[positions[in_bounds]] == keys[in_bounds]]
        return (
            found,
            self._records["label"][positions[found]],
            self._records["count"][positions[found]],
        )


def apply_with_repeated_keys(
    df: DataFrame,
    num_bundles: int,
    extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    merge_labels: np.ufunc,
    func: Callable[[pa.Table, RepeatedKeys], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each bundle that contains a repeated key.

    ``df`` must have a ``bundle`` column with ``num_bundles`` possible values. ``extract_keys``
    returns a bundle's keys and an integer label for each, and ``merge_labels`` combines the labels
    of equal keys.
    """

    def pre_aggregate(bundle: pa.Table) -> pa.Table:
        keys, labels = extract_keys(bundle)
        records = np.ones(len(keys), _RECORD_DTYPE)
        records["key"], records["label"] = mix64(keys), labels
        totals, _ = _aggregate_by_key(records, merge_labels)
        range_ids = (((totals["key"] >> 32) * num_bundles) >> 32).astype(np.int64)
        starts = run_starts(range_ids)
        bundle_ids = pa.repeat(bundle["bundle"][0], len(starts))
        serialized = _serialize_records(totals, np.append(starts, len(totals)))
        return pa.table(
            {"owner": range_ids[starts], "bundle": bundle_ids, "records": serialized}
        )

    def find_repeated_keys(partials: pa.Table) -> pa.Table:
        records, offsets = _deserialize_records(partials)
        totals, inverse = _aggregate_by_key(records, merge_labels)
        is_repeated = totals["count"][inverse] > 1
        offsets = lengths_to_offsets(is_repeated)[offsets]
        serialized = _serialize_records(totals[inverse[is_repeated]], offsets)
        responses = pa.table({"bundle": partials["bundle"], "records": serialized})
        return responses.filter(np.diff(offsets) > 0)

    by_bundle = df.groupBy("bundle")
    partials_df = by_bundle.applyInArrow(
        pre_aggregate, "owner bigint, bundle bigint, records binary"
    )
    responses_df = partials_df.groupBy("owner").applyInArrow(
        find_repeated_keys, "bundle bigint, records binary"
    )
    empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    return by_bundle.cogroup(responses_df.groupBy("bundle")).applyInArrow(
        lambda bundle, responses: (
            func(bundle, RepeatedKeys(responses)) if len(responses) else empty_table
        ),
        schema,
    )


def _aggregate_by_key(
    records: np.ndarray, merge_labels: np.ufunc
) -> tuple[np.ndarray, np.ndarray]:
    """Return one aggregate per key, sorted by key, and each input record's index into them."""
    order = np.argsort(records["key"])
    keys = records["key"][order]
    starts = run_starts(keys)
    totals = np.empty(len(starts), _RECORD_DTYPE)
    totals["key"] = keys[starts]
    totals["label"] = merge_labels.reduceat(records["label"][order], starts)
    totals["count"] = np.add.reduceat(records["count"][order], starts)
    inverse = np.empty(len(records), np.int64)
    inverse[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(records))
    )
    return totals, inverse


def _serialize_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(records, offsets).cast(pa.binary())


def _deserialize_records(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = concat_with_offsets(table["records"].to_pylist())
    return data.view(_RECORD_DTYPE), offsets // _RECORD_DTYPE.itemsize
