"""Exact prefix filtering for Jaccard similarity joins: similar sets share a rare token.

Sort each set by ascending token frequency. Given the position of the first token two sets share,
only tokens from that position onward can overlap, which bounds the size of the other set (Xiao et
al., "Efficient Similarity Joins", 2008). This upper bound is the token's ``reach``. In texts that
share only a template, the distinctive words sort first, so the reach of the template tokens is too
small to produce a candidate pair.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.arrays import lengths_to_offsets, concat_ranges
from tallyshelf.llm.census import RepeatedKeys, apply_with_repeated_keys
from tallyshelf.llm.frames import (
    compute_bucket_count,
    materialize,
    estimate_total_bytes,
)
from tallyshelf.llm.hashing import mix64
from tallyshelf.operators.joins import lookup

_BUCKET_BYTES = 4 << 20


def rare_prefixes(
    members: DataFrame, set_in: Callable[[bytes], np.ndarray], percent: int
) -> DataFrame:
    """Return one row per prefix ``token`` on which a member may match another in its ``group``.

    ``members`` has a ``node``, a ``payload`` encoding its token set, and other integer columns,
    which are passed through. Two members can match only if they share a token for which each one's
    ``size`` is at most the other's ``reach``.
    """
    passthrough_columns = members.drop("payload").columns

    def extract_tokens(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sets = [set_in(payload) for payload in bucket["payload"].to_pylist()]
        set_ids = np.repeat(
            np.arange(len(sets)), [len(token_set) for token_set in sets]
        )
        group_hashes = mix64(bucket["group"].to_numpy().astype(np.uint64))
        return np.concatenate(sets) + group_hashes[set_ids], set_ids

    def compute_prefixes(bucket: pa.Table, repeated_keys: RepeatedKeys) -> pa.Table:
        tokens, set_ids = extract_tokens(bucket)
        matches, _, frequencies = repeated_keys.find(tokens)
        counts = np.ones(len(tokens), np.int64)
        sizes = np.bincount(set_ids)
        counts[matches] = frequencies
        set_ids, tokens, reach = _prefix_tokens(tokens, counts, sizes, percent)
        prefix_columns = {
            "token": tokens.view(np.int64),
            "size": sizes[set_ids],
            "reach": reach,
        }
        return pa.table(
            {name: bucket[name].take(set_ids) for name in passthrough_columns}
            | prefix_columns
        )

    num_buckets = compute_bucket_count(
        members, estimate_total_bytes(members, "payload"), _BUCKET_BYTES
    )
    bucketed = members.withColumn("bundle", F.pmod(F.xxhash64("node"), num_buckets))
    schema = ", ".join(
        f"`{name}` bigint" for name in (*passthrough_columns, "token", "size", "reach")
    )
    prefixes = apply_with_repeated_keys(
        bucketed, num_buckets, extract_tokens, np.minimum, compute_prefixes, schema
    )
    prefixes = materialize(prefixes, "prefixes")
    min_sizes = prefixes.groupBy("token").agg(F.min("size").alias("smallest"))
    return (
        lookup(prefixes, min_sizes, ["token"], "inner")
        .filter("reach >= smallest")
        .drop("smallest")
    )


class PrefixIndex:
    """In-memory prefix filter over the sets in a single task. Tokens must be numbered from 0."""

    def __init__(self, sets: Sequence[np.ndarray], percent: int):
        tokens = np.concatenate(sets)
        self._sizes = np.array([len(token_set) for token_set in sets])
        counts = np.bincount(tokens)
        set_ids, tokens, reach = _prefix_tokens(
            tokens, counts[tokens], self._sizes, percent
        )
        min_sizes = np.full(len(counts), self._sizes.max())
        np.minimum.at(min_sizes, tokens, self._sizes[set_ids])
        can_match = reach >= min_sizes[tokens]
        self._owners = set_ids[can_match]
        tokens = tokens[can_match]
        self._reach = reach[can_match]
        self._of_owner = np.searchsorted(self._owners, np.arange(len(sets) + 1))
        self._by_token = np.argsort(tokens)
        posting_counts = np.bincount(tokens, minlength=len(counts))
        self._firsts = lengths_to_offsets(posting_counts)[tokens]
        self._holders = posting_counts[tokens]

    def may_link(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        """Return a mask over ``other_ids``, False only for sets that cannot match ``set_id``."""
        prefix = slice(self._of_owner[set_id], self._of_owner[set_id + 1])
        posting_counts = self._holders[prefix]
        if posting_counts.sum() > len(other_ids) * self._sizes[set_id]:
            return np.ones(len(other_ids), bool)
        postings = self._by_token[concat_ranges(self._firsts[prefix], posting_counts)]
        matched_ids = self._owners[postings]
        is_candidate = np.zeros(len(self._sizes), bool)
        within_bound = self._sizes[matched_ids] <= np.repeat(
            self._reach[prefix], posting_counts
        )
        is_candidate[
            matched_ids[within_bound & (self._reach[postings] >= self._sizes[set_id])]
        ] = True
        return is_candidate[other_ids]


def _prefix_tokens(
    tokens: np.ndarray, counts: np.ndarray, sizes: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set id, token and reach of each shared prefix token in the concatenated sets."""
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort([tokens, set_ids << 40 | counts])
    max_overlap = sizes[set_ids] - concat_ranges(0 * sizes, sizes)
    reach = max_overlap * (100 + percent) // percent - sizes[set_ids]
    is_shared_prefix = (counts[order] > 1) & (
        100 * max_overlap >= percent * sizes[set_ids]
    )
    return (
        set_ids[is_shared_prefix],
        tokens[order[is_shared_prefix]],
        reach[is_shared_prefix],
    )
