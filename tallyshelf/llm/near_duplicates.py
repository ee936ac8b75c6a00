"""Near-duplicate documents by a multi-index Hamming join of minimum-hash signatures.

1. Every distinct set of word shingles gets one signature, so exact copies cost nothing further.
2. Signatures are cut into chunks. By the pigeonhole principle, two within ``max_distance`` have a
   chunk with at most ``errors`` differences, so they share a key once the places of these errors
   are enumerated (after Norouzi et al., "Fast Search in Hamming Space", 2012).
3. Signatures that share a key and are within that distance are connected into neighbourhoods.
   A crowded bucket joins one whole, and its distances are checked in the next step.
4. Each shingle set travels to its neighbourhood, where links are confirmed on the full sets.

No bucket is capped, and no step lists the pairs of a group; see :mod:`tallyshelf.llm.linking`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyshelf.llm.arrays import lengths_to_offsets, slice_text_batches
from tallyshelf.llm.census import RepeatedKeys, apply_with_repeated_keys
from tallyshelf.llm.frames import (
    DOCUMENT_KEY,
    join_lookup,
    select_keyed_texts,
    compute_bucket_count,
    materialize,
    exclude_documents,
    wrap_documents,
)
from tallyshelf.llm.hashing import SYMBOL, MinHasher, hash_items, mix64, rolling_hashes
from tallyshelf.llm.linking import (
    LinkPredicate,
    component_roots,
    find_small_group_links,
    find_spanning_links,
)
from tallyshelf.llm.prefixes import PrefixIndex, rare_prefixes
from tallyshelf.operators.joins import lookup

BLOCK_BYTES = 4 << 20
MAX_MISS_RATE = 1e-5

_KEYS_PER_BUCKET = 400_000

# So few sets are compared sooner than the filter rules them out.
_PREFILTER_THRESHOLD = 16


@dataclass(frozen=True)
class MultiIndex:
    """Signatures of ``chunks`` times ``width`` symbols, searched with ``errors`` in each chunk.

    With the defaults, sets whose similarity is just 0.8 are beyond ``max_distance`` less than four
    times in a million, and those of 0.85 about once in a billion.
    """

    chunks: int = 20
    width: int = 5
    errors: int = 1

    @classmethod
    def for_similarity(cls, percent: int) -> "MultiIndex":
        """The default, with chunks narrowed until it keeps to ``MAX_MISS_RATE`` at ``percent``."""
        for width in range(cls.width, cls.errors + 1, -1):
            if (index := cls(cls().length // width, width)).miss_rate(
                percent
            ) <= MAX_MISS_RATE:
                return index
        raise ValueError(
            f"A similarity of {percent}% needs an index with longer signatures."
        )

    @property
    def length(self) -> int:
        return self.chunks * self.width

    @property
    def signature_bytes(self) -> int:
        return self.length * SYMBOL.itemsize

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    def miss_rate(self, percent: int) -> float:
        """The chance that two sets of just that similarity lie beyond ``max_distance``."""
        same, length = percent / 100, self.length
        beyond = range(self.max_distance + 1, length + 1)
        return sum(
            math.comb(length, n) * (1 - same) ** n * same ** (length - n)
            for n in beyond
        )

    def symbols(self, signatures: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(signatures), SYMBOL).reshape(-1, self.length)

    def keys(self, symbols: np.ndarray) -> np.ndarray:
        """For each signature, a hash of every chunk with every choice of places blanked out."""
        blanks = list(combinations(range(self.width), self.errors))
        factors = mix64(np.arange(1, self.length * len(blanks) + 1, dtype=np.uint64))
        factors = factors.reshape(self.chunks, len(blanks), self.width)
        for number, places in enumerate(blanks):
            factors[:, number, list(places)] = 0
        chunks = symbols.reshape(-1, self.chunks, self.width).astype(np.uint64) + 1
        return np.einsum("ncw,cbw->ncb", chunks, factors).reshape(len(symbols), -1)

    def within_distance(self, signatures: list[bytes]) -> LinkPredicate:
        symbols = self.symbols(signatures)
        return (
            lambda one, others: (symbols[others] != symbols[one]).sum(1)
            <= self.max_distance
        )


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles, with A-Z in lower case."""
    words = hash_items(text.lower().split())
    return np.unique(rolling_hashes(words, max(min(shingle_words, len(words)), 1)))


def near_duplicate_components(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    index: MultiIndex | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents are linked if the Jaccard similarity of their shingles is at least ``min_percent``;
    unless an ``index`` is given, one is chosen to suit that. ``component_id`` is the smallest id
    that links reach, and ``kept`` says that it is the row's own. ``text_key`` hashes the text, and
    ``leads`` marks the one text that stands for a component even where ids repeat.

    Words lie between ASCII white space, and a text with fewer than ``shingle_words`` has them all
    as one shingle. A null or empty text has none and is linked with nothing. Very long texts are
    read whole. Rows that repeat, or share an id, are each judged by their own text. A null id
    counts as the largest. Extra columns are ignored, whatever their names. No documents give no
    rows.
    """
    index = index or MultiIndex.for_similarity(min_percent)
    texts = select_keyed_texts(documents)
    sketches = materialize(_compute_signatures(texts, shingle_words, index), "sketches")
    first = F.min(F.struct(F.isnull("doc_id").alias("is_last"), *DOCUMENT_KEY)).alias(
        "first"
    )
    sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "signature", "n_shingles")
        .agg(first)
    )
    sets = materialize(sets.withColumn("node", F.monotonically_increasing_id()), "sets")

    neighbourhoods = component_roots(_hamming_join(sets, index, block_bytes // 64))
    members = _with_shingles(sets.join(neighbourhoods, "node"), texts, shingle_words)
    matcher = partial(_build_similarity_predicate, index=index, min_percent=min_percent)
    prefixes = partial(
        rare_prefixes,
        set_in=partial(_shingles_from_payload, index),
        percent=min_percent,
    )
    roots = component_roots(
        find_spanning_links(members, matcher, prefixes, block_bytes)
    )

    linked = sets.select("node", "first").join(roots, "node")
    leaders = lookup(
        roots, linked.groupBy("root").agg(F.min("first").alias("leader")), ["root"]
    )
    leader = F.coalesce("leader", "first").alias("leader")
    leaders = sets.join(leaders, "node", "left").select("digest", leader)
    is_empty = F.col("n_shingles") == 0
    component = F.when(is_empty, F.col("doc_id")).otherwise(F.col("leader.doc_id"))
    kept = component.eqNullSafe(F.col("doc_id"))
    return lookup(sketches, leaders, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        kept.alias("kept"),
        "text_key",
        (is_empty | (kept & (F.col("leader.text_key") == F.col("text_key")))).alias(
            "leads"
        ),
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """One row, with all its columns, of each component of :func:`near_duplicate_components`.

    Of rows that are equal in id and text, one stays.
    """
    verdicts = near_duplicate_components(documents, **options).groupBy(
        *DOCUMENT_KEY, "leads"
    )
    surplus = materialize(verdicts.count().filter("NOT leads OR count > 1"), "surplus")
    repeated = surplus.filter("leads").select(*DOCUMENT_KEY)
    repeated = join_lookup(
        wrap_documents(documents), repeated, DOCUMENT_KEY, "left_semi"
    )
    once = repeated.dropDuplicates(DOCUMENT_KEY).select("document.*")
    return exclude_documents(documents, surplus.select(*DOCUMENT_KEY)).union(once)


def _compute_signatures(
    texts: DataFrame, shingle_words: int, index: MultiIndex
) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(index.length)
        for batch, own in slice_text_batches(batches):
            sets = [shingle_set(text, shingle_words) for text in own]
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in DOCUMENT_KEY},
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [xxh3_128_digest(shingles) for shingles in sets],
                    "signature": [hasher.sign(shingles) for shingles in sets],
                }
            )

    schema = "doc_id bigint, text_key bigint, n_shingles bigint, digest binary, signature binary"
    return texts.mapInArrow(sketch, schema)


def _hamming_join(sets: DataFrame, index: MultiIndex, crowded_bytes: int) -> DataFrame:
    """Links that connect all signatures within the index's distance.

    A bucket is named by the sum of its members' hashes, so the many keys that the same few
    signatures share make a single bucket. The members of one beyond ``crowded_bytes`` are all
    linked to that name, as comparing them here could take quadratic time.
    """

    def keys_of(bundle: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = index.keys(index.symbols(bundle["signature"].to_pylist()))
        names = mix64(bundle["node"].to_numpy().astype(np.uint64) + 1).view(np.int64)
        return keys.ravel(), np.repeat(names, keys.shape[1])

    def enter_buckets(bundle: pa.Table, repeated: RepeatedKeys) -> pa.Table:
        keys, _ = keys_of(bundle)
        found, buckets, sizes = repeated.find(keys)
        entries = np.stack(
            [found // (len(keys) // len(bundle)), buckets, sizes], axis=1
        )
        rows, buckets, sizes = np.unique(entries, axis=0).T
        searched = pa.array(rows, mask=sizes * index.signature_bytes > crowded_bytes)
        payloads = bundle["signature"].take(searched)
        return pa.table(
            {"group": buckets, "node": bundle["node"].take(rows), "payload": payloads}
        )

    keys_each = index.keys(np.zeros((1, index.length), SYMBOL)).size
    bundles = compute_bucket_count(sets, sets.count() * keys_each, _KEYS_PER_BUCKET)
    bundled = sets.select(
        "node", "signature", F.pmod(F.xxhash64("node"), bundles).alias("bundle")
    )
    schema = "group bigint, node bigint, payload binary"
    members = apply_with_repeated_keys(
        bundled, bundles, keys_of, np.add, enter_buckets, schema
    )
    members = materialize(members, "buckets")
    crowds = members.filter("payload IS NULL").select("node", "group")
    return find_small_group_links(members.dropna(), index.within_distance).union(crowds)


def _with_shingles(
    neighbours: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """The members of all neighbourhoods, each with its signature and shingles as the payload."""

    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, own in slice_text_batches(batches):
            sets = (shingle_set(text, shingle_words).tobytes() for text in own)
            payloads = [a + b for a, b in zip(batch["signature"].to_pylist(), sets)]
            outline = batch.select(["group", "group_bytes", "node", "is_central"])
            yield outline.append_column("payload", payloads)

    weight = F.sum(8 * F.col("n_shingles") + F.octet_length("signature")).alias(
        "group_bytes"
    )
    # Of the texts that fill one template, the shortest is the most like all others.
    smallest = F.min_by("node", "n_shingles").alias("smallest")
    wanted = lookup(
        neighbours, neighbours.groupBy("root").agg(weight, smallest), ["root"]
    )
    wanted = wanted.withColumn(
        "is_central", F.col("node") == F.col("smallest")
    ).selectExpr(
        "first.*", "root AS group", "group_bytes", "node", "is_central", "signature"
    )
    wanted = materialize(wanted, "neighbours")
    own_texts = join_lookup(
        texts, wanted.select(*DOCUMENT_KEY), DOCUMENT_KEY, "left_semi"
    )
    own_texts = own_texts.dropDuplicates(DOCUMENT_KEY)
    members = lookup(own_texts, wanted, DOCUMENT_KEY, "inner", nulls_match=True)
    schema = "group bigint, group_bytes bigint, node bigint, is_central boolean, payload binary"
    return materialize(members.mapInArrow(attach, schema), "shingles")


def _shingles_from_payload(index: MultiIndex, payload: bytes) -> np.ndarray:
    return np.frombuffer(payload[index.signature_bytes :], np.uint64)


def _build_similarity_predicate(
    payloads: list[bytes], index: MultiIndex, min_percent: int
) -> LinkPredicate:
    is_near = index.within_distance(
        [payload[: index.signature_bytes] for payload in payloads]
    )
    sets = [_shingles_from_payload(index, payload) for payload in payloads]
    sizes = np.array([len(shingles) for shingles in sets])
    distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(numbers, lengths_to_offsets(sizes)[1:-1])
    is_own = np.zeros(len(distinct), bool)
    prefixes = cache(lambda: PrefixIndex(sets, min_percent))

    def linked(one: int, others: np.ndarray) -> np.ndarray:
        verdicts = np.zeros(len(others), bool)
        places = np.arange(len(others))
        if len(others) > _PREFILTER_THRESHOLD:
            places = places[prefixes().may_link(one, others)]
        places = places[is_near(one, others[places])]
        if len(near := others[places]):
            is_own[sets[one]] = True
            hits = is_own[np.concatenate([sets[other] for other in near.tolist()])]
            is_own[sets[one]] = False
            common = np.add.reduceat(
                hits, lengths_to_offsets(sizes[near])[:-1], dtype=np.int64
            )
            union = sizes[one] + sizes[near] - common
            verdicts[places] = 100 * common >= min_percent * union
        return verdicts

    return linked
