"""Exact substring deduplication: remove long strings that occur earlier in the corpus.

An index of the full corpus would not fit on one machine, so the text is first partitioned into
blocks that co-locate identical windows of ``min_length`` bytes:

1. A window's anchor is its minimizer, the n-gram with the smallest hash. Windows whose anchor
   occurs only once in the corpus cannot be duplicates and are filtered out.
2. Each remaining anchor gets a partition key, ``home``, derived from one of its occurrences.
   Consecutive windows with the same key are shuffled as one passage, so copies of a text stay
   intact and co-located.
3. Each block gets a run-length index, whose matching statistics flag the windows that occur
   earlier; see :mod:`tallyshelf.llm.run_index`.
4. A skewed key with too much data for one block is salted across several. Its unmatched windows go
   through the same steps again with longer n-grams, until no key is skewed.

Hashes are used only for partitioning. Duplicates are detected by comparing the actual bytes.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.text import ColumnOrName
from tallyshelf.llm.arrays import (
    lengths_to_offsets,
    run_starts,
    slice_text_batches,
    to_utf8_bytes,
)
from tallyshelf.llm.census import RepeatedKeys, apply_with_repeated_keys
from tallyshelf.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    compute_bucket_count,
    materialize,
    sanitize_text,
    estimate_total_bytes,
    wrap_documents,
)
from tallyshelf.llm.hashing import rolling_hashes
from tallyshelf.llm.run_index import flag_repeated_windows
from tallyshelf.operators.joins import lookup

MIN_LENGTH = 100
BLOCK_BYTES = 1 << 20

_POSITION_KEY = [*DOCUMENT_KEY, "start"]
_PASSAGE_SCHEMA = "doc_id bigint, text_key bigint, start bigint, data binary"
_BUCKET_BYTES = 8 << 20
_ANCHORS_PER_BUCKET = 250_000
_DEDUP_CACHE_ROWS = 100_000
_WINDOWS_PER_PASSAGE = 1 << 14
_POSITION_BITS = 24


class _Segments(NamedTuple):
    """Runs of windows sharing an anchor, each with a passage index and a [start, end) range."""

    passages: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def find_repeats(
    documents: DataFrame,
    *,
    min_length: int = MIN_LENGTH,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row as a ``document`` struct, with the duplicate ``spans`` of its text.

    ``spans`` are the maximal ranges, ``start`` to ``end`` in UTF-8 bytes, covered by substrings of
    ``min_length`` bytes that also start earlier: in a document with a smaller id, or at a lower
    offset in the same document.

    Null or empty texts have no spans, and very long texts are split across tasks. Null ids sort
    last, and different texts with the same id are ordered by hash. Rows with the same id and text
    count as one document and all get the same result. Empty input returns no rows.
    """
    passages = select_keyed_texts(documents).mapInArrow(
        lambda batches: _split_into_passages(batches, min_length), _PASSAGE_SCHEMA
    )
    total_bytes = estimate_total_bytes(documents, "text")
    matches = []
    for ngram_size in chain(
        [min_length // 3 + 1, min_length * 4 // 5 + 1], repeat(min_length)
    ):
        partitioned = materialize(
            _partition_by_anchor(
                passages, total_bytes, ngram_size, min_length, block_bytes
            ),
            "passages",
        )
        results = materialize(
            _search_partitions(partitioned, min_length, block_bytes), "marks"
        )
        matches.append(results.filter("data IS NULL"))
        passages = results.filter("data IS NOT NULL").drop("end")
        if not (total_bytes := estimate_total_bytes(passages, "data")):
            break

    matches = reduce(DataFrame.union, matches).groupBy(*DOCUMENT_KEY)
    matches = matches.agg(
        F.sort_array(F.collect_list(F.array("start", "end"))).alias("marks")
    )
    spans = matches.select(*DOCUMENT_KEY, _merge_spans(F.col("marks")).alias("spans"))
    joined = lookup(wrap_documents(documents), spans, DOCUMENT_KEY, nulls_match=True)
    return joined.select("document", F.coalesce("spans", F.array()).alias("spans"))


def remove_spans(
    text: ColumnOrName, spans: ColumnOrName, *, whole_characters: bool
) -> Column:
    """Return the UTF-8 bytes of ``text`` with ``spans`` removed.

    If ``whole_characters`` is true, characters split by a span boundary are removed entirely.
    """

    def strip_spans(data: bytes, row_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(bound for span in row_spans for bound in span.values()),
            len(data),
        ]
        chunks = (data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        if whole_characters:
            chunks = (chunk.decode(errors="ignore").encode() for chunk in chunks)
        return b"".join(chunks)

    @F.arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(strip_spans, to_utf8_bytes(texts), spans.to_pylist()), pa.binary()
        )

    return strip_spans_udf(sanitize_text(text), spans)


def remove_repeats(documents: DataFrame, **options) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` and update ``n_chars`` if present.

    Characters split by a span boundary are removed entirely. Every row is retained, even if its
    text becomes empty, and rows without spans are unchanged.
    """
    has_spans = F.size("spans") > 0
    deduplicated = remove_spans(
        F.when(has_spans, F.col("document.text")), "spans", whole_characters=True
    )
    repeats = find_repeats(documents, **options)
    repeats = repeats.select(
        "document", F.when(has_spans, deduplicated.cast("string")).alias("rest")
    )
    document = F.col("document").withField("text", F.coalesce("rest", "document.text"))
    if "n_chars" in documents.columns:
        n_chars = F.length("rest").cast(documents.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", F.coalesce(n_chars, "document.n_chars")
        )
    return repeats.select(document.alias("document")).select("document.*")


def _split_into_passages(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into passages of bounded size, with each window in exactly one passage.

    Duplicates of recently seen rows are skipped to reduce shuffle volume. Duplicates that are
    further apart hash to the same bucket, where they are deduplicated by position.
    """
    seen = set()
    for batch, texts in slice_text_batches(batches):
        if len(seen) > _DEDUP_CACHE_ROWS:
            seen.clear()
        passages = []
        for row, key in enumerate(
            zip(*batch.select(DOCUMENT_KEY).to_pydict().values())
        ):
            if key not in seen:
                seen.add(key)
                for start in range(
                    0, len(texts[row]) - window_size + 1, _WINDOWS_PER_PASSAGE
                ):
                    passages.append(
                        (
                            row,
                            start,
                            texts[row][
                                start : start + _WINDOWS_PER_PASSAGE + window_size - 1
                            ],
                        )
                    )
        if passages:
            rows, starts, data = map(pa.array, zip(*passages))
            doc_keys = batch.select(DOCUMENT_KEY).take(rows)
            yield doc_keys.append_column("start", starts).append_column("data", data)


def _partition_by_anchor(
    passages: DataFrame,
    total_bytes: int,
    ngram_size: int,
    window_size: int,
    block_bytes: int,
) -> DataFrame:
    """Return the runs of windows with repeated anchors, each with its partition key ``home``."""
    # A key's distinct windows must fill only part of a block, or skewed keys would never shrink.
    bytes_per_key = max(block_bytes // (4 * window_size), 1)

    def extract_anchor_keys(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        data = _sort_and_deduplicate(bucket)["data"].to_pylist()
        segments = _find_anchor_segments(data, ngram_size, window_size)
        offsets = (
            lengths_to_offsets([len(passage) for passage in data])[segments.passages]
            + segments.starts
        )
        return (
            segments.anchors,
            (bucket["bundle"][0].as_py() << 32) + offsets // bytes_per_key,
        )

    def assign_partition_keys(bucket: pa.Table, repeated: RepeatedKeys) -> pa.Table:
        bucket = _sort_and_deduplicate(bucket)
        segments = _find_anchor_segments(
            bucket["data"].to_pylist(), ngram_size, window_size
        )
        found, keys, _ = repeated.find(segments.anchors)
        rows, starts, ends, _ = (column[found] for column in segments)
        extends_run = (
            (rows[1:] == rows[:-1])
            & (starts[1:] == ends[:-1])
            & (keys[1:] == keys[:-1])
        )
        is_first = np.append(True, ~extends_run)
        is_last = np.append(~extends_run, True)
        runs = _slice_passages(
            bucket, rows[is_first], starts[is_first], ends[is_last] + window_size - 1
        )
        return runs.append_column("home", pa.array(keys[is_first]))

    n_buckets = compute_bucket_count(
        passages, 2 * total_bytes // (window_size - ngram_size + 2), _ANCHORS_PER_BUCKET
    )
    n_buckets = max(n_buckets, total_bytes // _BUCKET_BYTES)
    bucketed = passages.withColumn(
        "bundle", F.pmod(F.xxhash64(*_POSITION_KEY), n_buckets)
    )
    schema = f"{_PASSAGE_SCHEMA}, home bigint"
    return apply_with_repeated_keys(
        bucketed,
        n_buckets,
        extract_anchor_keys,
        np.minimum,
        assign_partition_keys,
        schema,
    )


def _search_partitions(
    passages: DataFrame, window_size: int, block_bytes: int
) -> DataFrame:
    """Return duplicate ranges, ``start`` to ``end``, and the unmatched passages of skewed keys.

    ``data`` is set only for the unmatched passages.
    """
    n_salts = F.ceil(F.sum(F.octet_length("data")) / block_bytes).alias("parts")
    skewed_keys = materialize(
        passages.groupBy("home").agg(n_salts).filter("parts > 1"), "crowded"
    )
    n_blocks = compute_bucket_count(
        passages, estimate_total_bytes(passages, "data"), block_bytes // 8
    )
    salt = F.pmod(F.xxhash64(*_POSITION_KEY), "parts")
    salted = lookup(passages, skewed_keys, ["home"])
    salted = salted.withColumn(
        "block", F.pmod(F.xxhash64("home", salt), n_blocks)
    ).groupBy("block")
    return salted.applyInArrow(
        lambda block: _search_block(block, window_size),
        f"{_PASSAGE_SCHEMA}, end bigint",
    )


def _search_block(block: pa.Table, window_size: int) -> pa.Table:
    block = _sort_and_deduplicate(block)
    data = block["data"].to_pylist()
    offsets = lengths_to_offsets([len(passage) - window_size + 1 for passage in data])
    is_repeat = flag_repeated_windows(data, window_size)

    bounds = np.union1d(run_starts(is_repeat), offsets)
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    is_match = is_repeat[bounds[:-1]]
    should_emit = is_match | block["parts"].is_valid().to_numpy()[rows]
    rows = rows[should_emit]
    is_match = is_match[should_emit]
    starts = bounds[:-1][should_emit] - offsets[rows]
    ends = bounds[1:][should_emit] - offsets[rows] + window_size - 1
    runs = _slice_passages(block, rows, starts, ends)
    unmatched = pc.if_else(is_match, None, runs["data"])
    ends = pa.array(block["start"].to_numpy()[rows] + ends)
    return (
        runs.drop_columns("data")
        .append_column("data", unmatched)
        .append_column("end", ends)
    )


def _find_anchor_segments(
    passages: list[bytes], ngram_size: int, window_size: int
) -> _Segments:
    """Group consecutive windows that share an anchor into segments.

    Ties go to the leftmost n-gram, so identical windows never share one occurrence of an anchor.
    """
    segments = []
    ngrams_per_window = window_size - ngram_size + 1
    for passage_idx, data in enumerate(passages):
        hashes = rolling_hashes(np.frombuffer(data, np.uint8), ngram_size)
        minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        while step := min(covered, ngrams_per_window - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        starts = run_starts(minima)
        anchors = hashes[minima[starts] & (1 << _POSITION_BITS) - 1]
        # Periodic text yields the same anchor many times; two segments suffice to detect a repeat.
        redundant = 2 + np.flatnonzero(
            (anchors[2:] == anchors[1:-1]) & (anchors[2:] == anchors[:-2])
        )
        if len(redundant):
            starts = np.delete(starts, redundant)
            anchors = np.delete(anchors, redundant)
        ends = np.append(starts[1:], len(minima))
        segments.append((np.full(len(starts), passage_idx), starts, ends, anchors))
    return _Segments(*map(np.concatenate, zip(*segments)))


def _sort_and_deduplicate(passages: pa.Table) -> pa.Table:
    """Deduplicate and sort passages by document key and start offset."""
    distinct = passages.group_by(_POSITION_KEY, use_threads=False)
    value_columns = [
        name for name in passages.column_names if name not in _POSITION_KEY
    ]
    distinct = distinct.aggregate([(name, "first") for name in value_columns])
    distinct = distinct.rename_columns(
        {f"{name}_first": name for name in value_columns}
    )
    return distinct.sort_by([(name, "ascending") for name in _POSITION_KEY])


def _slice_passages(
    passages: pa.Table, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Extract the [start, end) byte range of each selected row as a new passage."""
    data = passages["data"].to_pylist()
    ranges = zip(rows.tolist(), starts.tolist(), ends.tolist())
    slices = pa.array([data[row][start:end] for row, start, end in ranges], pa.binary())
    doc_keys = passages.select(DOCUMENT_KEY).take(rows)
    positions = doc_keys.append_column(
        "start", pa.array(passages["start"].to_numpy()[rows] + starts)
    )
    return positions.append_column("data", slices)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted and have no nested spans."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (F.get(spans, i - 1)[1] < span[0])
    )
    last_idx = F.size(spans) - 1
    last_spans = F.filter(
        spans, lambda span, i: (i == last_idx) | (span[1] < F.get(spans, i + 1)[0])
    )
    return F.zip_with(
        first_spans,
        last_spans,
        lambda a, b: F.struct(a[0].alias("start"), b[1].alias("end")),
    )
