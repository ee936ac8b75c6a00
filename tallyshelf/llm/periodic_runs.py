"""Detect and collapse periodic word runs, such as those from looping generators or broken scrapers.

A run is a maximal repetition spanning at least two periods. By the runs theorem (Bannai et al.,
2017), one of its periods is the longest Lyndon word at some position, under either a given word
ordering or its reverse. Each Lyndon word is extended to the right using the suffix tree of the text
and to the left using that of the reversed text, both in constant time.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.text import ColumnOrName
from tallyshelf.llm.arrays import slice_by_size, to_utf8_bytes
from tallyshelf.llm.frames import prepare_for_udf, sanitize_text
from tallyshelf.llm.suffix_trees import END, SuffixForest

MIN_LENGTH = 12

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = (
    "runs array<struct<start bigint, length bigint, period bigint>>, text string"
)

# Bytes of text indexed at a time, small enough for the suffix trees to fit in the CPU cache.
_FOREST_BYTES = 1 << 16

_WORD = re.compile(rb"\S+")


def find_periodic_runs(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return each row as a ``document`` struct, with its ``runs`` and its ``collapsed`` text.

    Words are split on ASCII whitespace and indexed from 0. A run has a ``start``, a ``length`` of
    at least ``min_length`` words and its smallest ``period``; runs are sorted by start, then
    period. The collapsed text omits each word of a run after its first period, along with the
    preceding whitespace. All other whitespace is preserved.

    Rows are processed independently without a shuffle, so ids may be null or duplicated, extra
    columns cannot collide, and empty input produces empty output. Null text is treated as empty and
    has no runs. Each text is indexed in full regardless of length, using up to 700 bytes per word.
    """
    df = prepare_for_udf(documents.select(F.struct("*").alias("document")))
    df = df.withColumn("found", periodic_runs("document.text", min_length))
    return df.select("document", "found.runs", F.col("found.text").alias("collapsed"))


def collapse_periodic_runs(
    documents: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Collapse every run in ``documents`` to its first period, updating ``n_chars`` if present.

    Rows without a run are unchanged, including those with null text. See
    :func:`find_periodic_runs` for details.
    """
    collapsed = F.col("document").withField("text", F.col("collapsed"))
    if "n_chars" in documents.columns:
        length = F.length("collapsed").cast(documents.schema["n_chars"].dataType)
        collapsed = collapsed.withField("n_chars", length)
    document = (
        F.when(F.size("runs") > 0, collapsed)
        .otherwise(F.col("document"))
        .alias("document")
    )
    return (
        find_periodic_runs(documents, min_length).select(document).select("document.*")
    )


def periodic_runs(text: ColumnOrName = "text", min_length: int = MIN_LENGTH) -> Column:
    """Return a struct column with the periodic ``runs`` and the collapsed ``text``."""

    def detect_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = slice_by_size(pc.binary_length(texts).to_numpy(), _FOREST_BYTES)
            if results := [
                _find_and_collapse_runs(to_utf8_bytes(texts[rows]), min_length)
                for rows in slices
            ]:
                yield pa.concat_arrays(results)

    return F.arrow_udf(detect_runs, _RESULT_SCHEMA)(sanitize_text(text))


def _find_and_collapse_runs(texts: list[bytes], min_length: int) -> pa.StructArray:
    word_ids = defaultdict(count(END + 1).__next__)
    symbols, text_starts = [END], []
    for text in texts:
        text_starts.append(len(symbols))
        symbols += map(word_ids.__getitem__, text.split())
        symbols.append(END)
    symbols = np.array(symbols, np.int32)

    runs = _runs(symbols, min_length)
    offsets = np.searchsorted(runs[0], [*text_starts, len(symbols)]).astype(np.int32)
    runs[0] -= np.repeat(text_starts, np.diff(offsets))
    for index in np.flatnonzero(np.diff(offsets)):
        texts[index] = _collapse_runs(
            texts[index], *runs[:, offsets[index] : offsets[index + 1]]
        )
    run_lists = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([*runs], _RUN_FIELDS)
    )
    return pa.StructArray.from_arrays(
        [run_lists, pa.array(texts, pa.string())], ["runs", "text"]
    )


def _runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return the starts, lengths and periods of all runs in sequences enclosed by ``END``."""
    forward_forest = SuffixForest(symbols)
    roots = np.tile(np.arange(1, len(symbols), dtype=np.int32), 2)
    ends = np.concatenate(
        [
            _lyndon_ends(ranks)[1:]
            for ranks in (forward_forest.ranks, -forward_forest.ranks)
        ]
    )
    sequence_ids = np.concatenate([[0], np.cumsum(symbols == END, dtype=np.int32)])
    in_same_sequence = sequence_ids[roots] == sequence_ids[ends]
    roots = roots[in_same_sequence]
    ends = ends[in_same_sequence]
    right_extension = forward_forest.common_extension(roots, ends)
    del forward_forest

    num_symbols = len(symbols)
    left_extension = SuffixForest(symbols[::-1]).common_extension(
        num_symbols - roots, num_symbols - ends
    )
    periods = ends - roots
    lengths = left_extension + periods + right_extension
    is_run = lengths >= np.maximum(min_length, 2 * periods)
    runs = np.stack(
        [(roots - left_extension)[is_run], lengths[is_run], periods[is_run]]
    )
    # Deduplicate by start and period, since a run is found once per repetition.
    return runs[:, np.unique(runs[0] * len(symbols) + runs[2], return_index=True)[1]]


def _lyndon_ends(suffix_ranks: np.ndarray) -> np.ndarray:
    """Return where each position's longest Lyndon word ends: at the next smaller suffix."""
    ranks = [*suffix_ranks.tolist(), int(suffix_ranks.min()) - 1]
    ends = [*range(1, len(ranks))]
    for position in np.flatnonzero(np.diff(suffix_ranks) > 0)[::-1].tolist():
        rank, end = ranks[position], ends[position + 1]
        while ranks[end] > rank:
            end = ends[end]
        ends[position] = end
    return np.array(ends, np.int32)


def _collapse_runs(
    text: bytes, starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray
) -> bytes:
    word_ends = np.fromiter(map(re.Match.end, _WORD.finditer(text)), np.int64)
    repeat_spans = zip(
        word_ends[starts + periods - 1].tolist(),
        word_ends[starts + lengths - 1].tolist(),
    )
    segments, position = [], 0
    for start, end in sorted(repeat_spans):
        segments.append(text[position:start])
        position = max(position, end)
    return b"".join([*segments, text[position:]])
