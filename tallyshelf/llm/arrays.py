"""Arrow and numpy helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

SLICE_BYTES = 2 << 20

# What a row costs besides its text, so that a slice of empty texts is bounded too.
ROW_OVERHEAD_BYTES = 64


def slice_by_size(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Cut consecutive items into runs of about ``limit`` in size; a larger item stays whole."""
    run = np.cumsum(np.asarray(sizes, np.int64) + ROW_OVERHEAD_BYTES) // limit
    for start, end in pairwise([*run_starts(run).tolist(), len(run)]):
        yield slice(start, end)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices with about ``limit`` bytes in their column ``text``, and those texts in UTF-8."""
    for batch in batches:
        for run in slice_by_size(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[run], to_utf8_bytes(batch["text"][run])


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def concat_with_offsets(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes in one array, and the offsets at which the texts start and the last one ends."""
    return np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(
        [len(text) for text in texts]
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive offsets, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def sliding_uint64(data: np.ndarray, byte_order: str) -> np.ndarray:
    """The eight bytes from each position on as one number, with zeros beyond the end."""
    overlapping = np.ndarray(
        len(data), f"{byte_order}u8", np.pad(data, (0, 8)), strides=1
    )
    return overlapping.astype(np.uint64)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


class HashCounter:
    """How often each 64-bit hash was seen, in twelve bytes for all but the ``recent`` ones."""

    def __init__(self, recent: int = 1 << 16):
        self._limit = recent
        self._recent: dict[int, int] = {}
        self._hashes = np.empty(0, np.int64)
        self._counts = np.empty(0, np.uint32)

    def add(self, value: int) -> int:
        """Count ``value``, and return how often it was seen before."""
        place = self._hashes.searchsorted(value)
        if place < len(self._hashes) and self._hashes[place] == value:
            self._counts[place] += 1
            return int(self._counts[place]) - 1
        before = self._recent.get(value, 0)
        self._recent[value] = before + 1
        if len(self._recent) == self._limit:
            hashes, counts = np.array(sorted(self._recent.items()), np.int64).T
            places = self._hashes.searchsorted(hashes)
            self._hashes = np.insert(self._hashes, places, hashes)
            self._counts = np.insert(self._counts, places, counts)
            self._recent = {}
        return before


class SaltedPartitioner:
    """Deals the rows of one task to piles by their hash, and scatters repeats of a row.

    What each pile gets does not depend on the order of the rows, so a retried task deals alike.
    """

    def __init__(self, piles: int):
        self._piles = piles
        self._seen = HashCounter()
        self._task = TaskContext.get().partitionId()

    def pile(self, row_hash: int) -> int:
        repeats = self._seen.add(row_hash)
        return (
            hash((row_hash, repeats, self._task)) if repeats else row_hash
        ) % self._piles
