"""A run-length index (r-index) and matching statistics for one block of text.

The index is the run-length encoded Burrows-Wheeler transform (BWT), with the suffix array sampled
at both ends of each run (Gagie, Navarro and Prezza, 2020). Its size grows with the number of runs,
which is small for repetitive text. Matching statistics are streamed from right to left as in PHONI
(Boucher et al., 2021): inside a run a match extends by one symbol, and at the head of a run it
jumps to the sampled end of the previous run of the same symbol.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallyshelf.llm.arrays import (
    concat_with_offsets,
    sliding_uint64,
    concat_ranges,
    run_starts,
)

# Neither byte occurs in UTF-8.
_SEPARATOR, _TERMINATOR = b"\xff", b"\xfe"


@dataclass(frozen=True)
class RunIndex:
    """Each BWT run's symbol and length, with suffix array samples for its first and last row."""

    symbols: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(cls, text: np.ndarray) -> "RunIndex":
        """Build the index for a byte array that ends in a unique terminator."""
        suffixes = suffix_array(text)
        bwt = text[suffixes - 1]
        heads = run_starts(bwt)
        lengths = np.diff(heads, append=len(text))
        return cls(bwt[heads], lengths, suffixes[heads], suffixes[heads + lengths - 1])

    def matching_statistics(
        self, text: np.ndarray, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and length of each suffix's longest match among smaller suffixes.

        Lengths are exact below ``limit``. Text is compared only at the jumps; the steps between
        two jumps are vectorized.
        """
        size = int(self.lengths.sum())
        by_symbol = np.argsort(self.symbols, kind="stable")
        jumps = (self.first_samples[by_symbol] - 1) % size
        targets = np.roll((self.last_samples[by_symbol] - 1) % size, 1)
        target_at = np.full(size, -1)
        target_at[jumps] = targets
        jumps = np.flatnonzero(target_at >= 0)
        targets = target_at[jumps]
        match_lengths = _common_prefix_lengths(text, jumps, targets, limit)
        steps = np.diff(jumps, prepend=-1)
        positions = np.arange(size)
        match_positions = np.repeat(targets - jumps, steps) + positions
        return match_positions, np.repeat(jumps + match_lengths, steps) - positions


def flag_repeated_windows(passages: Sequence[bytes], window_size: int) -> np.ndarray:
    """Return whether each byte window of the UTF-8 passages, in order, also occurs earlier."""
    # A unique number after each passage stops matches, and thus sort comparisons, at its boundary.
    numbered = [
        b"%b%b%x" % (passage, _SEPARATOR, n) for n, passage in enumerate(passages)
    ]
    text, offsets = concat_with_offsets([*numbered, _TERMINATOR])
    match_positions, match_lengths = RunIndex.build(text).matching_statistics(
        text, window_size
    )

    # Full-window matches link all occurrences of a string into a chain. Pointer jumping finds the
    # chain's root, which identifies the string.
    roots = np.where(
        match_lengths >= window_size, match_positions, np.arange(len(text))
    )
    active = np.flatnonzero(match_lengths >= window_size)
    while len(active := active[roots[active] != roots[roots[active]]]):
        roots[active] = roots[roots[active]]

    counts = np.array([max(len(passage) - window_size + 1, 0) for passage in passages])
    starts = concat_ranges(offsets[:-2], counts)
    earliest = np.full(len(text), len(text))
    np.minimum.at(earliest, roots[starts], starts)
    return earliest[roots[starts]] < starts


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size, prefix_length = len(text), 8
    keys = sliding_uint64(text, ">")
    order = np.argsort(keys)
    rows = np.arange(size)
    suffixes = order.copy()
    keys = keys[order]
    ranks = np.empty(size, np.int64)
    while len(rows):
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = group_starts = np.maximum.accumulate(rows * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = group_starts[tied] * size + ranks[suffixes + prefix_length]
        sort_order = np.argsort(keys, kind="stable")
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        order[rows] = suffixes
        prefix_length *= 2
    return order


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    words = sliding_uint64(text, "<")
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(left != right)
    for offset in range(0, limit, 8):
        difference = words[left[active] + offset] ^ words[right[active] + offset]
        lengths[active] += np.bitwise_count(~difference & (difference - 1)) >> 3
        active = active[difference == 0]
    return lengths
