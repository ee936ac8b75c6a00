"""Rolling hashes, word shingles and MinHash signatures."""

from collections.abc import Iterable

import numpy as np
from xxhash import xxh3_64_digest

SYMBOL = np.dtype("<u2")

# The odd constants of the SplitMix64 generator.
_BASE = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB

# Set members hashed per batch. Limits the (hash function x member) matrix to a few megabytes.
_MEMBER_BATCH_SIZE = 4096


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def hash_items(items: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_64_digest, items)), ">u8").astype(np.uint64)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the polynomial hash of each sliding window; the high bits are the best mixed.

    Windows are doubled instead of rolled, which takes about log2(window_size) array passes.
    """
    if len(values) < window_size:
        return np.empty(0, np.uint64)
    hashes, current_size = values.astype(np.uint64), 1
    for bit in f"{window_size:b}"[1:]:
        hashes = (
            hashes[:-current_size] * pow(_BASE, current_size, 1 << 64)
            + hashes[current_size:]
        )
        current_size *= 2
        if bit == "1":
            hashes = hashes[:-1] * _BASE + values[current_size:]
            current_size += 1
    return hashes * _BASE


class MinHasher:
    """b-bit MinHash signatures (Li and Koenig, 2010) with b = 16.

    Two signatures match at a position with probability equal to their sets' Jaccard similarity.
    """

    def __init__(self, length: int):
        self._factors = (
            mix64(np.arange(1, length + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )

    def sign(self, members: np.ndarray) -> bytes:
        """Return the signature of a set of 64-bit hashes."""
        return self.sign_minima(self.minima(members))

    def sign_minima(self, min_hashes: np.ndarray) -> bytes:
        return mix64(min_hashes.astype(np.uint64)).astype(SYMBOL).tobytes()

    def minima(self, members: np.ndarray) -> np.ndarray:
        """Return the set's minimum value under each hash function.

        The result for a union is the element-wise minimum of the results for its subsets.
        """
        hashes32 = (mix64(members) >> 32).astype(np.uint32) | 1
        min_hashes = np.full(len(self._factors), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(hashes32), _MEMBER_BATCH_SIZE):
            permuted = np.einsum(
                "f,m->fm", self._factors, hashes32[start : start + _MEMBER_BATCH_SIZE]
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes
