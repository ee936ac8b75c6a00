"""Elias-Fano encoding of a non-decreasing sequence, with random access.

n values below u take about 2.5 + log2(u / n) bits each. The low bits of each value are stored
verbatim. The high bits h of the i-th value set bit h + i of a bit vector, so they are recovered by
selecting the i-th set bit, starting from the sampled position of every 64th set bit.
"""

import struct

import numpy as np

# Header fields: value count, low bits per value, and bit vector size in bytes.
_HEADER = "<IBI"
_HEADER_BYTES = struct.calcsize(_HEADER)
_SAMPLE_INTERVAL = 64

# Lookup table by byte value: positions of the set bits in ascending order, then the unset bits.
_SET_BITS = np.argsort(
    1 - ((np.arange(256)[:, None] >> np.arange(8)) & 1), axis=1, kind="stable"
)


def encode_ascending(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned 64-bit integers."""
    values = np.asarray(values, np.uint64)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("Elias-Fano coding needs ascending values.")
    count = len(values)
    max_value = int(values.max(initial=0))
    low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
    lows = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & 1
    set_positions = (values >> low_bits).astype(np.int64) + np.arange(count)
    bit_vector = np.zeros((max_value >> low_bits) + count, bool)
    bit_vector[set_positions] = True
    highs = np.packbits(bit_vector, bitorder="little")
    samples = set_positions[::_SAMPLE_INTERVAL].astype("<u4")
    lows = np.packbits(lows.astype(bool), bitorder="little")
    return b"".join(
        [struct.pack(_HEADER, count, low_bits, len(highs)), samples, highs, lows]
    )


class EliasFano:
    """A view of an encoded sequence that decodes values on demand."""

    def __init__(self, code: bytes | memoryview):
        self._count, self._low_bits, high_bytes = struct.unpack_from(_HEADER, code)
        self._samples = np.frombuffer(
            code, "<u4", -(-self._count // _SAMPLE_INTERVAL), _HEADER_BYTES
        )
        payload = np.frombuffer(code, np.uint8)[_HEADER_BYTES + self._samples.nbytes :]
        self._highs = payload[:high_bytes]
        self._lows = payload[high_bytes:]

    def __len__(self) -> int:
        return self._count

    def take(self, indexes: np.ndarray | list[int]) -> np.ndarray:
        indexes = np.asarray(indexes, np.int64)
        if np.any((indexes < 0) | (indexes >= self._count)):
            raise IndexError(f"The sequence has {self._count} values.")
        values = (self._select(indexes) - indexes).astype(np.uint64) << self._low_bits
        for bit in range(self._low_bits):
            offsets = indexes * self._low_bits + bit
            values |= ((self._lows[offsets >> 3] >> (offsets & 7)) & 1).astype(
                np.uint64
            ) << bit
        return values

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given ranks."""
        samples = self._samples[ranks // _SAMPLE_INTERVAL].astype(np.int64)
        byte_offsets = samples >> 3
        ones_before_sample = np.bitwise_count(
            self._highs[byte_offsets] & ((1 << (samples & 7)) - 1)
        )
        to_skip = ranks % _SAMPLE_INTERVAL + ones_before_sample
        pending = np.arange(len(ranks))
        while len(pending):
            popcounts = np.bitwise_count(self._highs[byte_offsets[pending]])
            should_advance = to_skip[pending] >= popcounts
            pending = pending[should_advance]
            to_skip[pending] -= popcounts[should_advance]
            byte_offsets[pending] += 1
        return 8 * byte_offsets + _SET_BITS[self._highs[byte_offsets], to_skip]
