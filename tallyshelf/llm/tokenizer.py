"""Tokenize text with a ``tokenizers`` definition file, caching the ids of each distinct word."""

import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyshelf.llm.arrays import (
    binary_array,
    slice_by_size,
    concat_with_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from tallyshelf.llm.hashing import mix64

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# A word starts at a space followed by a character that cannot be whitespace. In UTF-8, non-ASCII
# whitespace has the lead byte C2 or E1 to E3.
_NON_SPACE_PATTERN = r"[^\x00-\x20\xc2\xe1-\xe3]"
WORD_START = re.compile(f" (?={_NON_SPACE_PATTERN})".encode())

_IS_WORD_START = bytes(bool(WORD_START.match(bytes([32, byte]))) for byte in range(256))
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_IS_PUNCTUATION = bytes(byte in b'.,;:!?")*#$%&' for byte in range(256))

_TAG_BITS = 21
_BYTE_HASHES = mix64(np.arange(1, (1 << 12) + 1, dtype=np.uint64)).astype(np.uint32)

_PROBE_TEXT = "In the end, it's 1,024 of the  same!! Été (déjà)\n\n x.y: \u00a0 ΟΔΟΣ. of a ".encode()
_BYTES_AT_ONCE = 4 << 20
_WORDS_AT_ONCE, _WORDS_PER_LINE = 2048, 64
_MAX_CACHE_BYTES = 48 << 20


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return os.path.join(directory, name)


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation, padding and post-processing disabled.

    Parallelism is off by default because each Spark task has one core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = None
    return tokenizer


class Encoder:
    """Produce the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, packed as ``dtype``.

    Common pre-tokenizers split before a word's leading space and between a letter and punctuation.
    Texts are split at those boundaries, and only cache misses are sent to the tokenizer. If this
    splitting changes the ids of a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        self.dtype = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self._forget()
        if self._by_words([_PROBE_TEXT]) == self._whole([_PROBE_TEXT]):
            self._encode = self._by_sections
        else:
            self._encode = self._whole

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        batches = slice_by_size([len(text) for text in texts], _BYTES_AT_ONCE)
        encoded = [ids for batch in batches for ids in self._encode(texts[batch])]
        # Arrow's pool would otherwise retain the memory of every previous copy of the word cache.
        pa.default_memory_pool().release_unused()
        return encoded

    def encode_ended(self, texts: Sequence[bytes], end_id: int) -> list[bytes]:
        """Encode each text and append ``end_id``."""
        end_token = np.array([end_id], self.dtype).tobytes()
        return [ids + end_token for ids in self.encode(texts)]

    def _whole(self, texts: Sequence[bytes]) -> list[bytes]:
        encoded = (
            self._tokenizer.encode(t.decode(), add_special_tokens=False) for t in texts
        )
        return [np.array(encoding.ids, self.dtype).tobytes() for encoding in encoded]

    def _by_sections(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode texts, splitting very long ones at word starts into chunks of a few megabytes."""
        if max(map(len, texts)) <= _BYTES_AT_ONCE:
            return self._by_words(texts)
        return [
            b"".join(self._by_words([chunk])[0] for chunk in _split_chunks(t))
            for t in texts
        ]

    def _by_words(self, texts: Sequence[bytes]) -> list[bytes]:
        data, offsets = concat_with_offsets(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = (data[:-1] == ord(" ")) & _byte_mask(data[1:], _IS_WORD_START)
        is_split[1:-1] |= _byte_mask(data[:-1], _IS_LETTER) & _byte_mask(
            data[1:], _IS_PUNCTUATION
        )
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        words = binary_array(data, splits).dictionary_encode()
        cache_indices = self._entries(words.dictionary)[words.indices.to_numpy()]
        starts = self._offsets[cache_indices]
        counts = self._offsets[cache_indices + 1] - starts
        ids = self._ids[concat_ranges(starts, counts)]
        return binary_array(
            ids, lengths_to_offsets(counts)[np.searchsorted(splits, offsets)]
        ).to_pylist()

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses.

        Cached words are prefiltered by a short hash (tag) before the exact comparison.
        """
        if self._words.nbytes + self._ids.nbytes + self._tags.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        tags = _tags(words)
        tag_mask = np.zeros(1 << _TAG_BITS, bool)
        tag_mask[tags] = True
        candidates = np.flatnonzero(tag_mask[self._tags])
        positions = (
            pc.index_in(self._words.take(candidates), words).fill_null(-1).to_numpy()
        )
        indices = np.full(len(words), -1)
        indices[positions[positions >= 0]] = candidates[positions >= 0]
        misses, self._tags = words.filter(indices < 0), np.append(
            self._tags, tags[indices < 0]
        )
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        starts = range(0, len(misses), _WORDS_AT_ONCE)
        encoded = [
            self._ask_library(misses[start : start + _WORDS_AT_ONCE])
            for start in starts
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in encoded)])
        ends = np.cumsum(
            np.concatenate([self._offsets[-1:], *(counts for _, counts in encoded)])
        )
        self._offsets = np.append(self._offsets, ends[1:])
        return indices

    def _ask_library(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words and return the flattened token ids and the token count per word.

        The tokenizer has high per-text overhead, so words with a leading space are concatenated
        into lines. Token offsets then map each token back to its word.
        """
        texts = words.cast(pa.large_string()).to_pylist()
        word_starts = lengths_to_offsets([len(text) for text in texts])
        is_line_start = ~np.array(
            pc.match_substring_regex(words, f"^ {_NON_SPACE_PATTERN}")
        )
        is_line_start[::_WORDS_PER_LINE] = True
        line_starts = np.flatnonzero(is_line_start).tolist()
        lines = [
            "".join(texts[start:end])
            for start, end in pairwise([*line_starts, len(texts)])
        ]
        encoded = self._tokenizer.encode_batch(lines, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(line.ids for line in encoded), self.dtype)
        token_starts = np.array(
            [start for line in encoded for start, _ in line.offsets], np.int64
        )
        token_starts += np.repeat(
            word_starts[line_starts], [len(line) for line in encoded]
        )
        return ids, np.diff(np.searchsorted(token_starts, word_starts))

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._tags = np.empty(0, np.uint32)
        self._ids = np.empty(0, self.dtype)
        self._offsets = np.zeros(1, np.int64)


class SharedTokenizer:
    """Broadcast a fixed-size tokenizer file, since executors may not have access to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    def tokenizer(self) -> Tokenizer:
        return load_tokenizer(self._shared.value["definition"])

    def encoder(self) -> Encoder:
        """Return the worker's encoder, stored in the broadcast value so tasks reuse its cache."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]


def _split_chunks(text: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        boundary = WORD_START.search(text, start + _BYTES_AT_ONCE)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


def _byte_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


def _tags(words: pa.Array) -> np.ndarray:
    """Compute a short hash of each word's bytes and their positions. Words must be non-empty."""
    lengths = pc.binary_length(words).to_numpy()
    data = np.frombuffer(words.buffers()[2], np.uint8, lengths.sum())
    hashes = _BYTE_HASHES[(concat_ranges(0 * lengths, lengths) & 15) << 8 | data]
    return (
        np.add.reduceat(hashes, lengths_to_offsets(lengths)[:-1], dtype=np.uint32)
        >> 32 - _TAG_BITS
    )
