"""Lempel-Ziv phrase fingerprints: a cheap approximation of compression-based text similarity.

A text is parsed with LZ78, where each phrase is the shortest next string not yet in the dictionary.
The fingerprint is a MinHash signature of that dictionary, and the fraction of positions at which
two fingerprints match estimates the Jaccard similarity of the dictionaries
(Raff and Nicholas, "An Alternative to NCD for Large Sequences", 2017).

:func:`fingerprint` and :func:`fingerprint_similarity` are column expressions, so they need no
shuffle and leave rows and their other columns unchanged.
"""

from bisect import bisect_left
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyshelf.functions.text import ColumnOrName
from tallyshelf.llm.frames import sanitize_text
from tallyshelf.llm.hashing import SYMBOL, MinHasher, hash_items

SIGNATURE_LENGTH = 256


def lz78_phrases(text: str) -> set[str]:
    """Return the LZ78 dictionary of a text. Any trailing partial phrase is already in it."""
    _resume_lz78_parse(dictionary := set(), "", text)
    return dictionary


def compute_fingerprints(
    texts: Iterable[str], length: int = SIGNATURE_LENGTH
) -> list[str]:
    hasher = MinHasher(length)
    return [hasher.sign(_hashes(lz78_phrases(text))).hex() for text in texts]


def fingerprint(text: ColumnOrName, length: int = SIGNATURE_LENGTH) -> Column:
    """Fingerprint an entire text of any length, using four hex digits per signature position.

    Equal texts have equal fingerprints, and null is treated as empty. Rows are hashed
    independently, so ids and other columns have no effect, and empty input gives an empty result.
    """

    @F.arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            compute_fingerprints((value.as_py() for value in texts), length),
            pa.string(),
        )

    return fingerprint_udf(sanitize_text(text))


def version_fingerprints(
    first: ColumnOrName, second: ColumnOrName, length: int = SIGNATURE_LENGTH
) -> Column:
    """Return an array with each text's :func:`fingerprint`, parsing their common prefix once."""

    @F.arrow_udf("array<string>")
    def fingerprint_pair_udf(first_texts: pa.Array, second_texts: pa.Array) -> pa.Array:
        hasher = MinHasher(length)
        pairs = zip(first_texts, second_texts)
        signatures = [
            _fingerprint_versions(hasher, a.as_py(), b.as_py()) for a, b in pairs
        ]
        return pa.array(signatures, pa.list_(pa.string()))

    return fingerprint_pair_udf(sanitize_text(first), sanitize_text(second))


def fingerprint_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the fraction of matching positions in two equal-length fingerprints.

    The result is null if either is null. Unrelated texts in the same language share short phrases,
    so they score well above 0.
    """

    @F.arrow_udf("double")
    def similarity_udf(
        first_fingerprints: pa.Array, second_fingerprints: pa.Array
    ) -> pa.Array:
        pairs = zip(first_fingerprints.to_pylist(), second_fingerprints.to_pylist())
        scores = [
            np.mean(_symbols(a) == _symbols(b)) if a and b else None for a, b in pairs
        ]
        return pa.array(scores, pa.float64())

    return similarity_udf(first, second)


def _resume_lz78_parse(dictionary: set[str], phrase: str, text: str) -> str:
    """Resume from a partial ``phrase``, updating ``dictionary``; return the new partial phrase."""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return phrase


def _fingerprint_versions(hasher: MinHasher, first: str, second: str) -> list[str]:
    ends = range(1, min(len(first), len(second)) + 1)
    prefix_length = bisect_left(ends, True, key=lambda end: first[:end] != second[:end])
    partial_phrase = _resume_lz78_parse(
        prefix_phrases := set(), "", first[:prefix_length]
    )
    prefix_minima = hasher.minima(_hashes(prefix_phrases))
    signatures = []
    for text in (first, second):
        _resume_lz78_parse(
            dictionary := set(prefix_phrases), partial_phrase, text[prefix_length:]
        )
        suffix_minima = hasher.minima(_hashes(dictionary - prefix_phrases))
        signatures.append(
            hasher.sign_minima(np.minimum(prefix_minima, suffix_minima)).hex()
        )
    return signatures


def _hashes(dictionary: set[str]) -> np.ndarray:
    return hash_items(map(str.encode, dictionary))


def _symbols(hex_signature: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(hex_signature), SYMBOL)
