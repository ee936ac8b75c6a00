"""Word and character n-gram feature extraction, and embedding vocabulary selection."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyshelf.llm.arrays import (
    concat_with_offsets,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    to_utf8_bytes,
)
from tallyshelf.llm.hashing import hash_items, mix64

# Row of the lift matrix for texts outside the training set. Rows 0 and 1 hold the leave-one-out
# values for non-toxic and toxic training texts.
UNSEEN = 2

_NGRAM_BYTES = np.array([4, 6])
_NGRAM_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in _NGRAM_BYTES.tolist()], np.uint64
)
_SHORTEST_STEM, _LONGEST_STEM = 3, 12
_STEM_FACTORS = mix64(np.arange(1, _LONGEST_STEM + 2, dtype=np.uint64))
_WILSON_Z_SCORE = 3
_WORDS_AT_ONCE = 8192
_KEYS_AT_ONCE = 1 << 18
_KEY_SHARES = 13
_PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))


@dataclass(frozen=True)
class Words:
    """Texts encoded as a flat array of word ids, with the feature keys of each distinct word.

    A word's keys are its hash followed by its character n-gram keys. Every text has at least one
    word, which may be the empty string.
    """

    numbers: np.ndarray
    text_offsets: np.ndarray
    keys: np.ndarray
    key_offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Words":
        words, text_offsets = _split_words(texts)
        starts = range(0, len(words.dictionary), _WORDS_AT_ONCE)
        keys, counts = zip(
            *(
                _extract_word_keys(words.dictionary[i : i + _WORDS_AT_ONCE])
                for i in starts
            )
        )
        key_offsets = lengths_to_offsets(np.concatenate(counts))
        return cls(
            words.indices.to_numpy(), text_offsets, np.concatenate(keys), key_offsets
        )

    def windows(self, size: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows over all words, and the offsets of each text's windows.

        Each window is a column of word ids. Only texts shorter than a window are padded, with -1.
        """
        text_starts = self.text_offsets[:-1]
        ends = self.text_offsets[1:]
        max_shift = np.maximum(ends - text_starts - size, 0)
        counts = -(-max_shift // stride) + 1
        rows = np.repeat(np.arange(len(counts)), counts)
        starts = text_starts[rows] + np.minimum(
            concat_ranges(0 * counts, counts) * stride, max_shift[rows]
        )
        positions = starts.astype(np.int32) + np.arange(size, dtype=np.int32)[:, None]
        windows = np.where(
            positions < ends[rows], self.numbers.take(positions, mode="clip"), -1
        )
        return windows, lengths_to_offsets(counts)


@dataclass(frozen=True)
class Vocabulary:
    """Feature keys with embeddings. ``keys[i]`` has index ``i + 1``; 0 is out-of-vocabulary."""

    keys: pa.Array

    @classmethod
    def learn(
        cls, words: Words, labels: np.ndarray, size: int
    ) -> tuple["Vocabulary", np.ndarray]:
        """Return a vocabulary of the most predictive and most frequent keys, and their lift matrix.

        Lift is the increase in the log-odds of toxicity. A toxic text counts only towards keys with
        at least half its maximum lift, so rare words in a heavily duplicated text are not mistaken
        for toxic ones. Training texts get leave-one-out values, so the network learns how well lift
        generalizes to unseen texts.
        """
        pa.default_memory_pool().release_unused()
        (keys, key_ids), key_counts = _dictionary_encode(words.keys), np.diff(
            words.key_offsets
        )
        counts = np.zeros((2, len(keys)), np.float32)
        toxic_texts = []
        for (start, end), label in zip(pairwise(words.text_offsets), labels):
            ids = np.sort(words.numbers[start:end])
            ids = ids[run_starts(ids)]
            ids = key_ids[concat_ranges(words.key_offsets[ids], key_counts[ids])]
            # Fancy indexing increments each key only once, even if it repeats within the text.
            counts[label, ids] += 1
            toxic_texts += [ids] * label

        prior = (len(toxic_texts) + 1) / (len(labels) + 2)
        lift = _log_odds_lift_lower_bound(counts[1], counts[0], prior)
        votes = np.zeros_like(counts[1])
        for ids in toxic_texts:
            votes[ids[lift[ids] >= lift[ids].max() / 2]] += 1
        by_lift = np.argsort(
            -_log_odds_lift_lower_bound(votes, counts[0] - 1, prior), kind="stable"
        )
        by_frequency = np.argsort(-counts.sum(axis=0), kind="stable")
        selected = np.union1d(by_lift[: size // 2], by_frequency[: size // 2])
        toxic = votes[selected]
        non_toxic = counts[0, selected]
        count_pairs = [
            (toxic, non_toxic - 1),
            (toxic - 1, non_toxic),
            (toxic, non_toxic),
        ]
        lift_matrix = np.array(
            [_log_odds_lift_lower_bound(*pair, prior) for pair in count_pairs]
        )
        return cls(keys.take(selected)), np.pad(lift_matrix, [(0, 0), (1, 0)])

    def entries(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return vocabulary indices for distinct words and their n-grams, plus n-gram offsets.

        Out-of-vocabulary n-grams are dropped, and each word's n-gram list starts with index 0.
        """
        indices = np.empty(len(words.keys), np.int32)
        for start in range(0, len(indices), _KEYS_AT_ONCE):
            batch = slice(start, start + _KEYS_AT_ONCE)
            indices[batch] = (
                pc.index_in(words.keys[batch], self.keys).fill_null(-1).to_numpy() + 1
            )
        word_starts = words.key_offsets[:-1]
        word_indices = indices[word_starts]
        keep_mask = indices > 0
        indices[word_starts], keep_mask[word_starts] = 0, True
        positions = np.flatnonzero(keep_mask)
        return (
            word_indices,
            indices[positions],
            np.searchsorted(positions, words.key_offsets),
        )


def _split_words(texts: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    normalized = [
        text.translate(_PUNCTUATION_TO_SPACE).lower().strip() for text in texts
    ]
    word_lists = pc.ascii_split_whitespace(pa.array(normalized, pa.string()))
    return word_lists.flatten().dictionary_encode(), word_lists.offsets.to_numpy()


def _extract_word_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened feature keys and the key count per word."""
    delimited_words = [b"<%b>" % word for word in to_utf8_bytes(pc.utf8_lower(words))]
    ngrams, offsets = _grams(delimited_words)
    return (
        np.insert(ngrams, offsets[:-1], hash_items(delimited_words)),
        np.diff(offsets) + 1,
    )


def _dictionary_encode(keys: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return distinct keys and each key's index, encoding by bucket to keep hash tables small."""
    buckets = (keys % _KEY_SHARES).astype(np.uint8)
    dictionaries = []
    indices = np.empty(len(keys), np.int32)
    for bucket in range(_KEY_SHARES):
        positions = np.flatnonzero(buckets == bucket)
        encoded = pa.array(keys[positions]).dictionary_encode()
        indices[positions] = encoded.indices.to_numpy() + sum(map(len, dictionaries))
        dictionaries.append(encoded.dictionary)
    return pa.concat_arrays(dictionaries), indices


def _grams(delimited_words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened n-gram keys and the offsets of each word's keys.

    Keys cover short byte n-grams at any position, plus stems: proper prefixes of the word. A stem
    must be followed by a suffix because it may be a non-toxic word on its own.
    """
    data, offsets = concat_with_offsets(delimited_words)
    lengths = np.diff(offsets)
    positions = concat_ranges(0 * lengths, lengths)
    remaining = np.repeat(lengths, lengths) - positions
    prefix_sums = np.cumsum(data * _STEM_FACTORS.take(positions, mode="clip"))
    stem_hashes = prefix_sums - np.repeat(prefix_sums[offsets[:-1]], lengths)
    is_stem = (
        (positions >= _SHORTEST_STEM) & (positions <= _LONGEST_STEM) & (remaining > 2)
    )
    keys = np.column_stack(
        [stem_hashes, sliding_uint64(data, "<")[:, None] & _NGRAM_MASKS]
    )
    valid_indices = np.flatnonzero(
        np.column_stack([is_stem, remaining[:, None] >= _NGRAM_BYTES])
    )
    return keys.ravel()[valid_indices], np.searchsorted(
        valid_indices, offsets * keys.shape[1]
    )


def _log_odds_lift_lower_bound(
    toxic: np.ndarray, non_toxic: np.ndarray, prior: float
) -> np.ndarray:
    """Return each key's non-negative log-odds lift over ``prior``, using the Wilson lower bound."""
    toxic = np.maximum(toxic, 0)
    non_toxic = np.maximum(non_toxic, 0)
    total = np.maximum(toxic + non_toxic, 1)
    z_squared = _WILSON_Z_SCORE**2
    margin = _WILSON_Z_SCORE * np.sqrt(toxic * non_toxic / total + z_squared / 4)
    lower_bound = np.maximum(
        (toxic + z_squared / 2 - margin) / (total + z_squared), prior
    )
    return np.log(lower_bound / (1 - lower_bound) * (1 - prior) / prior)
