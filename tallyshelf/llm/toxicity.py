"""Toxicity scoring with a small recurrent network over sliding windows of text.

Each word is represented by its word embedding and its max-pooled character n-gram embeddings, which
also cover unseen spellings and suffixes. A bidirectional GRU with attention pooling scores each
window, and a text's score is the maximum over its windows. Labels apply to whole texts, so training
uses each text's current highest-scoring window (multiple-instance learning).

One embedding dimension is initialized from counts. All dimensions are then trained jointly with the
network on a bounded sample. Scoring is a column expression and requires no shuffle.
"""

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.functions.text import ColumnOrName
from tallyshelf.llm.arrays import (
    SLICE_BYTES,
    slice_by_size,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)
from tallyshelf.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    prepare_for_udf,
    hash_fraction,
    join_lookup,
    materialize,
    sanitize_text,
)
from tallyshelf.llm.recurrent import Adam, Weights, init_weights, forward_pass, sigmoid
from tallyshelf.llm.word_inputs import UNSEEN, Vocabulary, Words
from tallyshelf.operators.joins import lookup

THRESHOLD = 0.3
SAMPLE_BYTES = 12 << 20
WINDOW_WORDS, STRIDE_WORDS = 32, 24

_VOCABULARY, _EMBEDDING, _HIDDEN = 4096, 4, 8
_PASSES, _STEPS_PER_PASS, _BATCH = 3, 60, 128
_NETWORK_RATE, _EMBEDDING_RATE = 0.04, 0.002
_WINDOW_BATCH_SIZE = 512
_SECTION_BYTES = 1 << 20
_SECTION_OVERLAP = 1 << 12

# Noise on the training inputs prevents overfitting to a small sample.
_INPUT_NOISE = 0.15

# Minimum size counted per text against the sample budget, which also bounds the row count.
_MIN_BYTES = 256


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier with network ``weights`` and one embedding per vocabulary entry."""

    vocabulary: Vocabulary
    embeddings: np.ndarray
    weights: Weights

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Score texts, splitting very long ones into overlapping chunks to bound memory use."""
        chunks = [
            (row, chunk)
            for row, text in enumerate(texts)
            for chunk in _split_chunks(text)
        ]
        max_logits = np.full(len(texts), -np.inf)
        for batch in slice_by_size([len(chunk) for _, chunk in chunks], SLICE_BYTES):
            rows, batch_chunks = zip(*chunks[batch])
            words = Words.of(batch_chunks)
            windows, offsets = words.windows(WINDOW_WORDS, STRIDE_WORDS)
            logits = self._logits(_Embedder(self, words).all_words(), windows)
            np.maximum.at(
                max_logits, list(rows), np.maximum.reduceat(logits, offsets[:-1])
            )
        return sigmoid(max_logits)

    def to_bytes(self) -> bytes:
        arrays = {
            "keys": self.vocabulary.keys.to_numpy(),
            "embeddings": self.embeddings,
        }
        np.savez(buffer := io.BytesIO(), **arrays, **self.weights)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "ToxicityModel":
        arrays = dict(np.load(io.BytesIO(data)))
        vocabulary = Vocabulary(pa.array(arrays.pop("keys")))
        return cls(vocabulary, arrays.pop("embeddings"), arrays)

    @classmethod
    def train(cls, texts: list[bytes], labels: np.ndarray) -> "ToxicityModel":
        """Train a model on texts labelled 0 or 1, adding the empty text as a non-toxic example."""
        words = Words.of([b"", *texts])
        labels = np.append(0, labels).astype(int)
        rng = np.random.default_rng(0)
        vocabulary, lift = Vocabulary.learn(words, labels, _VOCABULARY)
        embeddings = rng.normal(0, 0.01, (len(vocabulary.keys) + 1, _EMBEDDING))
        embeddings[:, 0] += lift[UNSEEN]
        weights = init_weights(2 * _EMBEDDING, _HIDDEN, rng)
        model = cls(vocabulary, embeddings.astype(np.float32), weights)

        embedder = _Embedder(model, words, lift[UNSEEN] - lift)
        windows, offsets = words.windows(WINDOW_WORDS, STRIDE_WORDS)
        text_idx = np.repeat(np.arange(len(labels)), np.diff(offsets))
        net_opt = Adam(weights, _NETWORK_RATE, _PASSES * _STEPS_PER_PASS)
        emb_opt = Adam(
            {"embeddings": model.embeddings}, _EMBEDDING_RATE, _PASSES * _STEPS_PER_PASS
        )
        for pass_idx in range(_PASSES):
            window_scores = np.empty(len(text_idx))
            for label in np.unique(labels):
                mask = labels[text_idx] == label
                vectors = embedder.all_words(label)
                if pass_idx:
                    window_scores[mask] = model._logits(vectors, windows[:, mask])
                else:
                    window_scores[mask] = vectors.max(axis=1)[windows[:, mask]].max(
                        axis=0
                    )
            top_windows = np.lexsort([-window_scores, text_idx])[offsets[:-1]]
            for _ in range(_STEPS_PER_PASS):
                batch = rng.permutation(len(labels))[:_BATCH]
                batch_windows = windows[:, top_windows[batch]]
                inputs, embedding_backward = embedder.windows(
                    batch_windows, labels[batch]
                )
                inputs += _INPUT_NOISE * rng.standard_normal(inputs.shape, np.float32)
                logits, backward = forward_pass(weights, inputs, batch_windows >= 0)
                d_logits = (sigmoid(logits) - labels[batch]) / len(batch)
                gradients, d_inputs = backward(d_logits.astype(np.float32))
                net_opt.step(gradients)
                emb_opt.step({"embeddings": embedding_backward(d_inputs)})
        return model

    def _logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = []
        for start in range(0, windows.shape[1], _WINDOW_BATCH_SIZE):
            batch = windows[:, start : start + _WINDOW_BATCH_SIZE]
            inputs = np.ascontiguousarray(vectors.take(batch, axis=0).mT)
            logits.append(forward_pass(self.weights, inputs, batch >= 0)[0])
        return np.concatenate(logits)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, *, sample_bytes: int = SAMPLE_BYTES
) -> ToxicityModel:
    """Train on a hash-based sample of whole labelled texts totalling about ``sample_bytes``.

    Up to a third of the budget is reserved for toxic texts. Texts are deduplicated and count as
    toxic if any duplicate is labelled toxic. Null ids, null labels and texts too long for the
    sample are skipped. With no toxic examples, every text scores near 0.
    """
    labels = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id")
    labels = labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    size = F.greatest(F.octet_length(sanitize_text()), F.lit(_MIN_BYTES)).alias("size")
    labelled = lookup(
        documents.select(*document_key(), size), labels, ["doc_id"], "inner"
    )
    labelled = labelled.filter(F.col("size") <= sample_bytes // 3).groupBy(
        "text_key", "size"
    )
    labelled = labelled.agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    labelled = materialize(labelled, "rated")

    bytes_by_label = dict(labelled.groupBy("toxic").sum("size").collect())
    toxic_budget = min(bytes_by_label.get(True, 0), sample_bytes // 3)
    fraction = F.when(F.col("toxic"), toxic_budget / bytes_by_label.get(True, 1))
    fraction = fraction.otherwise(
        (sample_bytes - toxic_budget) / bytes_by_label.get(False, 1)
    )
    sampled_keys = labelled.filter(hash_fraction("text_key") < fraction).drop("size")
    texts = documents.select(*document_key(), sanitize_text().alias("text"))
    sample = join_lookup(texts, sampled_keys, DOCUMENT_KEY, "inner").dropDuplicates(
        ["text_key"]
    )
    sample = sample.toArrow().sort_by("text_key")
    return ToxicityModel.train(
        to_utf8_bytes(sample["text"]), sample["toxic"].to_numpy()
    )


def toxicity_score(model: ToxicityModel, text: ColumnOrName = "text") -> Column:
    """Return a toxicity score from 0 to 1 for text of any length. Null is scored as empty text."""

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(to_utf8_bytes(texts)))

    # Mark the UDF nondeterministic so Spark won't evaluate it twice or push it below the
    # repartition of a small input.
    return toxicity.asNondeterministic()(sanitize_text(text))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns.

    Rows are scored independently, so ids may be null or duplicated and extra columns may have any
    name. Empty input produces empty output.
    """
    return prepare_for_udf(documents).filter(toxicity_score(model) < threshold)


def _split_chunks(text: bytes) -> list[bytes]:
    starts = range(
        0, max(len(text) - _SECTION_OVERLAP, 1), _SECTION_BYTES - _SECTION_OVERLAP
    )
    return [
        text[i : i + _SECTION_BYTES].decode(errors="ignore").encode() for i in starts
    ]


class _Embedder:
    """Map word ids to input vectors and backpropagate their gradients to the embeddings.

    ``corrections`` holds a training text's own contribution to the initial embeddings. It is
    subtracted when embedding that text (leave-one-out) to prevent label leakage.
    """

    def __init__(
        self, model: ToxicityModel, words: Words, corrections: np.ndarray | None = None
    ):
        self._model, self._own_votes = model, corrections
        self._own, self._grams, self._offsets = model.vocabulary.entries(words)

    def all_words(self, label: int = UNSEEN) -> np.ndarray:
        """Return one vector per distinct word, followed by a zero vector for padding."""
        table = self._vectors(np.arange(len(self._model.embeddings)), label).T.copy()
        pooled = [
            np.maximum.reduceat(row[self._grams], self._offsets[:-1]) for row in table
        ]
        vectors = np.column_stack([*table[:, self._own], *pooled])
        return np.pad(vectors, [(0, 1), (0, 0)]).astype(np.float32)

    def windows(self, windows: np.ndarray, labels: np.ndarray):
        """Return window inputs and a function that maps input gradients to embedding gradients."""
        is_word = windows >= 0
        word_ids = windows[is_word]
        labels = np.broadcast_to(labels, windows.shape)[is_word]
        counts = self._offsets[word_ids + 1] - self._offsets[word_ids]
        words = self._own[word_ids]
        ngrams = self._grams[concat_ranges(self._offsets[word_ids], counts)]
        word_idx = np.repeat(np.arange(len(word_ids)), counts)
        ngram_vectors = self._vectors(ngrams, labels[word_idx])
        pooled = np.maximum.reduceat(ngram_vectors, lengths_to_offsets(counts)[:-1])
        inputs = np.zeros((*windows.shape, 2 * pooled.shape[1]), np.float32)
        inputs[is_word] = np.hstack([self._vectors(words, labels), pooled])

        def backward(d_inputs: np.ndarray) -> np.ndarray:
            d_words, d_pooled = np.hsplit(d_inputs.mT[is_word], 2)
            d_ngrams = d_pooled[word_idx] * (ngram_vectors == pooled[word_idx])
            indices = np.append(words, ngrams)
            vocab_size = len(self._model.embeddings)
            gradients = np.vstack([d_words, d_ngrams]).T
            return np.column_stack(
                [np.bincount(indices, row, vocab_size) for row in gradients]
            )

        return np.ascontiguousarray(inputs.mT), backward

    def _vectors(self, indices: np.ndarray, labels: np.ndarray | int) -> np.ndarray:
        vectors = self._model.embeddings[indices]
        if self._own_votes is not None:
            vectors[:, 0] -= self._own_votes[labels, indices]
        return vectors
