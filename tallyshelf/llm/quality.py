"""Quality filtering with two fixed rules and robust outlier detection per language and source.

Each text is reduced to a small feature vector. The feature mean and covariance are estimated per
language and source by minimum covariance determinant (MCD), which is robust to low-quality texts. A
text is rejected if its Mahalanobis distance from the mean is too large.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.arrays import slice_text_batches
from tallyshelf.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    materialize,
    exclude_documents,
)
from tallyshelf.llm.hashing import hash_items, rolling_hashes
from tallyshelf.llm.robust_covariance import (
    chi_squared_quantile,
    fit_mcd,
    shrink_estimates,
    squared_mahalanobis_distance,
)
from tallyshelf.operators.joins import lookup

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WORDS = 8

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
    "n_echoes",
)

# Maps each feature expression to the deviation considered normal in any group. Text length is
# deliberately excluded because good text can be any length.
_STATISTICS = {
    "ln(word_chars / n_words)": 0.1,
    "log1p(n_symbols / n_words)": 0.03,
    "log1p(n_marks / n_words)": 0.06,
    "log1p(n_capitals / word_chars)": 0.04,
    "log1p(n_echoes / n_words)": 0.03,
    "log1p(n_dup_lines / n_lines)": 0.09,
    "log1p(n_repeat_words / n_words)": 0.09,
}

_SPACES, _SYMBOLS, _MARKS = list(b" \t\n\v\f\r"), list(b"#*$%&|<>"), list(b".,;:!?")
_CORPUS_GROUP = "corpus"


def text_counts(text: bytes) -> tuple[int, ...]:
    """Compute the ``COUNT_COLUMNS`` values for a UTF-8 text, splitting words on ASCII whitespace.

    Blank lines are ignored. ``n_repeat_words`` counts words covered by an n-gram of
    ``REPEAT_WORDS`` words that occurs more than once. ``n_echoes`` counts words that equal the
    previous word.
    """
    word_hashes = hash_items(text.split())
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return (
        len(word_hashes),
        len(text) - byte_counts[_SPACES].sum() - byte_counts[0x80:0xC0].sum(),
        byte_counts[_SYMBOLS].sum(),
        len(lines) - len(set(lines)),
        _count_repeated_words(word_hashes),
        len(lines),
        byte_counts[ord("A") : ord("Z") + 1].sum(),
        byte_counts[_MARKS].sum(),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
    )


def assess_quality(
    documents: DataFrame,
    *,
    tail: float = 1e-4,
    share: float = 0.75,
    even_size: float = 20,
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``distance`` per row.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words or more than
    ``MAX_REPEAT_PERCENT`` percent repeated words. Other texts are kept unless the tail probability
    of their distance under a multivariate normal is below ``tail``. Each group gets its own
    estimate, fitted on its texts that pass the base rules with support fraction ``share``. The
    estimate is shrunk towards the corpus-wide one, more strongly for smaller groups: by 50% for
    ``even_size`` texts and by 4% for five times as many.

    Null text is treated as empty and fails. Very long texts are not truncated. A null language or
    source is an ordinary group value. Duplicate texts and rows are each scored but deduplicated
    before fitting, so they cannot dominate an estimate. Extra columns are ignored regardless of
    their names. Empty input produces empty output.
    """

    def compute_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slice_text_batches(batches):
            counts = np.array([text_counts(text) for text in texts], np.int64).T
            keys = {name: batch[name] for name in (*DOCUMENT_KEY, "origin")}
            yield pa.record_batch(keys | dict(zip(COUNT_COLUMNS, counts)))

    count_fields = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    schema = f"doc_id bigint, text_key bigint, origin string, {count_fields}"
    doc_counts = materialize(
        select_keyed_texts(documents, _origin_key()).mapInArrow(compute_counts, schema),
        "counts",
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    features = F.when(~base_failed, F.array(*map(F.expr, _STATISTICS)))

    groups = F.explode(F.array("origin", F.lit(_CORPUS_GROUP))).alias("group")
    points = doc_counts.filter(~base_failed).select(groups, *COUNT_COLUMNS).distinct()
    points = materialize(points.select("group", features.alias("point")), "points")
    estimates = fit_mcd(points, list(_STATISTICS.values()), share=share)
    estimates = shrink_estimates(estimates, _CORPUS_GROUP, even_size).withColumnRenamed(
        "group", "origin"
    )

    scored = lookup(doc_counts, estimates, ["origin"]).withColumn("point", features)
    scored = scored.withColumn(
        "distance", F.sqrt(squared_mahalanobis_distance(len(_STATISTICS)))
    )
    is_inlier = (
        F.col("distance") <= chi_squared_quantile(1 - tail, len(_STATISTICS)) ** 0.5
    )
    result_columns = [
        base_failed.alias("base_failed"),
        (~base_failed & is_inlier).alias("kept"),
        "distance",
    ]
    return scored.select(
        "doc_id",
        *COUNT_COLUMNS[:5],
        *result_columns,
        *COUNT_COLUMNS[5:],
        "text_key",
        "origin",
    )


def drop_low_quality(documents: DataFrame, **options) -> DataFrame:
    """Drop the rows rejected by :func:`assess_quality`, preserving all columns."""
    rejected = assess_quality(documents, **options).filter("NOT kept")
    return exclude_documents(
        documents, rejected.select(*DOCUMENT_KEY, "origin"), _origin_key()
    )


def _origin_key() -> Column:
    return F.to_json(F.struct("lang", "source")).alias("origin")


def _count_repeated_words(word_hashes: np.ndarray) -> int:
    ngram_hashes = rolling_hashes(word_hashes, REPEAT_WORDS)
    sorted_hashes = np.sort(ngram_hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicates):
        return 0
    nearest = duplicates.take(np.searchsorted(duplicates, ngram_hashes), mode="clip")
    gaps = np.diff(np.flatnonzero(nearest == ngram_hashes))
    return REPEAT_WORDS + int(np.minimum(gaps, REPEAT_WORDS).sum())
