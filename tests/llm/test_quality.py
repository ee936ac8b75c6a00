"""Test quality statistics against reference counts and robust estimates with injected outliers."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyshelf.llm import queries
from tallyshelf.llm.quality import (
    COUNT_COLUMNS,
    assess_quality,
    drop_low_quality,
    text_counts,
)
from tallyshelf.llm.robust_covariance import chi_squared_quantile, fit_mcd
from tests.helpers import create_df, collect_rows, values
from tests.llm.corpora import (
    generate_edge_case_texts,
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_prose,
    read_sample_rows,
)


def compute_quality_reference(text: str | None) -> tuple:
    word_pattern, text = r"[^\x20\x09-\x0D]+", text or ""
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    symbols, dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        dup_lines,
        len(repeated_positions),
        base_failed,
    )


def generate_corrupted_text(seed: int) -> str:
    """Generate corrupted prose that still passes the base quality rules."""
    words = generate_prose(seed, 120).split()
    return [" | ".join(words), "### ".join(words), "!! ".join(words).upper()][seed % 3]


def test_text_counts_match_reference_for_edge_cases():
    for text in [
        *generate_edge_case_texts(300, 200),
        "a b c " * 9,
        "x\r\nx\r\nx\n \n \n",
        generate_prose(1, 50) * 2,
    ]:
        assert text_counts(text.encode())[:5] == compute_quality_reference(text)[:5]


def test_sample_corpus_assessments_match_reference_and_labels(spark, sample_dir):
    result_df = queries.quality_assessments(spark, sample_dir).cache()
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = sorted(
        (doc_id, *compute_quality_reference(text)) for doc_id, text in rows
    )
    assert values(result_df, "doc_id", *COUNT_COLUMNS[:5], "base_failed") == expected
    assert result_df.filter("base_failed AND kept").isEmpty()
    kept_by_id = dict(values(result_df.filter("NOT base_failed"), "doc_id", "kept"))
    labels = read_sample_rows(sample_dir, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (quality, kept_by_id[doc_id])
        for doc_id, quality in labels
        if doc_id in kept_by_id
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_assesses_every_edge_case_row(spark):
    result_df = assess_quality(create_documents_df(spark, make_edge_case_documents()))
    expected = [
        (n, *compute_quality_reference(text), not compute_quality_reference(text)[5])
        for n, text in make_edge_case_documents()
    ]
    assert values(
        result_df, "doc_id", *COUNT_COLUMNS[:5], "base_failed", "kept"
    ) == sort_rows(expected)


def test_baseline_is_per_source_and_not_biased_by_duplicates(spark, like_a_cluster):
    inliers = [(n, generate_prose(n, 40 + n), "en", "news") for n in range(200)]
    inliers += [
        (n, generate_corrupted_text(3 * n), "en", "tables") for n in range(200, 300)
    ]
    inliers += [(n, generate_prose(n, 90), None, None) for n in range(300, 700)]
    inliers += [(700, generate_prose(700, 90), "fr", "tiny")]
    outliers = [
        (n, generate_corrupted_text(n), "en", "news") for n in range(1000, 1030)
    ]
    outliers += [
        (n, generate_corrupted_text(1), "en", "news") for n in range(2000, 2400)
    ]
    outliers += [
        (200, generate_corrupted_text(600), "en", "news"),
        (3000, generate_prose(1, 120), "en", "tables"),
    ]
    outliers += [(3001, generate_corrupted_text(2), "fr", "tiny")]
    input_df = create_documents_df(spark, inliers + outliers)
    filtered_df = drop_low_quality(input_df)
    assert filtered_df.dtypes == input_df.dtypes
    assert values(filtered_df, "doc_id", "text", "lang", "source") == inliers


def compute_mcd_reference(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit the minimum covariance determinant estimate over all 75% subsets of a small sample."""
    variance_floor = np.diag(np.square([0.1, 0.03, 0.06, 0.04, 0.03, 0.09, 0.09]))
    subsets = np.array([*combinations(points, math.ceil(0.75 * len(points)))])
    # The consistency factor corrects for the lower variance of a 7-D normal sample trimmed to 75%.
    covariances = [
        1.3247 * np.cov(subset, rowvar=False, bias=True) + variance_floor
        for subset in subsets
    ]
    best_index = np.argmin(np.linalg.det(covariances))
    return subsets[best_index].mean(axis=0), covariances[best_index]


def test_distances_match_exhaustive_search(spark):
    texts = [generate_prose(n, 50 + 9 * n) for n in range(13)] + [
        generate_corrupted_text(n) for n in range(3)
    ]
    sources = np.array([*"aaaaaabbbbbcdaab"])
    (
        words,
        chars,
        symbols,
        dup_lines,
        repeats,
        lines,
        uppercase,
        punctuation,
        word_repeats,
    ) = np.transpose([text_counts(text.encode()) for text in texts])
    ratios = [
        symbols / words,
        punctuation / words,
        uppercase / chars,
        word_repeats / words,
        dup_lines / lines,
    ]
    points = np.column_stack(
        [np.log(chars / words), *np.log1p([*ratios, repeats / words])]
    )
    expected = np.empty(len(texts))
    for source in set(sources):
        source_points = points[sources == source]
        weight = len(source_points) ** 2 / (len(source_points) ** 2 + 6**2)
        estimate_pairs = zip(
            compute_mcd_reference(source_points), compute_mcd_reference(points)
        )
        center, covariance = (
            weight * per_source + (1 - weight) * pooled
            for per_source, pooled in estimate_pairs
        )
        whitened = np.linalg.solve(
            np.linalg.cholesky(covariance), (source_points - center).T
        )
        expected[sources == source] = np.linalg.norm(whitened, axis=0)

    rows = [(n, text, "en", str(sources[n])) for n, text in enumerate(texts)]
    result_df = assess_quality(create_documents_df(spark, rows), even_size=6)
    _, distances, kept_flags = zip(*values(result_df, "doc_id", "distance", "kept"))
    assert distances == pytest.approx(expected, rel=0.05, abs=0.15)
    assert kept_flags == (True,) * 13 + (False,) * 3


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(create_documents_df(spark, [])).isEmpty()


def test_mcd_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 1.2], [1.2, 1.0]])
    clean = rng.multivariate_normal([1, -2], covariance, 8000)
    contaminated = np.vstack([clean, rng.normal([15, -15], 0.3, (2000, 2))])
    rows = [("clean", p) for p in clean.tolist()] + [
        ("dirty", p) for p in contaminated.tolist()
    ]
    points_df = create_df(
        spark, "group string, point array<double>", [*rows, ("single", [5.0, 5.0])]
    )
    estimates = {
        row["group"]: row for row in collect_rows(fit_mcd(points_df, [0.01, 0.01]))
    }
    whitening = np.reshape(estimates["clean"]["whitening"], (2, 2))
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, rel=0.15)
    assert estimates["dirty"]["center"] == pytest.approx([1, -2], abs=0.1)
    assert estimates["single"]["center"] == pytest.approx([5, 5])


def test_chi_squared_quantiles_match_tabulated_values():
    assert chi_squared_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_squared_quantile(0.999, 8) == pytest.approx(26.124, abs=1e-3)
