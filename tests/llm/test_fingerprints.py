"""Tests for phrase fingerprints against the exact Jaccard similarity of LZ78 dictionaries."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyshelf.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    lz78_phrases,
    version_fingerprints,
)
from tests.helpers import create_df, values
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    make_edge_case_documents,
    generate_prose,
)


def test_each_lz78_phrase_is_shortest_unseen_prefix():
    assert lz78_phrases("aababcaé漢aa") == {"a", "ab", "abc", "aé", "漢", "aa"}
    assert lz78_phrases("aaaa") == {"a", "aa"}


def test_fingerprint_similarity_approximates_jaccard(spark):
    text = generate_prose(1, 800)
    candidates = [
        text,
        text[:4000],
        text[:1000] + generate_prose(2, 600),
        replace_random_words(text, 1, 5),
        "0123456789" * 50,
    ]
    pairs_df = create_df(
        spark, "a string, b string", [(text, candidate) for candidate in candidates]
    )
    estimates_df = pairs_df.select(
        "b",
        fingerprint_similarity(fingerprint("a"), fingerprint("b")).alias("likeness"),
    )
    for candidate, estimate in values(estimates_df):
        phrases_a = lz78_phrases(text)
        phrases_b = lz78_phrases(candidate)
        assert estimate == pytest.approx(
            len(phrases_a & phrases_b) / len(phrases_a | phrases_b), abs=0.1
        )
        assert (estimate == 1) == (candidate == text)


def test_edge_case_fingerprints_are_deterministic_and_collision_free(spark):
    rows = values(
        create_documents_df(spark, make_edge_case_documents()).select(
            "text", fingerprint("text").alias("own")
        )
    )
    pairs = {(text or "", signature) for text, signature in rows}
    assert len(rows) == len(make_edge_case_documents())
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({signature for _, signature in pairs})
    )
    assert create_documents_df(spark, []).select(fingerprint("text")).isEmpty()


def test_similarity_to_null_fingerprint_is_null(spark):
    pair_df = create_df(spark, "a string, b string", [("00ff", None)])
    assert values(pair_df.select(fingerprint_similarity("a", "b"))) == [(None,)]


def test_version_fingerprints_match_individual_fingerprints(spark):
    text = generate_prose(8, 300)
    versions = [
        None,
        "",
        "😀",
        text,
        text[:900],
        f"{text[:901]}é {generate_prose(9, 80)}",
        generate_prose(9, 80),
    ]
    pairs_df = create_df(spark, "old string, new string", product(versions, repeat=2))
    actual_df = pairs_df.select(version_fingerprints("old", "new").alias("both"))
    expected_df = pairs_df.select(
        F.array(fingerprint("old"), fingerprint("new")).alias("both")
    )
    assert values(actual_df) == values(expected_df)
