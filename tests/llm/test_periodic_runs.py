"""Test periodic runs against a brute-force search. All texts except the samples are synthetic."""

import random
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyshelf.llm.periodic_runs import collapse_periodic_runs, find_periodic_runs
from tallyshelf.llm.suffix_trees import END, SuffixForest
from tallyshelf.llm.summaries import run_summary
from tallyshelf.llm.tables import read_documents
from tests.helpers import values
from tests.llm import brute_force
from tests.llm.corpora import (
    generate_edge_case_texts,
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_prose,
    read_sample_rows,
)


def make_fibonacci_word(length: int) -> str:
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


def generate_repetitive_texts() -> list[str]:
    rng = random.Random(3)
    sequences = [
        make_fibonacci_word(700),
        "a" * 300,
        "ab" * 6,
        "ab" * 5 + "a",
        "aab" * 40 + "ba" * 30,
    ]
    sequences += ["".join(str(n.bit_count() % 2) for n in range(512))]
    for _ in range(150):
        patterns = ["".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(6)]
        sequences.append(
            "".join(
                pattern * rng.randint(1, 6) for pattern in rng.choices(patterns, k=9)
            )
        )
    return [" ".join(sequence) for sequence in sequences]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(1, 3), max_size=70), min_size=1, max_size=3))
def test_suffix_forest_computes_ranks_and_common_prefix_lengths(sequences):
    symbols = [symbol for sequence in sequences for symbol in (*sequence, END)]
    forest, start = SuffixForest(np.array(symbols)), 0
    for sequence in sequences:
        end = start + len(sequence) + 1
        suffixes = {pos: symbols[pos:end] for pos in range(start, end)}
        assert sorted(suffixes, key=forest.ranks.__getitem__) == sorted(
            suffixes, key=suffixes.get
        )
        pairs = np.array([*combinations(suffixes, 2)], int).reshape(-1, 2)
        prefix_lengths = [
            len(commonprefix([suffixes[i], suffixes[j]])) for i, j in pairs
        ]
        assert forest.common_extension(*pairs.T).tolist() == prefix_lengths
        start = end


@pytest.mark.parametrize("min_length", [2, 12])
def test_finds_each_run_exactly_once(spark, min_length):
    texts = generate_repetitive_texts() + [
        " ".join(letters) for letters in product("ab", repeat=9)
    ]
    actual = find_periodic_runs(
        create_documents_df(spark, list(enumerate(texts))), min_length
    )
    actual = values(actual, "document.doc_id", "runs", "collapsed")
    for text, (_, runs, collapsed) in zip(texts, actual, strict=True):
        expected = brute_force.runs_of(text.split(), min_length)
        assert [tuple(run.values()) for run in runs] == expected
        assert collapsed.split() == brute_force.collapse_runs(text.split(), expected)


def test_summaries_match_reference_for_edge_cases_and_ties(spark):
    tied_runs_text = "x " * 12 + "stop " + "y z " * 6
    rows = make_edge_case_documents() + list(
        enumerate(
            [tied_runs_text, *(text * 9 for text in generate_edge_case_texts(200, 25))]
        )
    )
    expected = [
        brute_force.summarize_runs(n, brute_force.split_words(text)) for n, text in rows
    ]
    assert (0, 2, 0, 12, 1, 12_000) in [row[:6] for row in expected]
    assert values(run_summary(create_documents_df(spark, rows))) == sort_rows(expected)


def test_sample_corpus_summaries_match_reference(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        brute_force.summarize_runs(n, brute_force.split_words(text)) for n, text in rows
    ]
    assert any(n_runs for _, n_runs, *_ in expected)
    assert values(run_summary(read_documents(spark, sample_dir))) == sort_rows(expected)


def test_finds_and_collapses_very_long_runs(spark):
    passage = f"open {generate_prose(1, 20_000)} close "
    runs_df = find_periodic_runs(
        create_documents_df(spark, [(1, "la " * 200_000), (2, passage * 5)])
    )
    assert values(runs_df.selectExpr("inline(runs)", "collapsed")) == [
        (0, 100_010, 20_002, passage),
        (0, 200_000, 1, "la "),
    ]


def test_collapse_preserves_whitespace_and_unaffected_rows(spark):
    repetitive_text = " Start\there.\n\n" + "and  so on\n" * 5 + "The end. "
    input_df = create_documents_df(
        spark, [(1, repetitive_text), *make_edge_case_documents()]
    )
    expected_df = create_documents_df(
        spark,
        [(1, " Start\there.\n\nand  so on\nThe end. "), *make_edge_case_documents()],
    )
    assert values(collapse_periodic_runs(input_df)) == values(expected_df)


def test_empty_input_returns_no_rows(spark):
    assert run_summary(create_documents_df(spark, [])).isEmpty()
    assert collapse_periodic_runs(create_documents_df(spark, [])).isEmpty()
