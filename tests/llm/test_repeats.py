"""Test repeat removal against brute force and the run-length index against sorted suffixes."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tallyshelf.llm import queries
from tallyshelf.llm.repeats import find_repeats, remove_spans, remove_repeats
from tallyshelf.llm.run_index import RunIndex, flag_repeated_windows
from tests.helpers import collect_rows, values
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    sort_rows,
    make_edge_case_documents,
    generate_prose,
    read_sample_rows,
)

repetitive_word_lists = strategies.lists(
    strategies.sampled_from(["a", "b", "ab" * 9, "\0", "é"]), max_size=25
)


def remove_repeats_reference(
    rows: list[tuple], min_length: int
) -> dict[tuple, tuple[list, bytes]]:
    """Return each row's repeated spans and remaining bytes. Rows must be in corpus order."""
    seen, results = set(), {}
    for row in dict.fromkeys(rows):
        data = (row[1] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[row] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def assert_matches_reference(
    spark, rows: list[tuple], min_length: int = 100, **options
) -> None:
    input_df = create_documents_df(spark, rows)
    ordered_df = input_df.orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text")
    ).select("doc_id", "text")
    expected = remove_repeats_reference(
        [tuple(row) for row in ordered_df.collect()], min_length
    )
    remaining_bytes = remove_spans("document.text", "spans", whole_characters=False)
    actual = collect_rows(
        find_repeats(input_df, min_length=min_length, **options).withColumn(
            "kept", remaining_bytes
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        spans = [(span["start"], span["end"]) for span in row["spans"]]
        doc_key = row["document"]["doc_id"], row["document"]["text"]
        assert (spans, row["kept"]) == expected[doc_key], doc_key[0]


@settings(deadline=None, database=None)
@given(repetitive_word_lists)
def test_runs_and_matching_statistics_agree_with_sorted_suffixes(words):
    data = "".join(words).encode() + b"\xfe"
    text = np.frombuffer(data, np.uint8)
    suffix_array = sorted(range(len(data)), key=lambda pos: data[pos:])
    index = RunIndex.build(text)
    assert np.repeat(index.symbols, index.lengths).tolist() == [
        data[pos - 1] for pos in suffix_array
    ]
    sources, lengths = index.matching_statistics(text, len(data))
    for prev_pos, pos in zip(suffix_array, suffix_array[1:]):
        assert sources[pos] == prev_pos
        assert lengths[pos] == len(os.path.commonprefix([data[pos:], data[prev_pos:]]))


@settings(deadline=None, database=None)
@given(
    strategies.lists(repetitive_word_lists, min_size=1, max_size=20),
    strategies.integers(1, 30),
)
def test_index_flags_exactly_the_previously_seen_windows(word_lists, length):
    passages = ["".join(words).encode() for words in word_lists]
    windows = [
        passage[start : start + length]
        for passage in passages
        for start in range(len(passage) - length + 1)
    ]
    first_seen = {window: n for n, window in reversed(list(enumerate(windows)))}
    assert flag_repeated_windows(passages, length).tolist() == [
        first_seen[w] < n for n, w in enumerate(windows)
    ]


def test_duplicate_text_adds_few_index_runs():
    def count_runs(n_copies: int) -> int:
        data = generate_prose(0, 300).encode() * n_copies + b"\xfe"
        return len(RunIndex.build(np.frombuffer(data, np.uint8)).symbols)

    assert count_runs(50) < 1.02 * count_runs(1)


def test_sample_corpus_repeats_match_reference(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    expected = []
    for (doc_id, text), (spans, remaining_bytes) in remove_repeats_reference(
        rows, 100
    ).items():
        n_bytes = len(text.encode())
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        expected.append(
            (doc_id, n_bytes, n_bytes - len(remaining_bytes), len(spans), digest)
        )
    assert values(queries.repeated_bytes(spark, sample_dir)) == expected


def test_edge_cases_and_min_length_boundary_match_reference(spark):
    digits = "".join(random.Random(0).choices("0123456789", k=400))
    rows = [
        *make_edge_case_documents(),
        (1, digits),
        (2, f"a{digits[:99]}b{digits[150:250]}c"),
        (3, digits[300:] + digits[:100]),
        (4, "y" * 101),
        (5, "ab" * 50 + "a"),
        (6, "q" + generate_prose(1, 9)),
        (7, generate_prose(2, 9) + "q"),
        (8, "q" + generate_prose(1, 9) + generate_prose(2, 9) + "q"),
        (905, generate_prose(903, 50) + " and more"),
        (950, generate_prose(907, 30_000)[16_000:70_000]),
        (None, generate_prose(906, 30)),
    ]
    assert_matches_reference(spark, rows)


@pytest.mark.parametrize("length", [100, 12])
def test_finds_all_repeats_in_skewed_buckets(spark, length):
    base_text = generate_prose(1, 120)
    shared_line = generate_prose(2, 13)
    rows = [(n, replace_random_words(base_text, n, n % 4)) for n in range(0, 600, 2)]
    rows += [
        (n, f"{generate_prose(n % 40, 12)} {shared_line} {generate_prose(n, 20)}")
        for n in range(1, 900, 2)
    ]
    assert_matches_reference(spark, rows, length, block_bytes=6000)


def test_removal_respects_utf8_boundaries_and_preserves_columns(spark):
    passage = generate_prose(3, 40)
    rows = [(1, f"é{passage}é"), (2, f"aũ{passage}èb"), (3, f"é{passage}é"), (4, None)]
    rows += [(5, f"{generate_prose(4, 40)}😀"), (6, f"漢{generate_prose(4, 40)}😁字\n")]
    input_df = create_documents_df(spark, rows)
    cleaned_df = remove_repeats(input_df)
    assert cleaned_df.dtypes == input_df.dtypes
    expected_texts = {**dict(rows), 2: "ab", 3: "", 6: "漢字\n"}
    expected = [
        (n, text, None if text is None else len(text), "extra")
        for n, text in expected_texts.items()
    ]
    assert values(cleaned_df, "doc_id", "text", "n_chars", "spans") == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()
