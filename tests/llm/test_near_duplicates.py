"""Test near-duplicate components against a brute-force pairwise comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from tallyshelf.llm import queries
from tallyshelf.llm.hashing import SYMBOL, MinHasher
from tallyshelf.llm.linking import component_roots
from tallyshelf.llm.near_duplicates import (
    MultiIndex,
    drop_near_duplicates,
    near_duplicate_components,
)
from tallyshelf.llm.prefixes import PrefixIndex
from tests.helpers import create_df, values
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    sort_rows,
    make_edge_case_documents,
    generate_prose,
    read_sample_rows,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def find_near_duplicates_reference(
    rows: list[tuple], shingle_size: int, percent: int = 80
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    components = [{row_index} for row_index in range(len(rows))]
    for (i, first), (j, second) in combinations(enumerate(shingle_sets), 2):
        overlap = len(first & second)
        if overlap and 100 * overlap >= percent * (len(first) + len(second) - overlap):
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    component_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    )


def test_sample_corpus_components_match_reference(spark, sample_dir):
    expected = find_near_duplicates_reference(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 4
    )
    assert values(queries.near_duplicates(spark, sample_dir)) == expected


def test_edge_cases_and_threshold_boundary_match_reference(spark):
    words = [f"w{n}" for n in range(200)]
    rows = [
        *make_edge_case_documents(),
        (1, " ".join(words[:104])),
        (2, "\n".join(words[:84]).upper()),
        (3, " ".join(words[21:104])),
        (4, "Élan  Vital"),
        (5, "Élan vital"),
        (6, "élan vital"),
        (None, "one"),
        (8, replace_random_words(generate_prose(904, 45), 0, 0)),
    ]
    expected = find_near_duplicates_reference(rows, 5)
    assert {
        (2, 80, 1, False),
        (3, 79, 3, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
    } < set(expected)
    assert (
        values(
            near_duplicate_components(create_documents_df(spark, rows)), *RESULT_COLUMNS
        )
        == expected
    )


def test_groups_larger_than_tile_size_match_reference(spark, like_a_cluster):
    base_text, rng = generate_prose(1, 150), random.Random(1)
    texts = [
        replace_random_words(base_text, n, rng.choice([0, 1, 2, 3, 4, 5]))
        for n in range(260)
    ]
    for n in range(40):
        texts.append(base_text := replace_random_words(base_text, 1000 + n, 2))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = find_near_duplicates_reference(rows, 5)
    assert 30 < sum(kept for *_, kept in expected) < 200
    result_df = near_duplicate_components(
        create_documents_df(spark, rows), block_bytes=24_000
    )
    assert values(result_df, *RESULT_COLUMNS) == expected


@pytest.mark.parametrize("block_bytes", [24_000, 1 << 22])
def test_finds_near_duplicates_among_templated_documents(
    spark, like_a_cluster, block_bytes
):
    template = generate_prose(3, 100)
    rng = random.Random(3)
    suffixes = [generate_prose(100 + n, rng.randint(12, 30)) for n in range(240)]
    suffixes += [
        replace_random_words(suffix, n, n % 4) + " more"
        for n, suffix in enumerate(suffixes[::3])
    ]
    texts = [f"{template} {suffix}" for suffix in suffixes]
    texts += [" ".join(template.split()[: 70 + 2 * n]) for n in range(5)]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    expected = find_near_duplicates_reference(rows, 4)
    assert 150 < sum(kept for *_, kept in expected) < 260
    options = {"shingle_words": 4, "block_bytes": block_bytes}
    assert (
        values(
            near_duplicate_components(create_documents_df(spark, rows), **options),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_prefix_filter_keeps_all_matches_and_prunes_template_only_pairs():
    rng = np.random.default_rng(0)
    shingle_arrays = [
        np.flatnonzero(rng.random(24) < rng.uniform(0.6, 1)) for _ in range(200)
    ]
    shingle_arrays += [np.r_[100:197, 200 + 20 * n : 220 + 20 * n] for n in range(100)]
    index = PrefixIndex(shingle_arrays, 80)
    shingle_sets = [set(shingles) for shingles in shingle_arrays]
    for i, shingles in enumerate(shingle_sets):
        candidates = np.delete(np.arange(len(shingle_arrays)), i)
        is_match = [
            5 * len(shingles & shingle_sets[n]) >= 4 * len(shingles | shingle_sets[n])
            for n in candidates
        ]
        assert index.may_link(i, candidates)[is_match].all()
        assert i < 200 or not index.may_link(i, candidates).any()


def test_index_adapts_to_lower_similarity_threshold(spark):
    rows = [
        (2 * n + m, replace_random_words(generate_prose(n, 150), n, 7 * m))
        for n in range(60)
        for m in (0, 1)
    ]
    expected = find_near_duplicates_reference(rows, 5, 60)
    assert sum(kept for *_, kept in expected) == 60
    result_df = near_duplicate_components(
        create_documents_df(spark, rows), min_percent=60
    )
    assert values(result_df, *RESULT_COLUMNS) == expected
    assert MultiIndex.for_similarity(80) == MultiIndex()
    with pytest.raises(ValueError, match="longer signatures"):
        MultiIndex.for_similarity(30)


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_prose(2, 300)
    rows = [
        *make_edge_case_documents(),
        (3, text),
        (2, replace_random_words(text, 1, 1)),
        (2, replace_random_words(text, 2, 1)),
        (None, text),
    ]
    input_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert deduplicated_df.exceptAll(input_df).isEmpty()
    assert values(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id, _ in {*make_edge_case_documents(), (2, "")}
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(6, 8, 2), MultiIndex(10, 4, 0)]
)
def test_signatures_within_max_distance_always_share_a_key(index):
    def has_shared_key(mismatch_positions: np.ndarray) -> bool:
        signatures = np.tile(np.arange(index.length, dtype=SYMBOL), (2, 1))
        signatures[1, mismatch_positions] += 1000
        first_keys, second_keys = index.keys(signatures)
        return bool(set(first_keys) & set(second_keys))

    rng = np.random.default_rng(0)
    for _ in range(200):
        chunk_positions = rng.permuted(
            np.arange(index.length).reshape(index.chunks, -1), axis=1
        )
        balanced_mismatches = rng.permutation(
            chunk_positions[:, : index.errors + 1].ravel()
        )
        assert has_shared_key(balanced_mismatches[: index.max_distance])
        assert not has_shared_key(balanced_mismatches)


def test_signature_distances_are_binomial_with_low_false_negative_rate():
    index = MultiIndex()
    rng = np.random.default_rng(0)
    hasher, distances = MinHasher(index.length), []
    for _ in range(3000):
        shingle_hashes = rng.integers(0, 2**63, 50).astype(np.uint64)
        first, second = index.symbols(
            [hasher.sign(shingle_hashes[:45]), hasher.sign(shingle_hashes[5:])]
        )
        distances.append((first != second).sum())
    assert np.mean(distances) == pytest.approx(20, abs=0.3)
    assert np.std(distances) == pytest.approx(4, abs=0.2)
    tail_distances = range(index.max_distance + 1, index.length + 1)
    assert (
        sum(math.comb(100, n) * 0.2**n * 0.8 ** (100 - n) for n in tail_distances)
        < 4e-6
    )


@pytest.mark.parametrize("links_per_task", [2, 20, 1000])
def test_component_roots_are_independent_of_edge_partitioning(spark, links_per_task):
    chain = random.Random(0).sample(range(60), 60)
    edges_df = create_df(
        spark, "node bigint, root bigint", [*zip(chain, chain[1:]), (71, 70), (80, 80)]
    )
    expected = [*((node, 0) for node in range(60)), (70, 70), (71, 70)]
    assert values(component_roots(edges_df, links_per_task)) == expected
