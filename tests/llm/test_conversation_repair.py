"""Tests for conversation repair against a brute-force reference. All data except the samples is synthetic."""

import random
from itertools import product, starmap

import pytest
from pyspark.sql import functions as F

from tallyshelf.llm.conversation_repair import (
    repair_conversations,
    explode_repaired_turns,
)
from tallyshelf.llm.role_grammar import EditCosts
from tallyshelf.llm.summaries import repair_summary
from tallyshelf.llm.tables import read_conversations
from tests.helpers import collect_rows, values
from tests.llm import brute_force
from tests.llm.corpora import (
    create_conversations_df,
    sort_rows,
    make_edge_case_turns,
    read_sample_rows,
)

ROLES = ["system", "user", "assistant", "tool"]


def generate_malformed_turns(seed: int, conv_id: int, num_turns: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            conv_id,
            rng.choice([None, *[rng.randrange(2 * num_turns)] * 12]),
            rng.choices(ROLES, [1, 5, 5, 1])[0],
            rng.choice([" \n", "Again.", f"Cut {n}", *[f"Done {n}!\n"] * 6]),
        )
        for n in range(num_turns)
    ]


def collect_repairs(repaired_df) -> dict:
    repairs = {}
    for row in collect_rows(repaired_df.orderBy("segment").drop("segment", "split")):
        row["turns"] = [tuple(turn.values()) for turn in row["turns"]]
        acc = repairs.get(conv_id := row.pop("conv_id"))
        repairs[conv_id] = {name: acc[name] + row[name] for name in row} if acc else row
    return repairs


def compute_expected_repairs(rows: list[tuple], costs: EditCosts = EditCosts()) -> dict:
    conversations = brute_force.group_by_conversation(rows)
    return {
        conv_id: brute_force.find_optimal_repair(turns, *costs)
        for conv_id, turns in conversations.items()
    }


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (2, "user", "Hello?"),
        (3, "user", "Hi there."),
        (4, "assistant", " "),
        (7, "user", "And then"),
    ]
    repaired_df = repair_conversations(
        create_conversations_df(spark, [(1, *turn) for turn in turns])
    )
    audit_columns = [
        "audit",
        "cost",
        "gaps",
        "blank",
        "duplicate",
        "truncated",
        "illegal",
    ]
    assert values(repaired_df, *audit_columns) == [("KKDRDD", 7, 2, 1, 1, 1, 2)]
    assert values(explode_repaired_turns(repaired_df)) == [
        (1, 0, "system", "Be brief.", 0, "K"),
        (1, 1, "user", "Hello?", 1, "K"),
        (1, 2, "assistant", "Hi there.", 3, "R"),
    ]


def test_repair_matches_reference_for_all_short_conversations(spark):
    turn_templates = [*product(ROLES, ["Done {}.", "Cut {}"]), ("user", "")]
    sequences = [
        sequence
        for length in range(1, 5)
        for sequence in product(turn_templates, repeat=length)
    ]
    rows = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, sequence in enumerate(sequences)
        for turn, (role, text) in enumerate(sequence)
    ]
    assert collect_repairs(
        repair_conversations(create_conversations_df(spark, rows))
    ) == compute_expected_repairs(rows)


@pytest.mark.parametrize(
    ("segment_bytes", "costs"),
    [
        (1 << 22, EditCosts()),
        (1, EditCosts()),
        (7000, EditCosts()),
        (1 << 22, EditCosts(rerole=4, delete=3, insert=1, truncated=1)),
        (3000, EditCosts(rerole=2, delete=3, insert=1, truncated=0)),
    ],
)
def test_repair_is_independent_of_segment_size(
    spark, like_a_cluster, segment_bytes, costs
):
    rows = [
        row for n in range(1, 60) for row in generate_malformed_turns(n, n, n)
    ] + make_edge_case_turns()
    repaired_df = repair_conversations(
        create_conversations_df(spark, rows), costs, segment_bytes
    )
    assert collect_repairs(repaired_df) == compute_expected_repairs(rows, costs)


def test_splits_skewed_conversation_with_tied_turn_numbers(spark):
    rows = [(1, None, ROLES[1 + n % 2], f"Turn {n % 900}.") for n in range(1200)]
    repaired_df = repair_conversations(
        create_conversations_df(spark, rows), segment_bytes=50_000
    )
    segment_stats = values(repaired_df.select(F.length("audit"), "duplicate"))
    assert max(rows_in_segment for rows_in_segment, _ in segment_stats) < 50
    assert sum(duplicates for _, duplicates in segment_stats) == 300


def test_summary_matches_reference_for_samples_and_split_conversation(
    spark, sample_dir
):
    large_rows = [
        (-1, turn, role, text * 30_000)
        for _, turn, role, text in generate_malformed_turns(1, -1, 60)
    ]
    extra_rows = large_rows + make_edge_case_turns()
    rows = (
        read_sample_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
        + extra_rows
    )
    conversations_df = read_conversations(spark, sample_dir)
    conversations_df = conversations_df.union(
        create_conversations_df(spark, extra_rows).select(*conversations_df.columns)
    )
    expected = starmap(
        brute_force.repair_summary, brute_force.group_by_conversation(rows).items()
    )
    assert values(repair_summary(conversations_df)) == sort_rows(expected)


def test_handles_empty_input_and_rejects_invalid_costs(spark):
    assert repair_summary(create_conversations_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        repair_conversations(create_conversations_df(spark, []), EditCosts(insert=0))
