"""Repair conversations with missing, blank, duplicate or truncated turns, or incorrect roles.

A long conversation is split into segments, and each is parsed from every possible entry state. A
pass over these small per-segment summaries then selects the states on the minimum-cost path through
the whole conversation, so the result does not depend on the segment boundaries.
"""

from collections import Counter
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.frames import materialize, sanitize_text
from tallyshelf.llm.role_grammar import (
    DELETE,
    INSERT,
    KEEP,
    ROLE_NAMES,
    START_STATE,
    EditCosts,
    Repair,
    RoleParser,
    Token,
)
from tallyshelf.llm.segments import (
    SEGMENT_BYTES,
    SEGMENT_KEY,
    fold_groups,
    fold_segments,
    estimate_row_bytes,
    with_cumulative_size,
)
from tallyshelf.operators.joins import lookup

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_SORT_COLUMNS = ("turn", "role", "text")
_SPACE, _SENTENCE_ENDS = " \t\n\v\f\r", ".!?"
_VALID_ROLE_TRANSITIONS = {"su", "ua", "au"}
_MAX_GAPS = (1 << 63) - 1

# Larger than the number of turns that fit in any segment's row.
_TURNS_PER_SEGMENT = 1 << 26

_REPAIRED_SCHEMA = """
    turns array<struct<turn bigint, role string, text string, edit string>>, audit string,
    cost bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint"""
_NEIGHBOUR_TYPE = "struct<turn bigint, role string>"
_TRANSITIONS_SCHEMA = f"ways array<struct<entry int, exit int, cost bigint, rank int>>, last {_NEIGHBOUR_TYPE}"
_ROUTE_SCHEMA = (
    f"route struct<entry int, exit int, is_last boolean, previous {_NEIGHBOUR_TYPE}>"
)


def repair_conversations(
    conversations: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Edit each conversation at minimum cost into an optional system turn and user/assistant pairs.

    Rows have ``conv_id``, ``turn``, ``role`` and ``text``, and roles are matched by first letter. A
    row is flagged with the first fault that applies: blank, duplicate (same role and text as an
    earlier row) or truncated (no sentence-ending punctuation). Blank and duplicate rows are always
    deleted. Other rows are kept, deleted or assigned another role, and empty turns may be inserted.
    Ties in cost are broken by the lexicographically smallest audit string.

    Returns one row per conversation with the repaired ``turns``, an ``audit`` string of one letter
    per edit, the ``cost``, and the input's counts of missing turns (``gaps``), faulty rows and
    ``illegal`` role transitions. A conversation that exceeds ``segment_bytes`` is ``split`` into
    several rows, whose turns and audits concatenate in ``segment`` order and whose metrics add up.

    Null turns sort first, and ties are broken by role, then text; a repeated row is a duplicate.
    Null roles and texts are treated as empty, and null ids form one conversation. Texts are never
    split or truncated, extra columns are ignored, and an empty table gives an empty result.
    """
    if costs.insert <= 0 or min(costs) < 0:
        raise ValueError("An insert must cost something, and no cost may be negative.")
    rows = conversations.select(
        "conv_id",
        F.col("turn").cast("bigint"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    mender = _Mender(costs)
    return fold_segments(
        rows,
        segment_bytes,
        partial(_assign_segment_routes, mender, segment_bytes),
        lambda segments_df: fold_groups(
            segments_df, SEGMENT_KEY, _SORT_COLUMNS, mender.mend, _REPAIRED_SCHEMA
        ),
    )


def explode_repaired_turns(repaired_df: DataFrame) -> DataFrame:
    """Explode the result of :func:`repair_conversations` into one row per turn.

    Each row has a new ``turn`` that increases within its conversation, ``old_turn`` and ``edit``.
    """
    turns_df = repaired_df.select(
        *SEGMENT_KEY, F.posexplode("turns").alias("place", "own")
    )
    return turns_df.selectExpr(
        "conv_id",
        f"segment * {_TURNS_PER_SEGMENT} + place AS turn",
        "own.role",
        "own.text",
        "own.turn AS old_turn",
        "own.edit",
    )


def _assign_segment_routes(
    mender: "_Mender", segment_bytes: int, rows: DataFrame
) -> DataFrame:
    """Tag each row with its ``segment`` and that segment's parser ``route``.

    ``said_before`` flags rows whose role and text also appear in an earlier segment.
    """
    segmented_df = with_cumulative_size(
        rows, estimate_row_bytes(), ["conv_id"], _SORT_COLUMNS
    )
    segmented_df = materialize(
        segmented_df.withColumn("digest", F.unhex(F.sha2("text", 256))),
        "long_conversations",
    )
    dedup_key = ["conv_id", "role", "digest"]
    segmented_df = segmented_df.withColumn(
        "segment", F.expr(f"place div {segment_bytes:d}")
    ).drop("place")
    bounds = F.min("segment").alias("first"), F.max("segment").alias("last")
    first_seen_df = (
        segmented_df.groupBy(*dedup_key)
        .agg(*bounds)
        .filter("first < last")
        .drop("last")
    )
    flagged_df = lookup(segmented_df, first_seen_df, dedup_key, nulls_match=True)
    flagged_df = flagged_df.withColumn("said_before", F.expr("first < segment")).drop(
        "digest", "first"
    )

    transitions_df = fold_groups(
        flagged_df, SEGMENT_KEY, _SORT_COLUMNS, mender.ways_through, _TRANSITIONS_SCHEMA
    )
    routes_df = fold_groups(
        transitions_df,
        ["conv_id"],
        ["segment"],
        mender.route,
        f"segment bigint, {_ROUTE_SCHEMA}",
    )
    return lookup(flagged_df, routes_df, SEGMENT_KEY, "inner", nulls_match=True)


class _Mender:
    """Executor-side logic for repairing conversation segments."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._surcharges = {
            None: 0,
            TRUNCATED: costs.truncated,
            BLANK: None,
            DUPLICATE: None,
        }

    @cached_property
    def _parser(self) -> RoleParser:
        return RoleParser(self._costs)

    def mend(self, segment: Iterator[tuple]) -> Iterator[dict]:
        rows = list(segment)
        faults = _detect_faults(rows)
        turn_roles = [(row.turn, row.role) for row in rows]
        if route := getattr(rows[0], "route", None):
            repair = self._parser.advance(route["entry"], self._tokens(rows, faults))[
                route["exit"]
            ]
            if route["is_last"]:
                repair = repair.then(*self._parser.endings[route["exit"]])
            if route["previous"]:
                turn_roles.insert(0, tuple(route["previous"].values()))
        else:
            repair = self._parser.repair(self._tokens(rows, faults))

        turns = {turn for turn, _ in turn_roles} - {None}
        role_pairs = (
            role[:1] + next_role[:1]
            for (_, role), (_, next_role) in pairwise(turn_roles)
        )
        fault_counts = Counter(faults)
        yield {fault: fault_counts[fault] for fault in FAULTS} | {
            "turns": list(_apply_edits(rows, repair)),
            "audit": repair.audit,
            "cost": repair.cost,
            "gaps": (
                min(max(turns) - min(turns) + 1 - len(turns), _MAX_GAPS) if turns else 0
            ),
            "illegal": sum(pair not in _VALID_ROLE_TRANSITIONS for pair in role_pairs),
        }

    def ways_through(self, segment: Iterator[tuple]) -> Iterator[dict]:
        """Summarize the minimum-cost repair between each pair of states as a cost and audit rank."""
        rows = list(segment)
        tokens = self._tokens(rows, _detect_faults(rows))
        repairs = [
            (entry_state, exit_state, repair)
            for entry_state in self._parser.endings
            for exit_state, repair in self._parser.advance(entry_state, tokens).items()
        ]
        audits = sorted(repair.audit for *_, repair in repairs)
        yield {
            "ways": [
                (*states, repair.cost, audits.index(repair.audit))
                for *states, repair in repairs
            ],
            "last": (rows[-1].turn, rows[-1].role[:1]),
        }

    def route(self, segments: Iterator[tuple]) -> Iterator[dict]:
        """Find the minimum-cost path through the segments with a forward pass and backtracking.

        The best path to each state is kept per segment, as the parser does per row. Of two
        equal-cost audits for the same rows, neither is a prefix of the other, so comparing their
        ranks segment by segment is equivalent to comparing the audits.
        """
        frontier, history, previous_turn = {START_STATE: (0, 0)}, [], None
        for segment in segments:
            best = {}
            for entry, state, cost, rank in (
                transition.values() for transition in segment.ways
            ):
                if entry in frontier:
                    candidate = (
                        frontier[entry][0] + cost,
                        (frontier[entry][1], rank),
                        entry,
                    )
                    best[state] = min(candidate, best.get(state, candidate))
            audits = sorted(audit for _, audit, _ in best.values())
            frontier = {
                state: (cost, audits.index(audit))
                for state, (cost, audit, _) in best.items()
            }
            backpointers = {state: entry for state, (*_, entry) in best.items()}
            history.append((segment.segment, backpointers, previous_turn))
            previous_turn = segment.last

        endings = self._parser.endings
        *_, state = min(
            (cost + endings[state].cost, rank, endings[state].audit, state)
            for state, (cost, rank) in frontier.items()
        )
        for segment_id, backpointers, previous_turn in reversed(history):
            route = (
                backpointers[state],
                state,
                segment_id == history[-1][0],
                previous_turn,
            )
            yield {"segment": segment_id, "route": route}
            state = backpointers[state]

    def _tokens(self, rows: list[tuple], faults: list[str | None]) -> tuple[Token, ...]:
        return tuple(
            (row.role[:1], self._surcharges[fault]) for row, fault in zip(rows, faults)
        )


def _detect_faults(rows: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for row in rows:
        last_char = row.text.rstrip(_SPACE)[-1:]
        if not last_char:
            faults.append(BLANK)
        elif (row.role, row.text) in seen or getattr(row, "said_before", False):
            faults.append(DUPLICATE)
        else:
            faults.append(None if last_char in _SENTENCE_ENDS else TRUNCATED)
        seen.add((row.role, row.text))
    return faults


def _apply_edits(rows: list[tuple], repair: Repair) -> Iterator[tuple]:
    original_rows = iter(rows)
    roles = iter(repair.roles)
    for edit in repair.audit:
        if edit == INSERT:
            yield None, ROLE_NAMES[next(roles)], "", edit
        elif edit == DELETE:
            next(original_rows)
        else:
            row, role = next(original_rows), next(roles)
            yield row.turn, (
                row.role if edit == KEEP else ROLE_NAMES[role]
            ), row.text, edit
