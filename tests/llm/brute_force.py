"""Brute-force reference implementations of periodic run detection and conversation repair."""

import hashlib
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise

WHITESPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def runs_of(words: list[str], min_length: int = 12) -> list[tuple[int, int, int]]:
    """Find periodic runs by trying every period and keeping the smallest for each span."""
    word_to_char = {word: chr(0x10000 + index) for index, word in enumerate(set(words))}
    text = "".join(map(word_to_char.get, words))
    min_periods = {}
    for period in range(1, len(text) // 2 + 1):
        end = 0
        for probe in range(0, len(text) - period, period):
            if probe >= end and text[probe] == text[probe + period]:
                start = end = probe
                while start and text[start - 1] == text[start - 1 + period]:
                    start -= 1
                while end + period < len(text) and text[end] == text[end + period]:
                    end += 1
                if end - start + period >= max(min_length, 2 * period):
                    min_periods.setdefault((start, end - start + period), period)
    runs = [(*span, period) for span, period in min_periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def summarize_runs(doc_id: int | None, words: list[str]) -> tuple:
    runs = runs_of(words)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    serialized = "".join("{},{},{}\n".format(*run) for run in runs)
    return (
        doc_id,
        len(runs),
        *longest_stats,
        sha256(serialized),
        sha256(" ".join(collapse_runs(words, runs))),
    )


def group_by_conversation(rows: list[tuple]) -> dict[int | None, list[tuple]]:
    """Map each conversation id to its sorted ``(turn, role, text)`` tuples."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(key=lambda row: (row[0] is not None, *row))
    return conversations


def find_optimal_repair(
    rows: list[tuple], relabel_cost=1, delete_cost=2, insert_cost=5, truncation_cost=5
) -> dict:
    """Find a minimum-cost repair by backward dynamic programming over roles (no parser or stack)."""
    defects = []
    for i, (_, role, text) in enumerate(rows):
        if not split_words(text):
            defects.append("blank")
        elif (role, text) in [row[1:] for row in rows[:i]]:
            defects.append("duplicate")
        else:
            defects.append(None if split_words(text)[-1][-1] in ".!?" else "truncated")
    transitions = {"": ["s", "u"], "s": ["u"], "u": ["a"], "a": ["u"]}

    @cache
    def solve(i: int, prev_role: str, inserts: int) -> tuple:
        def prepend_edit(cost: int, edit: str, turns: list, suffix: tuple) -> tuple:
            return cost + suffix[0], edit + suffix[1], turns + suffix[2]

        candidates = [
            (0 if i == len(rows) and prev_role in ("", "a") else 10**9, "", [])
        ]
        next_role = "assistant" if prev_role == "u" else "user"
        if inserts < 3:
            candidates.append(
                prepend_edit(
                    insert_cost,
                    "I",
                    [(None, next_role, "", "I")],
                    solve(i, next_role[0], inserts + 1),
                )
            )
        if i < len(rows):
            turn, role, text = rows[i]
            candidates.append(
                prepend_edit(delete_cost, "D", [], solve(i + 1, prev_role, 0))
            )
            if defects[i] in (None, "truncated"):
                penalty = truncation_cost * bool(defects[i])
                for cost, edit, new_role in (
                    (penalty, "K", role),
                    (penalty + relabel_cost, "R", next_role),
                ):
                    if new_role[:1] in transitions[prev_role]:
                        output_turns = [(turn, new_role, text, edit)]
                        candidates.append(
                            prepend_edit(
                                cost, edit, output_turns, solve(i + 1, new_role[0], 0)
                            )
                        )
        return min(candidates, key=lambda candidate: candidate[:2])

    for i in reversed(range(len(rows))):
        solve(i, "", 0)
    cost, edit_script, turns = solve(0, "", 0)
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role, *_ in turns))
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    role_pairs = [prev[1][:1] + curr[1][:1] for prev, curr in pairwise(rows)]
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{
            defect: defects.count(defect)
            for defect in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(pair not in ("su", "ua", "au") for pair in role_pairs),
        "cost": cost,
        "audit": edit_script,
        "turns": turns,
    }


def repair_summary(conv_id: int | None, rows: list[tuple]) -> tuple:
    *stats, turns = find_optimal_repair(rows).values()
    return (
        conv_id,
        *stats,
        sha256("\n".join(f"{role}:{text}" for _, role, text, _ in turns)),
    )


def chat_summary(conv_id: int | None, rows: list[tuple]) -> tuple:
    assistant_text = "".join(text for _, role, text in rows if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for _, role, text in rows)
    return (
        conv_id,
        len(rows),
        sha256(transcript),
        len(assistant_text),
        sha256(assistant_text),
    )
