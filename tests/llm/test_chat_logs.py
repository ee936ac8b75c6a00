"""Tests for chat event replay and formatting. All data except the samples is synthetic."""

import random
from itertools import starmap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyshelf.llm.chat_logs import (
    format_chats,
    to_message_events,
    parse_formatted_chat,
)
from tallyshelf.llm.chat_template import INSTRUCT, ChatTemplate
from tallyshelf.llm.summaries import chat_summary
from tallyshelf.llm.tables import read_conversations
from tests.helpers import create_df, collect_rows, values
from tests.llm import brute_force
from tests.llm.corpora import (
    create_conversations_df,
    sort_rows,
    make_edge_case_turns,
    read_sample_rows,
)

EVENT_SCHEMA = "conv_id int, seq int, turn int, message_id int, kind string, role string, text string"

CONTROL_TOKEN_FRAGMENTS = [
    *INSTRUCT.controls,
    *(token[1:] for token in INSTRUCT.controls),
    *"[<\\\n😀 ",
]
token_injection_texts = st.lists(
    st.sampled_from(CONTROL_TOKEN_FRAGMENTS), max_size=8
).map("".join)


def create_events_df(spark, events: list[tuple]):
    extra_columns = dict.fromkeys(
        ["segment", "split", "begins", "rewound", "n_turns"], F.lit("extra")
    )
    return (
        create_df(spark, EVENT_SCHEMA, events).repartition(3).withColumns(extra_columns)
    )


def replay_events(events: list[tuple]) -> list[tuple[str, str]]:
    """Replay one conversation's events in pure Python and return its ``(role, text)`` turns."""
    messages = {}
    unique_events = {
        (*event[1:4], *(text or "" for text in event[4:])) for event in events
    }
    for _, turn, message_id, kind, role, text in sort_rows(unique_events):
        key = tuple(-1 if value is None else value for value in (turn, message_id))
        old_role, old_text = messages.get(key, ("assistant", None))
        if kind == "message":
            messages[key] = role, text
        elif kind == "regenerate":
            messages = {
                other_key: message
                for other_key, message in messages.items()
                if other_key < key
            }
            messages[key] = role or old_role, text
        elif kind == "delete":
            messages.pop(key, None)
        elif kind in ("delta", "edit") and key in messages:
            messages[key] = old_role, old_text + text if kind == "delta" else text
    return [messages[key] for key in sorted(messages)]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | token_injection_texts,
            token_injection_texts,
        )
    )
)
def test_template_round_trips_and_prevents_token_injection(turns):
    text, spans = INSTRUCT.render(turns)
    assert INSTRUCT.parse(text) == turns
    assert [
        (role, INSTRUCT.unescape(text[start:end])) for role, start, end in spans
    ] == turns
    assert not any(
        token in text[start:end]
        for _, start, end in spans
        for token in INSTRUCT.controls
    )


def test_ordinary_text_is_not_escaped():
    assert INSTRUCT.escape(r"C:\tmp\[x] <b> a[INST b") == r"C:\tmp\[x] <b> a[INST b"
    assert INSTRUCT.escape(r"</s>[INST] [\INST]") == r"<\/s>[\INST] [\\INST]"


@pytest.mark.parametrize(
    "text", ["x", "[INST]a", "[INST]a</s>", "[INST]a[/INST]b", "[/INST]"]
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(ValueError):
        INSTRUCT.parse(text)


@pytest.mark.parametrize(
    "marks", [("<<U>", "<E>"), ("<U", "<U>"), ("<B>", "<E>"), ("#", "<E>")]
)
def test_template_rejects_ambiguous_control_tokens(marks):
    with pytest.raises(ValueError):
        ChatTemplate("<B>", {"user": marks}, ("<R>", "<T>", "<E>"))


def test_format_chats_matches_hand_computed_example(spark):
    event_log = [
        (0, "message", "user", "Two and too?"),
        (1, "message", "assistant", None),
        (1, "delta", None, "Five"),
        (2, "message", "user", "No."),
        (0, "edit", None, "2 + 2 😀?"),
        (1, "regenerate", None, None),
        (2, "delta", None, " Too late."),
        (1, "delta", None, "Fo"),
        (1, "delta", None, "ur</s>"),
        (1, "thumbs_up", None, "ignored"),
    ]
    events = [
        (1, seq, turn, 0, *payload) for seq, (turn, *payload) in enumerate(event_log)
    ]
    chats_df = format_chats(create_events_df(spark, events[::-1] + events[7:8]))
    expected_text = r"<s>[INST]2 + 2 😀?[/INST][ANSWER]Four<\/s></s>"
    assert values(chats_df, "text", "loss_spans", "n_turns") == [
        (expected_text, [{"start": 32, "end": 41}], 2)
    ]


@pytest.mark.parametrize("segment_bytes", [1 << 22, 1, 15_000])
def test_formatted_text_is_independent_of_segment_size(
    spark, like_a_cluster, segment_bytes
):
    rng, logs = random.Random(4), {}
    kinds = (
        ["message"] * 8 + ["delta"] * 8 + ["edit", "edit", "regenerate", "delete", None]
    )
    for conv_id in [None, *range(80)]:
        logs[conv_id] = [
            (
                conv_id,
                rng.choice([None, *range(40)]),
                rng.choice([None, *range(7)]),
                rng.choice([None, 0, 0, 1]),
                rng.choice(kinds),
                rng.choice([None, "user", "assistant", "tool"]),
                rng.choice([None, f"{n} ", *CONTROL_TOKEN_FRAGMENTS]),
            )
            for n in range(rng.randint(1, 70))
        ]
        logs[conv_id] += rng.choices(logs[conv_id], k=3)
    events_df = create_events_df(
        spark, [event for log in logs.values() for event in log]
    )
    chats_df = format_chats(events_df, segment_bytes=segment_bytes).withColumn(
        "read", parse_formatted_chat()
    )
    segments = collect_rows(chats_df.orderBy("segment"))
    for conv_id, log in logs.items():
        conv_segments, turns = [
            segment for segment in segments if segment["conv_id"] == conv_id
        ], replay_events(log)
        assert (
            "".join(segment["text"] for segment in conv_segments)
            == INSTRUCT.render(turns)[0]
        )
        loss_texts = [
            text for segment in conv_segments for text in segment["read"]["loss_texts"]
        ]
        assert loss_texts == [text for role, text in turns if role == "assistant"]
        assert sum(segment["n_turns"] for segment in conv_segments) == len(turns)


def test_summary_matches_reference_for_samples_and_split_conversation(
    spark, sample_dir
):
    hot_key_rows = [
        (-1, n // 5000, ("user", "assistant")[n % 2], f"Turn {n}") for n in range(9000)
    ]
    extra_rows = hot_key_rows + make_edge_case_turns()
    rows = (
        read_sample_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
        + extra_rows
    )
    conversations_df = read_conversations(spark, sample_dir)
    events_df = to_message_events(
        conversations_df.unionByName(create_conversations_df(spark, extra_rows), True)
    )
    expected = starmap(
        brute_force.chat_summary, brute_force.group_by_conversation(rows).items()
    )
    assert values(chat_summary(events_df).drop("formatted_chars")) == sort_rows(
        expected
    )
    assert format_chats(events_df).filter("split").count() == 3


def test_empty_input_returns_no_rows(spark):
    assert chat_summary(create_events_df(spark, [])).isEmpty()
    assert to_message_events(create_conversations_df(spark, [])).isEmpty()
