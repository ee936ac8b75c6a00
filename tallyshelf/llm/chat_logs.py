"""Convert the event log of a chat service into training texts with a loss mask.

An event has a ``conv_id``, a ``seq`` of any sortable type, a ``kind``, a ``role`` and a ``text``.
It applies to one message. Messages are keyed and ordered by ``turn``, then ``message_id``.

========== ======================================================================================
message    Upserts a message with the event's role and text.
delta      Appends streamed text.
edit       Replaces the text without affecting the rest of the conversation.
regenerate Restarts the message and discards all later ones, since they replied to the old version.
           The role defaults to the old message's, or to assistant if there is no old message.
delete     Removes the message.
========== ======================================================================================
"""

from bisect import bisect_right, insort
from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshelf.llm.chat_template import INSTRUCT, ChatTemplate
from tallyshelf.llm.frames import materialize, sanitize_text
from tallyshelf.llm.segments import (
    SEGMENT_BYTES,
    SEGMENT_KEY,
    fold_groups,
    fold_segments,
    estimate_row_bytes,
    split_by_group_size,
    with_cumulative_size,
)
from tallyshelf.operators.joins import lookup

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"
ASSISTANT = "assistant"

_MESSAGE_KEY = ("turn", "message_id")
_SORT_COLUMNS = ("seq", *_MESSAGE_KEY, "kind", "role", "text")

_FORMATTED_SCHEMA = (
    "text string, loss_spans array<struct<start bigint, end bigint>>, n_turns bigint"
)
_PARSED_SCHEMA = (
    "turns array<struct<role string, text string>>, loss_texts array<string>"
)


def format_chats(
    events: DataFrame,
    template: ChatTemplate = INSTRUCT,
    loss_roles: Collection[str] = (ASSISTANT,),
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Replay each conversation's events in order and render the remaining messages.

    Returns one row per conversation with ``text``, ``n_turns`` and ``loss_spans``, the code point
    offsets of the messages from ``loss_roles``. A conversation whose log exceeds ``segment_bytes``
    is ``split`` at message boundaries into rows ordered by ``segment``. Their texts concatenate to
    the unsplit text, and each row's spans are relative to its own text.

    Nulls sort first, and ties in ``seq`` are broken by message key, kind, role and text. Duplicate
    events are applied once. Events of an unknown kind or for a missing message are ignored. Null
    roles and texts are treated as empty, and null ids form one conversation. Messages are never
    split or truncated, extra columns are ignored, and an empty log gives an empty result.
    """
    log = events.select(
        "conv_id",
        "seq",
        *(F.col(name).cast("bigint") for name in _MESSAGE_KEY),
        *(sanitize_text(name).alias(name) for name in ("kind", "role", "text")),
    )
    render = partial(_render_chat, template, frozenset(loss_roles))
    return fold_segments(
        log,
        segment_bytes,
        partial(_assign_segments, segment_bytes),
        lambda segments_df: fold_groups(
            segments_df, SEGMENT_KEY, _SORT_COLUMNS, render, _FORMATTED_SCHEMA
        ),
    )


def to_message_events(conversations: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``message`` events.

    Every row becomes a message, including duplicates. Rows in the same turn are numbered by role,
    then text.
    """
    df = conversations.select("conv_id", "turn", "role", "text")
    turn_key = ["conv_id", "turn"]
    one = F.lit(1).cast("bigint")
    unique_df, tied_df = split_by_group_size(df, turn_key, one, 1)
    df = unique_df.withColumn("message_id", one)
    if tied_df is not None:
        numbered_df = with_cumulative_size(tied_df, one, turn_key, ["role", "text"])
        df = df.unionByName(numbered_df.withColumnRenamed("place", "message_id"))
    return df.withColumns({"seq": F.struct(*_MESSAGE_KEY), "kind": F.lit(MESSAGE)})


def parse_formatted_chat(template: ChatTemplate = INSTRUCT) -> Column:
    """Parse a formatted row into its ``turns`` and the unescaped ``loss_texts`` its spans cover."""
    turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
    result_type = pa.struct(
        {"turns": pa.list_(turn_type), "loss_texts": pa.list_(pa.string())}
    )

    def parse_row(text: str, spans: list[dict]) -> tuple:
        loss_texts = [
            template.unescape(text[span["start"] : span["end"]]) for span in spans
        ]
        return template.parse(text), loss_texts

    def parse_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            list(map(parse_row, texts.to_pylist(), spans.to_pylist())), result_type
        )

    return F.arrow_udf(parse_batch, _PARSED_SCHEMA)("text", "loss_spans")


def _assign_segments(segment_bytes: int, log: DataFrame) -> DataFrame:
    """Tag each event with its message's ``segment`` and a ``begins`` flag for the first segment.

    Only a regenerate event crosses segment boundaries: it invalidates all earlier events in later
    segments. Duplicates and superseded text are dropped so that they cannot inflate a message.
    """
    message_key = ["conv_id", *_MESSAGE_KEY]
    kind = F.col("kind")
    event_seq = F.struct("seq")
    messages_df = log.groupBy(*message_key).agg(
        F.sum(estimate_row_bytes()).alias("weight"),
        F.max(F.when(kind == REGENERATE, event_seq)).alias("rewind"),
        F.max(F.when(kind.isin(MESSAGE, EDIT, REGENERATE, DELETE), event_seq)).alias(
            "replaced"
        ),
    )
    messages_df = with_cumulative_size(
        messages_df, F.col("weight"), ["conv_id"], _MESSAGE_KEY
    )
    messages_df = messages_df.withColumn(
        "segment", F.expr(f"place div {segment_bytes:d}")
    )
    messages_df = materialize(messages_df.drop("weight", "place"), "long_chats")

    segment_window = Window.partitionBy("conv_id").orderBy("segment")
    preceding_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    segments_df = messages_df.groupBy(*SEGMENT_KEY).agg(F.max("rewind").alias("rewind"))
    segments_df = segments_df.select(
        *SEGMENT_KEY,
        F.max("rewind").over(preceding_window).alias("rewound"),
        (F.row_number().over(segment_window) == 1).alias("begins"),
    )
    log = lookup(
        log, messages_df.drop("rewind"), message_key, "inner", nulls_match=True
    )
    log = lookup(log, segments_df, SEGMENT_KEY, "inner", nulls_match=True)
    is_superseded = kind.isin(DELTA, EDIT) & (event_seq < F.col("replaced")).eqNullSafe(
        True
    )
    effective_kind = F.when(event_seq < F.col("rewound"), "").otherwise(kind)
    log = log.filter(~is_superseded).withColumn("kind", effective_kind)
    return log.drop("rewound", "replaced").distinct()


def _render_chat(
    template: ChatTemplate, loss_roles: frozenset, events: Iterator
) -> Iterator[dict]:
    first = next(events)
    text, spans = template.render(
        _replay_events(chain([first], events)), getattr(first, "begins", True)
    )
    loss_spans = [(start, end) for role, start, end in spans if role in loss_roles]
    yield {"text": text, "loss_spans": loss_spans, "n_turns": len(spans)}


def _replay_events(events: Iterator[tuple]) -> list[tuple[str, str]]:
    """Apply the events and return the role and text of each remaining message, in order."""
    sorted_keys, messages = [], {}
    for event, _ in groupby(events):
        key = (
            event.turn is not None,
            event.turn,
            event.message_id is not None,
            event.message_id,
        )
        role, chunks = messages.get(key) or (ASSISTANT, None)
        if event.kind == REGENERATE:
            for _ in range(len(sorted_keys) - bisect_right(sorted_keys, key)):
                del messages[sorted_keys.pop()]
        if event.kind in (MESSAGE, REGENERATE):
            if key not in messages:
                insort(sorted_keys, key)
            inherits_role = event.kind == REGENERATE and not event.role
            messages[key] = role if inherits_role else event.role, [event.text]
        elif chunks and event.kind == DELTA:
            chunks.append(event.text)
        elif chunks and event.kind == EDIT:
            chunks[:] = [event.text]
        elif chunks and event.kind == DELETE:
            messages[key] = None
    remaining = filter(None, map(messages.get, sorted_keys))
    return [(role, "".join(chunks)) for role, chunks in remaining]
