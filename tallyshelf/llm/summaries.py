"""Compact summaries of repaired conversations, periodic runs and formatted chats, for audits."""

import hashlib
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshelf.llm.chat_logs import format_chats, parse_formatted_chat
from tallyshelf.llm.conversation_repair import FAULTS, repair_conversations
from tallyshelf.llm.periodic_runs import find_periodic_runs
from tallyshelf.llm.segments import fold_groups

REPAIR_COUNTS = ("gaps", *FAULTS, "illegal", "cost")

_MAX_BIGINT = (1 << 63) - 1


def repair_summary(conversations: DataFrame) -> DataFrame:
    """Return each conversation's fault counts, minimum-cost repair and repaired-turn checksum."""
    lines = F.transform("turns", lambda turn: F.concat_ws(":", turn.role, turn.text))
    repaired = repair_conversations(conversations).withColumn("repaired_sha256", lines)
    return _aggregate_by_conversation(
        repaired, REPAIR_COUNTS, ["audit"], {"repaired_sha256": "\n"}
    )


def run_summary(documents: DataFrame) -> DataFrame:
    """Return each document's longest run, with checksums of all runs and of the collapsed text.

    Ties on length are broken by the smallest start, then the smallest period.
    """
    runs_df = find_periodic_runs(documents.select("doc_id", "text"))
    longest = F.get(
        "runs", F.expr("int(array_position(runs.length, array_max(runs.length))) - 1")
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%s,%s,%s\n", run.start, run["length"], run.period),
    )
    normalized_text = F.trim(F.regexp_replace("collapsed", r"\s{2,}+|[\t-\r]", " "))
    return runs_df.withColumn("longest", longest).select(
        "document.doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        _checksum(lines, "").alias("runs_sha256"),
        F.sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


def chat_summary(events: DataFrame) -> DataFrame:
    """Format and re-parse a chat log, then count and checksum its turns and loss-masked text."""
    chats = format_chats(events).withColumn("read", parse_formatted_chat())
    lines = F.transform(
        "read.turns", lambda t: F.concat_ws("\n", t.role, t.text, F.lit(""))
    )
    chats = chats.withColumns(
        {
            "n_turns": F.size("read.turns").cast("bigint"),
            "turns_sha256": lines,
            "loss_chars": F.length(F.array_join("read.loss_texts", "")).cast("bigint"),
            "loss_sha256": F.col("read.loss_texts"),
            "formatted_chars": F.length("text").cast("bigint"),
        }
    )
    counts = ["n_turns", "loss_chars", "formatted_chars"]
    summary = _aggregate_by_conversation(
        chats, counts, [], {"turns_sha256": "", "loss_sha256": ""}
    )
    return summary.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def _checksum(texts: Column, separator: str) -> Column:
    return F.sha2(F.array_join(texts, separator), 256)


def _aggregate_by_conversation(
    df: DataFrame,
    sum_cols: Sequence[str],
    concat_cols: Sequence[str],
    hash_cols: Mapping[str, str],
) -> DataFrame:
    """Aggregate segments by conversation: sum numbers, concatenate strings and hash string arrays.

    ``hash_cols`` maps each array column to its separator. Partial SHA-256 digests cannot be merged,
    so the segments of a split conversation are streamed through the hash in order.
    """
    checksums = (
        _checksum(F.col(name), sep).alias(name) for name, sep in hash_cols.items()
    )
    unsplit_df = df.filter("NOT split").select(
        "conv_id", *sum_cols, *concat_cols, *checksums
    )

    def merge(segments: Iterator[tuple]) -> Iterator[dict]:
        totals = dict.fromkeys(sum_cols, 0)
        chunks = {name: [] for name in concat_cols}
        hashes = {c: hashlib.sha256() for c in hash_cols}
        prefixes = dict.fromkeys(hash_cols, "")
        for segment in segments:
            for name in sum_cols:
                totals[name] = min(totals[name] + getattr(segment, name), _MAX_BIGINT)
            for name in concat_cols:
                chunks[name].append(getattr(segment, name))
            for name, sep in hash_cols.items():
                if texts := getattr(segment, name):
                    hashes[name].update((prefixes[name] + sep.join(texts)).encode())
                    prefixes[name] = sep
        texts = {name: "".join(parts) for name, parts in chunks.items()}
        yield totals | texts | {
            name: hasher.hexdigest() for name, hasher in hashes.items()
        }

    split_df = df.filter("split").select(
        "conv_id", "segment", *sum_cols, *concat_cols, *hash_cols
    )
    schema = unsplit_df.drop("conv_id").schema.toNullable().toDDL()
    return unsplit_df.unionByName(
        fold_groups(split_df, ["conv_id"], ["segment"], merge, schema)
    )
