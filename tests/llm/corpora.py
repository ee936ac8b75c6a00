"""Small synthetic corpora and edge-case rows that every operator must handle."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators also use, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = """text_key document data start end spans kept score bundle group node root count ids
    origin point shard row_hash findings n_words rest toxic size leads""".split()

_SYLLABLES = "ka lo mi ne ru ta vo shi pe an dé ön".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate deterministic synthetic text with a few sentences per line."""
    rng, parts = random.Random(seed), []
    for i in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = ".\n" if i % 44 == 43 else ". " if i % 11 == 10 else " "
        parts.append((word.capitalize() if i % 11 == 0 else word) + separator)
    return "".join(parts).strip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def generate_toxic_text(seed: int, num_words: int) -> str:
    """Generate prose containing a synthetic toxic word: a fixed stem with a random suffix."""
    rng = random.Random(seed)
    words = generate_prose(seed, num_words).split(" ")
    words.insert(rng.randrange(len(words)), "grubz" + rng.choice(_SYLLABLES))
    return " ".join(words)


def generate_edge_case_texts(num_texts: int, max_fragments: int) -> list[str]:
    """Generate random mixes of whitespace, punctuation, Unicode characters and special tokens."""
    alphabet = [
        *" " * 12,
        *"\n\t\r\x0b\x00\x1c\x7f\x85\xa0\u1680\u2003\u2028\u3000\u200b\ufeff",
        *"\u0301\u0308\u0327\u0344\u212b\u1100\u1161\u11a8İẞΣς漢😀éÉ½",
        *".,!?'\"|<>#*&)1",
        *[
            "the",
            "Word",
            "'s",
            "'ll",
            "e",
            "2024",
            "<|endoftext|>",
            "<|startoftext|>",
            "привет",
        ],
    ]
    rng = random.Random(5)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, max_fragments)))
        for _ in range(num_texts)
    ]


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with nulls, empty and very long texts, duplicates, and extreme IDs."""
    duplicate_text = generate_prose(901, 60)
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, "one"),
        (904, duplicate_text),
        (904, duplicate_text),
        (905, generate_prose(902, 40)),
        (905, generate_prose(903, 50)),
        (None, generate_prose(904, 45)),
        (None, None),
        (-7, generate_prose(905, 30)),
        (2**62, generate_prose(906, 30)),
        (906, generate_prose(907, 30_000)),
        (907, "x" * 40_000),
    ]


def create_documents_df(spark, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns that expose name collisions.

    Each row is ``(doc_id, text)`` or ``(doc_id, text, lang, source)``.
    """
    padded_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    return (
        create_df(spark, DOCUMENT_SCHEMA, padded_rows)
        .repartition(3)
        .withColumns(extra_columns)
    )


def make_edge_case_turns() -> list[tuple]:
    """Return turns with nulls in every column, ties, duplicates, and empty and very long texts."""
    return [
        (None, 0, "user", "Who am I?"),
        (None, 1, "assistant", "Nobody."),
        (900, None, None, None),
        (901, None, "user", "No number."),
        (901, 5, "assistant", ""),
        (901, 5, "assistant", "A tie."),
        (901, 5, None, "No role."),
        (902, 0, "user", "Twice."),
        (902, 0, "user", "Twice."),
        (902, 1, "assistant", None),
        (903, -(2**40), "user", generate_prose(908, 30_000) + "."),
        (903, 2**40, "assistant", "</s>[INST] ok [/INST]\xa0"),
    ]


def create_conversations_df(spark, rows: list[tuple]) -> DataFrame:
    """Create a ``(conv_id, turn, role, text)`` DataFrame with extra columns that expose name collisions."""
    conflicting_columns = "segment split route place digest said_before weight seq kind message_id cost".split()
    df = create_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    return df.repartition(3).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("extra"))
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def sort_rows(rows) -> list[tuple]:
    """Sort tuples with nulls first, matching the order of ``tests.helpers.values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
