"""Tokenization of review text into clauses and terms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyshelf.functions.text import ColumnOrName

_CLAUSE_END = r"[.,;:!?()\r\n]+"

# Matches a word of three or more letters plus up to three preceding short words. These negations
# and prepositions affect the meaning: "не подвела" is the opposite of "подвела".
_TERM = r"(?<!\p{L})(?:\p{L}{1,2} ){0,3}+\p{L}{3,}+"


def split_clauses(text: ColumnOrName) -> Column:
    return F.split(text, _CLAUSE_END)


def terms(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase terms, preserving their order."""
    normalized = F.regexp_replace(F.lower(text), r"\p{IsWhite_Space}+", " ")
    return F.regexp_extract_all(normalized, F.lit(_TERM), 0)
