"""Trimming, matching and escaping of text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Match Unicode whitespace, including tabs and non-breaking spaces.
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
_NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"
BLANK_PATTERN = rf"\A{_WHITESPACE_PATTERN}\z"

# Escape the ampersand first, because the other replacements introduce one.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return F.coalesce(as_column(text).rlike(BLANK_PATTERN), F.lit(True))


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def normalize_id(text: ColumnOrName) -> Column:
    """Trim and lowercase an id. Blanks become null so that missing ids never match each other."""
    return F.lower(extract_trimmed(text, rf"(?s)(.*{_NON_WHITESPACE_PATTERN})"))


def first_token(text: ColumnOrName, separator: str) -> Column:
    """Return the text before the first ``separator``, or the full text if there is none."""
    return F.substring_index(text, separator, 1)


def extract_trimmed(text: ColumnOrName, pattern: str) -> Column:
    """Extract the first capture group if ``pattern`` fully matches the trimmed text, else null."""
    return F.get(
        F.regexp_extract_all(
            text, F.lit(rf"\A{_WHITESPACE_PATTERN}{pattern}{_WHITESPACE_PATTERN}\z"), 1
        ),
        0,
    )


def contains_substring(text: ColumnOrName, substring: str) -> Column:
    """Check for a case-sensitive substring, returning false for null."""
    return F.coalesce(as_column(text).contains(substring), F.lit(False))


def escape_html(value: ColumnOrName) -> Column:
    """Escape a value for HTML content and quoted attributes; null becomes an empty string."""
    text = F.coalesce(as_column(value).cast("string"), F.lit(""))
    for character, entity in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def decode_base64url(text: ColumnOrName) -> Column:
    """Decode URL-safe base64 text to bytes."""
    standard_base64 = F.replace(
        F.replace(text, F.lit("-"), F.lit("+")), F.lit("_"), F.lit("/")
    )
    return F.try_to_binary(standard_base64, F.lit("base64"))


def parse_id_list(text: ColumnOrName) -> Column:
    """Parse a list such as ``['1', "2", 3]``, keeping ids as strings to preserve every digit."""
    item_pattern = r"""\s*+(?:[0-9]++|'[0-9]++'|"[0-9]++")\s*+"""
    items = extract_trimmed(text, rf"\[({item_pattern}(?:,{item_pattern})*+)\]")
    return F.regexp_extract_all(items, F.lit("[0-9]+"), 0)
