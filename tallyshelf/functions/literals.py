"""Helpers for embedding small Python collections as literals in a query plan."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyshelf.functions.text import ColumnOrName, as_column


def constant_array(items: Sequence, item_type: str) -> Column:
    return _typed_literal(list(items), f"array<{item_type}>")


def map_lookup(
    key: ColumnOrName, mapping: Mapping[str, object], value_type: str
) -> Column:
    """Look up each row's key in ``mapping``, returning null if it is missing."""
    return F.try_element_at(
        _typed_literal(dict(mapping), f"map<string,{value_type}>"), as_column(key)
    )


def _typed_literal(value: object, data_type: str) -> Column:
    """Build a single literal for a collection of any size, keeping timestamps timezone-naive."""
    return F.from_json(
        F.lit(json.dumps(value, default=lambda dt: dt.isoformat())), data_type
    )
