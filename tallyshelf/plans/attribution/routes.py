"""Routing rules that derive the feed and app from the name of an emailed file.

Routes map glob patterns to feeds. A pattern is a file name, with or without ``.csv``, in which
``*`` matches any text within a path segment and a leading ``**/`` matches any directories. The
first ``*`` captures the app; a pattern without one matches exactly and is itself the app name. If
several patterns match, the shortest app name wins, with ties broken by route order. Matching is
case-sensitive.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyshelf.plans.attribution.feeds import FEEDS

# Strict routes match top-level names ending in the feed; loose ones allow any directory and suffix.
STRICT_ROUTES = {f"*-{feed}": feed for feed in FEEDS}
LOOSE_ROUTES = {f"**/*-{feed}*": feed for feed in FEEDS}


def route(dataset: Column, routes: Mapping[str, str]) -> Column:
    """Resolve an extensionless file name to a struct with its ``app`` and ``feed``, or null."""
    matches = [
        F.lit(None).cast("struct<length int, rank int, app string, feed string>")
    ] * 2
    for rank, (pattern, feed) in enumerate(routes.items()):
        app = F.get(F.regexp_extract_all(dataset, F.lit(_glob_to_regex(pattern)), 1), 0)
        fields = {
            "length": F.length(app),
            "rank": F.lit(rank),
            "app": app,
            "feed": F.lit(feed),
        }
        candidate = F.struct(*(value.alias(name) for name, value in fields.items()))
        matches.append(F.when(app.isNotNull(), candidate))
    return F.least(*matches)


def _glob_to_regex(pattern: str) -> str:
    dir_prefix = "(?:.*/)?" if pattern.startswith("**/") else ""
    name = re.sub(r"(?i)\.csv\Z", "", pattern.removeprefix("**/"))
    first, *rest = map(re.escape, name.split("*"))
    body = f"{first}([^/]*?){'[^/]*'.join(rest)}" if rest else f"({first})"
    return rf"(?s)\A{dir_prefix}{body}\z"
