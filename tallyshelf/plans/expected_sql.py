"""Reference queries in plain DuckDB SQL that give the tests each job's expected result.

``NAME.sql``, next to a job's code, defines the expected result of ``NAME``. In it, ``@other``
expands to ``other.sql`` as a subquery, and ``@macro(column)`` to one of the text macros below.
"""

import re
from pathlib import Path

_SPACE = r"[\t-\r\x{85}\p{Z}]"
_TRIMMED = rf"regexp_replace(#, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
_DAY = r"\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"


def _try_cast_sql(pattern: str, sql_type: str) -> str:
    return f"TRY_CAST(regexp_extract({_TRIMMED}, '^{pattern}$', 1) AS {sql_type})"


_TEXT_MACROS = {
    "blank": f"(coalesce({_TRIMMED}, '') = '')",
    "id": f"nullif(lower({_TRIMMED}), '')",
    "sku": _try_cast_sql(r"(\d+)(?:\.0+)?", "BIGINT"),
    "number": _try_cast_sql(r"([+-]?(?:\d+\.?\d*|\.\d+))", "DOUBLE"),
    "day": _try_cast_sql(f"({_DAY})", "DATE"),
    "time": _try_cast_sql(
        rf"({_DAY}[ T]{_TIME_OF_DAY})(?:Z|[+-]\d\d:\d\d)?", "TIMESTAMP"
    ),
    "json": "(CASE WHEN json_valid(#) THEN #::JSON END)",
}


def expected_sql(*extra_dirs: Path) -> dict[str, str]:
    """Return each query by name, expanded to depend only on views named after the raw tables."""
    search_dirs = (Path(__file__).parent.parent, *extra_dirs)
    templates = {
        file.stem: file.read_text("utf-8")
        for root in search_dirs
        for file in root.rglob("*.sql")
    }

    def expand(sql: str) -> str:
        sql = re.sub(
            r"@(\w+)\(([\w.]+)\)", lambda m: _TEXT_MACROS[m[1]].replace("#", m[2]), sql
        )
        return re.sub(r"(?<=\s)@(\w+)", lambda m: f"(\n{expand(templates[m[1]])})", sql)

    return {name: expand(sql) for name, sql in templates.items()}
