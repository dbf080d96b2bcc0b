"""Reference SQL queries for validating job output against another engine.

Each ``sql/<name>.sql`` file next to a job's code defines one result in DuckDB SQL, written for clarity
rather than performance. A query may reference the raw tables and other queries by name, and may use
two macros:

- ``title_case(column)``, which has no DuckDB built-in;
- ``{name | condition}``, which evaluates the query ``name`` over only the raw rows matching the condition.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_WORD_DELIMITERS = r"\x09-\x0d\x20-\x26\x28-\x2f\x3a-\x40\x5b-\x60\x7b-\x7e"


@cache
def _files() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _title_case(match: re.Match) -> str:
    words = f"regexp_extract_all(lower(trim({match[1]}, ' ')), '[^{_WORD_DELIMITERS}]*[{_WORD_DELIMITERS}]?')"
    return f"array_to_string([upper(word[1]) || word[2:] FOR word IN {words}], '')"


def _resolve_dependencies(query: str, resolved: dict[str, str]) -> dict[str, str]:
    """Return the named queries that ``query`` transitively depends on, in topological order."""
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
        if name in _files() and name not in resolved:
            _resolve_dependencies(_files()[name], resolved)
            resolved[name] = _files()[name]
    return resolved


def expand_query(query: str) -> str:
    """Inline dependencies as CTEs and expand macros into a single statement that reads only the raw tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(query, {}).items()
    )

    def expand_filter(match: re.Match) -> str:
        return (
            "("
            + re.sub(
                r"\bFROM (raw_\w+)",
                rf"FROM (FROM \1 WHERE {match[2]})",
                build_statement(match[1]),
            )
            + ")"
        )

    statement = f"WITH {ctes}\nSELECT * FROM ({query})" if ctes else query
    return re.sub(
        r"\{(\w+) \| ([^}]+)\}",
        expand_filter,
        re.sub(r"title_case\((\w+)\)", _title_case, statement),
    )


def build_statement(name: str) -> str:
    """Return the fully expanded SQL statement for the reference query ``name``."""
    if name not in _files():
        raise KeyError(name)
    return expand_query(f"SELECT * FROM {name}")
