"""SQL literals, and casts that either raise an error or return null regardless of the session's ANSI mode."""

from __future__ import annotations

import re
from datetime import date, datetime

# Spark's casts accept tabs, fractions and partial dates, so raw strings must fully match these patterns.
INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,18} *\z"
DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def literal(value: str | bool | int | float | date | None) -> str:
    """Format a Python value as a SQL literal. Datetimes become ``TIMESTAMP_NTZ``."""
    if isinstance(value, str):
        # Escape the brace so that Spark does not apply variable substitution to ${name}.
        return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"
    if isinstance(value, date):
        return f"{'TIMESTAMP_NTZ' if isinstance(value, datetime) else 'DATE'} '{value}'"
    if isinstance(value, float):
        return f"double('{value}')"
    return "NULL" if value is None else str(value)


def strict_cast(value: str, data_type: str) -> str:
    """Cast to ``data_type``, failing the job on an invalid value. NaN is treated as an exported null."""
    error_expr = f"raise_error('Value does not fit {data_type}: ' || string({value}))"
    return f"coalesce(try_cast({value} AS {data_type}), CASE WHEN string({value}) <> 'NaN' THEN {error_expr} END)"


def read_integer(text: str) -> str:
    """Parse an optional sign and up to 18 digits as a bigint; return null for anything else."""
    return f"CASE WHEN regexp_like({text}, {literal(INTEGER_PATTERN)}) THEN try_cast({text} AS bigint) END"


def read_date(text: str) -> str:
    """Parse a valid ``yyyy-MM-dd`` date; return null for anything else."""
    return f"CASE WHEN regexp_like({text}, {literal(DATE_PATTERN)}) THEN try_cast({text} AS date) END"
