"""Wall-clock arithmetic on ``TIMESTAMP_NTZ`` values.

``date_trunc`` and ``timestampdiff`` convert through the session time zone and shift timestamps that fall
into a daylight-saving gap, so they are avoided here.
"""

from __future__ import annotations

from datetime import datetime

from tillstar.functions.casts import literal


def to_yyyymmdd(moment: str) -> str:
    """Convert a date or timestamp to a ``yyyymmdd`` integer."""
    return f"(year({moment}) * 10000L + month({moment}) * 100 + day({moment}))"


def days_between(start: str, end: str) -> str:
    """Count the day boundaries crossed: 23:59 to 00:01 is one day."""
    return f"bigint(datediff({end}, {start}))"


def seconds_between(start: str, end: str) -> str:
    """Count the second boundaries crossed: 0.9 to 1.1 is one second."""
    origin = literal(datetime.min)
    return f"(bigint({end} - {origin}) - bigint({start} - {origin}))"


def start_of_hour(moment: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"make_timestamp_ntz(year({moment}), month({moment}), day({moment}), hour({moment}), 0, 0)"
