"""Run ID and fixed timestamp for a single run of a pipeline stage."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone


def now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """The ID and timestamp shared by all of a run's writes, stable across task retries."""

    id: str
    at: datetime

    @classmethod
    def start(cls, prefix: str, started_at: datetime | None = None) -> Run:
        """Create a run with an ID such as ``silver_20250101_020000_1a2b3c4d``."""
        started_at = started_at or now()
        return cls(
            f"{prefix}_{started_at:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}", started_at
        )
