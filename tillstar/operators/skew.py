"""Detection of hot keys that skew joins and need salting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillstar.operators.frames import project

# A key is hot if it accounts for at least 1 / MAX_HOT_KEYS of the rows, which also caps the number of hot keys.
MAX_HOT_KEYS = 100
SAMPLE_BYTES = 2**18
# Approximate ratio of broadcast size to on-disk size.
DECOMPRESSION_FACTOR = 4

# Maps each hot value in a column to its fraction of the rows.
KeyFrequencies = dict[object, float]


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_be_broadcast(df: DataFrame) -> bool:
    """Return whether a plain scan fits within the session's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) * DECOMPRESSION_FACTOR <= threshold


def hot_keys(
    df: DataFrame, lookups: Mapping[str, DataFrame]
) -> dict[str, KeyFrequencies]:
    """Find the values to salt for each join key of ``df``, given its lookup table. All inputs should be plain scans.

    Broadcast joins need no salting. The remaining key columns are scanned once to take a
    fixed-size sample. The result affects only partition balance, not join correctness.
    """
    keys, counts = [
        key for key, lookup_df in lookups.items() if not can_be_broadcast(lookup_df)
    ], []
    if keys:
        sample_df = project(df, *keys).sample(
            SAMPLE_BYTES / max(_estimated_bytes(df), SAMPLE_BYTES), seed=0
        )
        counts_with_total_df = sample_df.groupingSets(
            [[], *([key] for key in keys)], *keys
        ).count()
        counts = counts_with_total_df.orderBy(desc("count")).take(
            1 + MAX_HOT_KEYS * len(keys)
        )
    hot_counts = [
        row.asDict()
        for row in counts
        if row["count"] * MAX_HOT_KEYS >= counts[0]["count"]
    ]
    return {
        key: {
            row[key]: row["count"] / counts[0]["count"]
            for row in hot_counts
            if row.get(key) is not None
        }
        for key in lookups
    }
