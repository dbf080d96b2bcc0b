"""Mix sources to target weights by systematic sampling, using only built-in Spark functions.

Each source's documents are sorted by size, and their expected copy counts are accumulated in a running sum that starts
at a random offset. A document is sampled once for every integer that the sum crosses. Because adjacent documents are
similar in size, a source deviates from its target by less than its largest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    shiftleft,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from tillstar.llm.ordering import with_prefix_sum
from tillstar.llm.steps import PassthroughColumns, materialize_rows
from tillstar.llm.words import WORD_PATTERN
from tillstar.operators.frames import literal_frame
from tillstar.operators.ranking import number_rows

# Weights keyed by source, or a list assigned round-robin to the sorted sources.
Weights = Mapping[str | None, float] | Sequence[float]


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [
            {"named": source, "weight": weight} for source, weight in weights.items()
        ]
        weights_df = literal_frame(
            sources.sparkSession, rows, "named string, weight double"
        )
        return (
            sources.join(weights_df, expr("source <=> named"), "left")
            .drop("named")
            .fillna({"weight": 0})
        )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    numbered = number_rows(sources, [asc_nulls_last("source")], "place")
    return numbered.withColumn(
        "weight", get(lit(list(map(float, weights))), weight_index)
    ).drop("place")


def compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, total_share: float, max_repeats: float
) -> DataFrame:
    """Return ``source``, ``source_size`` and ``target`` per source, given rows with ``source`` and ``size``.

    Each target is the source's weight times a common scale factor, capped at the source's limit. The factor grows as
    the excess from capped sources is redistributed to the rest, until no more sources reach their cap (water-filling).
    """
    sources = materialize_rows(
        _with_weights(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
        )
    )
    limit = col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * scale >= limit)
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_scale = (
            (total_share * total_size - max_repeats * (capped_size or 0))
            / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale * (1 + 1e-12):
            return sources.select(
                "source",
                "source_size",
                least(col("weight") * scale, limit).alias("target"),
            )
        scale = next_scale


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its ``copies``.

    ``total_share`` of the total word count is allocated to sources according to ``weights``. A mapping assigns weights
    by source name, defaulting to 0. A list is assigned round-robin to sources in code point order, nulls last. No
    target exceeds ``max_repeats`` times its source size, and no document gets more than ``max_repeats`` copies.

    A null source is treated as a regular source. Null text has size 0, and a source with no words gets no copies.
    Rows are not deduplicated by id, and texts are never truncated. The result depends only on ``seed`` and the input
    rows, not on their order or partitioning.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_share, max_repeats) < 0:
        raise ValueError(
            "Give at least one weight, and no negative weight, share or number of repeats"
        )
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")
    tiebreaker = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 32)
    keyed_docs = passthrough.rows.withColumn("size", size).withColumn(
        "place", shiftleft("size", 32) + tiebreaker
    )

    doc_sizes = materialize_rows(keyed_docs.select("source", "size", "place"))
    targets = compute_source_targets(doc_sizes, weights, total_share, max_repeats)
    ranked = with_prefix_sum(
        keyed_docs,
        "before",
        lit(1),
        ["place", "doc_id"],
        ["source"],
        doc_sizes,
        targets,
    )

    # Expected copies are constant per source, so the running sum is a product and accumulates no rounding error.
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    offset = pmod(xxhash64(lit(seed), "source"), lit(2**16)) / 2**16
    copies = floor(offset + expected_copies * (col("before") + 1)) - floor(
        offset + expected_copies * col("before")
    )
    planned = ranked.withColumn("copies", least(copies, ceil(expected_copies)))
    return passthrough.restore(planned, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated according to its copy count from ``plan_mixture``."""
    passthrough = PassthroughColumns(docs, "doc_id", "text", "source")
    planned = plan_mixture(passthrough.rows, weights, total_share, max_repeats, seed)
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return passthrough.restore(planned.withColumn("copies", exploded_copies))
