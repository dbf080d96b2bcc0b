"""Near-duplicate detection using SetSketch LSH banding, a likelihood filter and exact Jaccard verification.

1. Documents with identical shingle sets are linked directly and reduced to one representative.
2. Each band of registers hashes to a bucket. Near duplicates share many buckets, so a document can skip its few
   largest buckets and still be paired with them. This excludes documents that only share boilerplate.
3. A bucket's *pivot* is its best-connected member, and buckets with the same pivot form a *candidate group*. Every
   candidate pair shares a group, whose members are compared once rather than once per band.
4. Each group is partitioned into tiles of bounded size. Members linked to the pivot need no further comparison, so a
   duplicate cluster of any size costs one comparison per member. A tile emits at most one edge per member.
5. Unmatched members are compared with the rest of their group, tile by tile, unless their unique shingles rule out a
   match. This avoids all-pairs comparison of texts that fill the same template with different words.

Bucket and group sizes are not capped. Only banding and the likelihood filter can miss a match, with probability at
most ``FALSE_NEGATIVE_RATE``.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate, groupby
from math import comb
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tillstar.llm.arrays import sizes_to_offsets, from_binary, to_binary, to_lists
from tillstar.llm.groups import GroupStats, connected_components
from tillstar.llm.setsketch import NUM_REGISTERS, JointEstimate, build_sketches
from tillstar.llm.steps import (
    PassthroughColumns,
    materialize_rows,
    materialize_with_total,
)
from tillstar.llm.words import WordBatch
from tillstar.llm.workers import map_text_slices, make_text_udf

REGISTERS_PER_BAND = 4
NUM_BANDS = NUM_REGISTERS // REGISTERS_PER_BAND
# Probability of missing a pair exactly at the threshold. It falls steeply for more similar pairs.
FALSE_NEGATIVE_RATE = 1e-6
# Target shingle count per block of a candidate group, including an overhead of ``DOCUMENT_LOAD`` per document.
BLOCK_LOAD = 2**18
DOCUMENT_LOAD = 2**10

_TILE_KEYS = ["pivot", "block", "loose_block"]
_LINK_RESULT_COLUMNS = ["pivot", "block", "blocks", "load", "doc_id", "linked_to"]
_SHINGLE_FEATURE_TYPES = {
    "n_shingles": "bigint",
    "digest": "binary",
    "registers": "binary",
    "shingles": "binary",
}


def count_skippable_bands(threshold: float) -> int:
    """Return how many buckets a document can skip while almost certainly sharing one with each near duplicate."""
    match_prob = threshold**REGISTERS_PER_BAND
    probabilities = (
        comb(NUM_BANDS, shared)
        * match_prob**shared
        * (1 - match_prob) ** (NUM_BANDS - shared)
        for shared in range(NUM_BANDS)
    )
    skippable_bands = (
        sum(
            cumulative_prob <= FALSE_NEGATIVE_RATE / 2
            for cumulative_prob in accumulate(probabilities)
        )
        - 1
    )
    if skippable_bands < 0 or not 0 < threshold <= 1:
        raise ValueError("The bands find similarities from 0.7 to 1")
    return skippable_bands


def _compute_shingle_features(
    docs: DataFrame, shingle_words: int, *feature_names: str
) -> DataFrame:
    """Return ``doc_id`` and the requested features of each text's shingle set."""

    def compute_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, offsets = WordBatch(batch["text"], fold_case=True).shingle_sets(
            shingle_words
        )
        features = {
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(hashes[start:stop])
                for start, stop in zip(offsets, offsets[1:])
            ],
            "registers": to_binary(
                build_sketches(hashes, offsets), NUM_REGISTERS * np.arange(len(offsets))
            ),
            "shingles": to_binary(hashes, offsets),
        }
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                **{name: features[name] for name in feature_names},
            }
        )

    schema = ", ".join(
        [
            "doc_id bigint",
            *(f"{name} {_SHINGLE_FEATURE_TYPES[name]}" for name in feature_names),
        ]
    )
    return map_text_slices(docs, partial(map, compute_features), schema)


def _deduplicate_shingle_sets(
    docs: DataFrame, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's set size and digest, and one sketch per distinct non-empty set, keyed by its smallest id.

    A single aggregation produces both, so texts are read once and duplicate sketches are merged before the shuffle.
    """
    features = _compute_shingle_features(
        docs, shingle_words, "n_shingles", "digest", "registers"
    )
    grouping_sets = [
        ["n_shingles", "digest", column] for column in ("doc_id", "registers")
    ]
    aggregated = materialize_rows(
        features.groupingSets(grouping_sets, *features.columns).agg(
            F.min("doc_id").alias("first_id")
        )
    )
    sketches = aggregated.where("doc_id IS NULL AND n_shingles > 0").selectExpr(
        "first_id doc_id", "n_shingles", "registers"
    )
    return (
        aggregated.where("doc_id IS NOT NULL").select("doc_id", "n_shingles", "digest"),
        sketches,
    )


def _build_candidate_groups(sketches: DataFrame, skippable_bands: int) -> DataFrame:
    """Return ``(pivot, doc_id, load)`` for the members of each candidate group, excluding the pivot itself."""
    band_bytes = 2 * REGISTERS_PER_BAND
    bands = sketches.withColumn(
        "band", explode(sequence(lit(0), lit(NUM_BANDS - 1)))
    ).select(
        xxhash64(
            "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
        ).alias("bucket"),
        "doc_id",
        (col("n_shingles") + DOCUMENT_LOAD).alias("load"),
    )
    collisions = GroupStats.of(bands, "bucket", "members > 1").join(bands)
    doc_buckets = collisions.groupBy("doc_id", "load").agg(
        F.sum("members").alias("reach"),
        sort_array(collect_set(struct("members", "bucket"))).alias("buckets"),
    )
    # All documents rank buckets in the same order, so two near duplicates both keep their smallest shared bucket.
    smallest_buckets = explode(
        F.slice(
            "buckets.bucket", 1, greatest(size("buckets") - skippable_bands, lit(0))
        )
    )
    memberships = materialize_rows(
        doc_buckets.select(smallest_buckets.alias("bucket"), "doc_id", "load", "reach")
    )
    bucket_stats = GroupStats.of(
        memberships,
        "bucket",
        "members > 1",
        pivot=F.max(struct("reach", "doc_id"))["doc_id"],
    )
    return materialize_rows(
        bucket_stats.join(memberships)
        .where("doc_id <> pivot")
        .select("pivot", "doc_id", "load")
        .distinct()
    )


def _meets_jaccard_threshold(
    one: np.ndarray, others: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Return a mask of the ``others`` whose exact Jaccard similarity to the sorted set ``one`` meets ``threshold``."""
    sizes = np.array([len(other) for other in others])
    elements = np.concatenate(others)
    is_shared = one.take(np.searchsorted(one, elements), mode="clip") == elements
    intersection_sizes = np.add.reduceat(
        is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
    )
    return (
        intersection_sizes * threshold.denominator
        >= (len(one) + sizes - intersection_sizes) * threshold.numerator
    )


def _link_tile(rows: list[dict], threshold: Fraction) -> np.ndarray:
    """Label each row with the id of a connected document, preferring the pivot and defaulting to its own id."""
    pivot = rows[0]["pivot"]
    labels = np.array([row["linked_to"] for row in rows])
    registers = np.frombuffer(
        b"".join(row["registers"] for row in rows), np.uint16
    ).reshape(-1, NUM_REGISTERS)
    shingle_sets = [np.frombuffer(row["shingles"], np.uint64) for row in rows]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    for i, row in enumerate(rows):
        if not row["searches"] or (labels[i] == pivot and row["doc_id"] != pivot):
            continue
        candidates = np.flatnonzero(labels != labels[i])
        estimate = JointEstimate(
            registers[i], sizes[i], registers[candidates], sizes[candidates]
        )
        candidates = candidates[estimate.may_reach(float(threshold))]
        if len(candidates):
            matches = candidates[
                _meets_jaccard_threshold(
                    shingle_sets[i], [shingle_sets[j] for j in candidates], threshold
                )
            ]
            merged_labels = labels[np.append(matches, i)]
            labels[np.isin(labels, merged_labels)] = (
                pivot if pivot in merged_labels else merged_labels.min()
            )
    return labels


def _compare(
    assignments: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join shingle sets to tile assignments, compare within each tile, and return rows with updated ``linked_to``."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_slices = (
            batch.slice(start, 64)
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        output_rows = []
        for _, tile in groupby(
            (row for batch_slice in batch_slices for row in batch_slice.to_pylist()),
            itemgetter(*_TILE_KEYS),
        ):
            tile = list(tile)
            for row, label in zip(tile, _link_tile(tile, threshold)):
                output_rows.append(
                    {name: row[name] for name in _LINK_RESULT_COLUMNS}
                    | {"linked_to": label}
                )
            if len(output_rows) >= 4096:
                yield pa.RecordBatch.from_pylist(output_rows)
                output_rows = []
        if output_rows:
            yield pa.RecordBatch.from_pylist(output_rows)

    assignments = materialize_rows(assignments)
    tiles = (
        GroupStats.of(assignments, "doc_id")
        .join(assignments, shingle_sets)
        .repartition(*_TILE_KEYS)
    )
    pivot_first = tiles.sortWithinPartitions(
        *_TILE_KEYS, col("doc_id") != col("pivot"), "doc_id"
    )
    return pivot_first.mapInArrow(
        link_partition, ", ".join(f"{name} bigint" for name in _LINK_RESULT_COLUMNS)
    )


def _required_block_count() -> Column:
    return least(ceil(F.sum("load") / BLOCK_LOAD), count("*"))


def _find_linkable_documents(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(doc_id, open)`` for documents whose unique shingles (those in no other set) do not rule out a match.

    To reach similarity t, the unique fraction must be at most 1 - t for both sets, and at most (1 - t) / (1 + t) for
    the smaller one. Documents within the stricter bound are flagged ``open``, so every edge has an ``open`` endpoint.
    An id with multiple texts is always ``open``.
    """
    unpack_udf = make_text_udf(
        lambda packed: to_lists(*from_binary(packed, np.int64)), "array<bigint>"
    )
    shingles = shingle_sets.select(
        "doc_id", explode(unpack_udf("shingles")).alias("shingle")
    )
    frequencies = shingles.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    )
    unique_counts = (
        frequencies.where("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
    sizes = shingle_sets.groupBy("doc_id").agg(
        count("*").alias("texts"), expr("max(length(shingles) DIV 8) AS size")
    )

    num_unique, (numerator, denominator) = (
        expr("if(texts = 1, coalesce(private, 0), 0)"),
        threshold.as_integer_ratio(),
    )
    scaled_limit = col("size") * (denominator - numerator)
    linkable = sizes.join(unique_counts, "doc_id", "left").where(
        num_unique * denominator <= scaled_limit
    )
    return linkable.select(
        "doc_id", (num_unique * (denominator + numerator) <= scaled_limit).alias("open")
    )


def _assign_cross_block_tiles(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign tiles so that each member not linked to its pivot is compared with every possible match in its group."""
    linkable = _find_linkable_documents(
        shingle_sets.join(members.select("doc_id"), "doc_id", "left_semi"), threshold
    )
    members = materialize_rows(members.drop("block", "blocks").join(linkable, "doc_id"))
    # Each group has two join keys: one pairs ``open`` probes with all members, the other pairs the remaining probes
    # with ``open`` members only.
    probes = members.where("linked_to <> pivot").withColumn(
        "meeting", xxhash64("pivot", "open")
    )
    join_keys = array_distinct(
        array(xxhash64("pivot", lit(True)), xxhash64("pivot", ~col("open")))
    )
    candidates = members.withColumn("meeting", explode(join_keys))

    probe_stats = GroupStats.of(probes, "meeting", loose_blocks=_required_block_count())
    candidate_stats = GroupStats.of(
        candidates, "meeting", blocks=_required_block_count()
    )
    block_counts = probe_stats.figures.drop("members").join(
        candidate_stats.figures.drop("members"), "meeting"
    )
    hash_expr = "pmod(xxhash64(doc_id), {0}s) AS {0}".format
    replicate_expr = "explode(sequence(0, {0}s - 1)) AS {0}".format
    probes = probe_stats.join(probes, block_counts).selectExpr(
        "*", replicate_expr("block"), hash_expr("loose_block"), "true searches"
    )
    candidates = candidate_stats.join(candidates, block_counts).selectExpr(
        "*", hash_expr("block"), replicate_expr("loose_block"), "false searches"
    )
    return probes.unionByName(candidates).drop("meeting", "open", "loose_blocks")


def _find_duplicate_edges(
    docs: DataFrame, members: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return ``(doc_id, linked_to)`` edges that span the connected components within each candidate group."""
    candidate_ids = members.select(
        explode(array("pivot", "doc_id")).alias("doc_id")
    ).distinct()
    texts = docs.join(candidate_ids.hint("shuffle_hash"), "doc_id", "left_semi")
    shingle_sets = materialize_rows(
        _compute_shingle_features(texts, shingle_words, "registers", "shingles").where(
            "length(shingles) > 0"
        )
    )

    group_stats = GroupStats.of(members, "pivot", blocks=_required_block_count())
    member_blocks = group_stats.join(members).withColumn(
        "block", pmod(xxhash64("doc_id"), col("blocks"))
    )
    pivots = group_stats.figures.selectExpr(
        "*", "pivot AS doc_id", "0 AS load", "explode(sequence(0, blocks - 1)) block"
    )
    assignments = member_blocks.unionByName(pivots).selectExpr(
        "*", "0 AS loose_block", "doc_id AS linked_to", "true AS searches"
    )

    # In multi-block groups, members not linked to the pivot must still be compared with the other blocks.
    is_unmatched = expr("int(blocks > 1 AND linked_to <> pivot)")
    edges, num_unmatched = materialize_with_total(
        _compare(assignments.drop("members"), shingle_sets, threshold), is_unmatched
    )
    if num_unmatched:
        assignments = _assign_cross_block_tiles(
            edges.where("blocks > 1 AND doc_id <> pivot"), shingle_sets, threshold
        )
        edges = edges.union(_compare(assignments, shingle_sets, threshold))
    return edges.select("doc_id", "linked_to")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if the Jaccard similarity of their sets of ``shingle_words``-word shingles, with A-Z
    lower-cased, is at least ``threshold``. ``component_id`` is the smallest id in the connected component, and that
    document is marked ``kept``. A text shorter than ``shingle_words`` is a single shingle. Texts are never truncated.

    A text that is null or has no words has an empty set and matches nothing. Rows with the same id are treated as one
    document, which can match on any of its texts and reports the size of its largest set. Null ids are ignored.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")
    skippable_bands = count_skippable_bands(threshold)
    docs = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), col("text").alias("text")
    )
    docs = docs.where("doc_id IS NOT NULL")
    digests, sketches = _deduplicate_shingle_sets(docs, shingle_words)

    non_empty = digests.where("n_shingles > 0").select("digest", "doc_id")
    exact_duplicates = GroupStats.of(
        non_empty, "digest", "members > 1", linked_to=F.min("doc_id")
    ).join(non_empty)
    edges = _find_duplicate_edges(
        docs,
        _build_candidate_groups(sketches, skippable_bands),
        shingle_words,
        Fraction(threshold).limit_denominator(10**6),
    )
    roots = connected_components(
        edges.union(exact_duplicates.select("doc_id", "linked_to"))
    )

    sizes = digests.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    return sizes.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the documents marked ``kept`` by ``find_near_duplicate_groups``, preserving all columns.

    Rows with the same id are deduplicated to the one whose text sorts last. All rows with a null id are retained.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    retained_ids = (
        find_near_duplicate_groups(passthrough.rows, shingle_words, threshold)
        .where("kept")
        .select("doc_id")
    )
    retained_docs = passthrough.rows.join(retained_ids, "doc_id", "left_semi")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(desc("text")))
    deduplicated = (
        retained_docs.withColumn("place", row_number).where("place = 1").drop("place")
    )
    return passthrough.restore(
        deduplicated.unionByName(passthrough.rows.where("doc_id IS NULL"))
    )
