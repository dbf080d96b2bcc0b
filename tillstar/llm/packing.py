"""Pack documents into fixed-capacity training sequences with minimal padding.

The driver plans the packing from the histogram of chunk lengths alone (see ``patterns``). The plan has exactly one
position per chunk of each length, so a chunk's position follows from its rank among chunks of the same length.
"""

from __future__ import annotations

from collections import Counter
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    get,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tillstar.functions.search import count_below, numeric_array_literal
from tillstar.llm.arrays import runs, to_binary
from tillstar.llm.ordering import with_prefix_sum
from tillstar.llm.patterns import Pattern, plan_sequences
from tillstar.llm.steps import materialize_rows
from tillstar.llm.tokens import TOKEN_SLICE_BYTES, Vocabulary
from tillstar.llm.workers import map_text_slices

_CHUNKS_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def _split_into_chunks(
    vocabulary: Vocabulary, capacity: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    token_ids, doc_offsets = vocabulary.encode(batch["text"])
    chunk_counts = -(-np.diff(doc_offsets) // capacity)
    doc_index = np.repeat(np.arange(len(batch)), chunk_counts)
    chunk_index = runs(0, chunk_counts)
    chunk_offsets = np.append(
        0,
        doc_offsets[doc_index + 1]
        - capacity * (chunk_counts[doc_index] - 1 - chunk_index),
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": chunk_offsets[:-1] - doc_offsets[doc_index],
            "length": np.diff(chunk_offsets),
            "ids": to_binary(token_ids, chunk_offsets),
        }
    )


def _assign_sequence_offsets(
    ranked: DataFrame, plan: Counter[Pattern], histogram: Counter[int]
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks, given their ``rank`` among chunks of the same length.

    Each slot of a pattern covers a run of positions in consecutive sequences. Slots and chunks are both ordered by
    length, so the n-th chunk maps to the n-th position.
    """
    slots = sorted(
        (length, first_sequence_id, offset, repeats)
        for (pattern, repeats), first_sequence_id in zip(
            plan.items(), accumulate(plan.values(), initial=0)
        )
        for length, offset in zip(pattern, accumulate(pattern, initial=0))
    )
    _, first_sequence_ids, offsets, repeats = zip(*slots) if slots else [()] * 4
    slot_starts = list(accumulate(repeats, initial=0))
    cumulative_counts = list(
        accumulate(histogram[length] for length in range(max(histogram, default=0)))
    )

    def lookup(values: list[int], index: Column) -> Column:
        return get(numeric_array_literal(values), index.cast("int"))

    position, slot = col("place"), col("slot")
    with_position = ranked.withColumn(
        "place", lookup(cumulative_counts, col("length") - 1) + col("rank")
    )
    with_slot = with_position.withColumn(
        "slot", count_below(slot_starts[1:], position + 1)
    )
    output_columns = {
        "sequence_id": lookup(first_sequence_ids, slot)
        + position
        - lookup(slot_starts, slot),
        "offset": lookup(offsets, slot),
    }
    return with_slot.withColumns(output_columns).drop("rank", "place", "slot")


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024
) -> DataFrame:
    """Tokenise ``docs`` and assign each chunk a position in a sequence of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split. The first chunk may be shorter, and the rest are full. Returns
    one row per chunk: ``doc_id``, ``piece``, its ``start`` in the document, ``length``, ``ids`` (little-endian 32-bit),
    ``ids_crc32``, ``sequence_id`` and ``offset``. Sequences are numbered from 0 and filled without gaps.

    A null or empty text produces one chunk containing only the end token. Every row is packed, including duplicates
    and rows with a null id. Other columns are dropped. Assignments are deterministic across reruns.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token")
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), col("text").alias("text")
    )
    split_batches = partial(map, partial(_split_into_chunks, vocabulary, capacity))
    chunks = materialize_rows(
        map_text_slices(
            texts, split_batches, _CHUNKS_SCHEMA, TOKEN_SLICE_BYTES
        ).withColumn("ids_crc32", crc32("ids"))
    )

    histogram = Counter(dict(chunks.groupBy("length").count().collect()))
    key_columns = ["doc_id", "piece", "start", "ids_crc32"]
    hashed = chunks.withColumn("draw", xxhash64(*key_columns))
    ranked = with_prefix_sum(
        hashed, "rank", lit(1), ["draw", *key_columns], within=["length"]
    ).drop("draw")
    return _assign_sequence_offsets(
        ranked, plan_sequences(histogram, capacity), histogram
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per sequence, with ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    sequences = (
        chunks.repartition("sequence_id").groupBy("sequence_id").agg(sorted_chunks)
    )
    return sequences.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
