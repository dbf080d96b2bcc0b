"""Substring deduplication: remove passages that occur in an earlier document, using difference-cover anchors.

A difference cover modulo a period is a set of residues whose pairwise differences take every value. Two texts that
share a passage therefore reach a cover position at the same word within one period. The algorithm has three passes:

1. Hash a short *anchor* at cover positions only, and mark the anchors that occur more than once.
2. Extend each marked anchor to the windows that contain it, and mark those that also occur under a smaller ``doc_id``.
3. Remove the marked windows from the texts.

No document pairs are generated. Each block of texts is deduplicated map-side and shuffles each hash only once, which
limits skew: even a passage that makes up a third of the corpus reaches its task as one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, octet_length

from tillstar.llm.arrays import (
    sizes_to_offsets,
    covered,
    is_group_start,
    runs,
    scramble,
    to_binary,
    to_lists,
)
from tillstar.llm.parcels import (
    PAYLOAD_SCHEMA,
    Batches,
    BucketShuffle,
    blocks,
    argsort_hashes,
)
from tillstar.llm.steps import (
    PassthroughColumns,
    get_shuffle_partitions,
    materialize_with_total,
)
from tillstar.llm.words import WordBatch
from tillstar.llm.workers import map_text_slices

# Perfect difference sets by period. These are the sparsest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
# Shorter anchors repeat by chance too often to narrow the search.
MIN_ANCHOR_WORDS = 7
# Anchor hashes are truncated to the bit length of the anchor count plus this many bits.
EXTRA_ANCHOR_BITS = 10
TYPICAL_WORD_BYTES = 6

# One hashed word sequence. ``variant`` distinguishes different texts with the same id. Anchors leave it and the
# second hash at zero, since a false positive costs only a few extra windows.
_ENTRY_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("second", "<u8"),
        ("doc_id", "<i8"),
        ("variant", "<i4"),
        ("position", "<i4"),
    ]
)
# Marked positions are encoded as 64-word bitmaps. A record is the same size as an entry, so they can share a shuffle.
_BITMAP_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("bits", "<i8"),
        ("doc_id", "<i8"),
        ("variant", "<i4"),
        ("chunk", "<i4"),
    ]
)
_BITMAPS_SCHEMA = "home bigint, marked_variant int, marks array<struct<chunk: int, bits: bigint>>, n_marks bigint"

# Returns a selection mask over entries sorted by hash, given the offsets of the groups of equal hashes.
EntrySelector = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class DifferenceCover:
    """Places anchors so that any ``window`` words shared by two texts contain an anchor at the same offset in both."""

    window: int

    @property
    def period(self) -> int:
        return max(
            period
            for period in DIFFERENCE_COVERS
            if period == 1 or self.window - period + 1 >= MIN_ANCHOR_WORDS
        )

    @property
    def anchor(self) -> int:
        return self.window - self.period + 1

    def holds(self, positions: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])[
            positions % self.period
        ]


def _high_bits_mask(num_bits: int) -> np.uint64:
    return np.uint64(2**64 - 2 ** max(64 - num_bits, 0))


def _build_entries(
    batch: pa.RecordBatch, words: WordBatch, starts: np.ndarray, length: int
) -> np.ndarray:
    entries = np.zeros(len(starts), _ENTRY_DTYPE)
    entries["hash"] = words.sequence_hashes(starts, length)
    entries["doc_id"] = batch["doc_id"].to_numpy()[words.text[starts]]
    entries["position"] = words.position[starts]
    return entries


def _hash_anchors(
    cover: DifferenceCover, bits: int, batch: pa.RecordBatch
) -> np.ndarray:
    words = WordBatch(batch["text"])
    starts = np.flatnonzero(
        cover.holds(words.position) & (words.remaining >= cover.anchor)
    )
    entries = _build_entries(batch, words, starts, cover.anchor)
    entries["hash"] &= _high_bits_mask(bits)
    return entries


def _hash_windows_around_anchors(
    cover: DifferenceCover, batch: pa.RecordBatch
) -> np.ndarray:
    batch = batch.select(["doc_id", "variant", "text", "marks"]).filter(
        batch["doc_id"].is_valid()
    )
    words = WordBatch(batch["text"])
    anchors = _bitmaps_to_word_indices(batch["marks"], words)
    is_candidate = covered(
        anchors - np.minimum(words.position[anchors], cover.period - 1),
        anchors + 1,
        len(words),
    )
    starts = np.flatnonzero(is_candidate & (words.remaining >= cover.window))
    entries = _build_entries(batch, words, starts, cover.window)
    entries["second"] = words.sequence_hashes(starts, cover.window, seed=1)
    entries["variant"] = batch["variant"].to_numpy()[words.text[starts]]
    return entries


def _is_duplicated(entries: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.diff(offsets) > 1, np.diff(offsets))


def _occurs_in_earlier_document(entries: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return entries["doc_id"] > np.repeat(
        np.minimum.reduceat(entries["doc_id"], offsets[:-1]), np.diff(offsets)
    )


def _group_by_hash(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    entries = entries.take(argsort_hashes(entries["hash"]))
    is_start = is_group_start(entries["hash"])
    if (is_group_start(entries["second"]) & ~is_start).any():
        entries = entries.take(np.lexsort((entries["second"], entries["hash"])))
        is_start |= is_group_start(entries["second"])
    return entries, np.append(np.flatnonzero(is_start), len(entries))


def _build_bitmaps(entries: np.ndarray) -> np.ndarray:
    bitmaps = np.zeros(len(entries), _BITMAP_DTYPE)
    bitmaps["doc_id"], bitmaps["variant"] = entries["doc_id"], entries["variant"]
    bitmaps["chunk"], bitmaps["bits"] = entries["position"] >> 6, np.int64(1) << (
        entries["position"] & 63
    )
    return bitmaps


def _merge_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    """Merge bitmaps into one per ``(doc_id, variant, chunk)``, sorted by that key."""
    bitmaps = bitmaps.take(
        np.lexsort((bitmaps["chunk"], bitmaps["variant"], bitmaps["doc_id"]))
    )
    starts = np.flatnonzero(
        is_group_start(bitmaps["doc_id"], bitmaps["variant"], bitmaps["chunk"])
    )
    merged = bitmaps.take(starts)
    merged["bits"] = np.bitwise_or.reduceat(bitmaps["bits"], starts)
    return merged


def _collect_bitmaps_per_text(buckets: Iterator[tuple[int, np.ndarray]]) -> Batches:
    for _, records in buckets:
        bitmaps = _merge_bitmaps(records)
        starts = np.flatnonzero(is_group_start(bitmaps["doc_id"], bitmaps["variant"]))
        bits = bitmaps["bits"].copy()
        offsets = np.append(starts, len(bitmaps))
        columns = {
            "home": bitmaps["doc_id"][starts],
            "marked_variant": bitmaps["variant"][starts],
        }
        columns["marks"] = to_lists(
            pa.StructArray.from_arrays([bitmaps["chunk"], bits], ["chunk", "bits"]),
            offsets,
        )
        popcounts = (
            np.unpackbits(bits.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=1, dtype=np.uint8)
        )
        yield pa.record_batch(
            {**columns, "n_marks": np.diff(sizes_to_offsets(popcounts)[offsets])}
        )


def _bitmaps_to_word_indices(bitmaps: pa.Array, words: WordBatch) -> np.ndarray:
    chunks, bits = (field.to_numpy() for field in bitmaps.flatten().flatten())
    bitmap_idx, bit_idx = np.divmod(
        np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little")), 64
    )
    text_idx = pc.list_parent_indices(bitmaps).to_numpy()[bitmap_idx]
    position = 64 * chunks[bitmap_idx] + bit_idx
    return (words.bounds[text_idx] + position)[position < words.counts[text_idx]]


def _find_hash_matches(
    docs: DataFrame,
    hash_fn: Callable[[pa.RecordBatch], np.ndarray],
    selector: EntrySelector,
    estimated_entries: int,
) -> DataFrame:
    """Group entries by hash and return the positions chosen by ``selector`` as bitmaps per text.

    ``estimated_entries`` sizes the shuffles. The result follows ``_BITMAPS_SCHEMA``, where ``home`` is the document id.
    """
    hash_shuffle, doc_shuffle = (
        BucketShuffle.for_size(dtype, estimated_entries, get_shuffle_partitions(docs))
        for dtype in (_ENTRY_DTYPE, _BITMAP_DTYPE)
    )

    def hash_and_combine(batches: Batches) -> Batches:
        for entries, offsets in map(_group_by_hash, blocks(map(hash_fn, batches))):
            yield hash_shuffle.send_along(
                _merge_bitmaps(
                    _build_bitmaps(entries.compress(selector(entries, offsets)))
                )
            )
            earliest = entries.compress(~_occurs_in_earlier_document(entries, offsets))
            unique_entries = earliest.compress(
                is_group_start(
                    earliest["hash"], earliest["second"], earliest["variant"]
                )
            )
            yield hash_shuffle.send(unique_entries)

    def find_bucket_matches(bucket: int, records: np.ndarray) -> np.ndarray:
        if bucket < 0:
            return records.view(_BITMAP_DTYPE)
        entries, offsets = _group_by_hash(records)
        return _build_bitmaps(entries.compress(selector(entries, offsets)))

    def reduce_buckets(buckets: Iterator[tuple[int, np.ndarray]]) -> Batches:
        for bitmaps in blocks(find_bucket_matches(*bucket) for bucket in buckets):
            bitmaps["hash"] = scramble(bitmaps["doc_id"]) & _high_bits_mask(
                doc_shuffle.bits
            )
            yield doc_shuffle.send(bitmaps.take(argsort_hashes(bitmaps["hash"])))

    bitmaps_df = hash_shuffle.deliver(
        map_text_slices(docs, hash_and_combine, PAYLOAD_SCHEMA),
        reduce_buckets,
        PAYLOAD_SCHEMA,
    )
    return doc_shuffle.deliver(bitmaps_df, _collect_bitmaps_per_text, _BITMAPS_SCHEMA)


def _expand_repeats_in_text(
    marked_starts: np.ndarray, words: WordBatch, window: int
) -> np.ndarray:
    """Return the starts of the marked windows and of their duplicates within the same text.

    The search shuffles only one occurrence per text, so the others have to be recovered here.
    """
    has_match = np.bincount(words.text[marked_starts], minlength=len(words.counts)) > 0
    starts = np.flatnonzero(has_match[words.text] & (words.remaining >= window))
    keys = words.sequence_hashes(starts, window) + words.text[starts].view(np.uint64)
    marked_keys = np.sort(keys[np.isin(starts, marked_starts, kind="table")])
    return (
        starts[
            marked_keys.take(np.searchsorted(marked_keys, keys), mode="clip") == keys
        ]
        if len(marked_keys)
        else starts[:0]
    )


def _remove_marked_windows(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = WordBatch(batch["text"])
    starts = _expand_repeats_in_text(
        _bitmaps_to_word_indices(batch["marks"], words), words, window
    )
    is_removed = covered(starts, starts + window, len(words))

    removed_idx = np.flatnonzero(is_removed)
    stops = np.minimum(
        np.append(words.starts, len(words.data))[removed_idx + 1],
        words.byte_bounds[words.text[removed_idx] + 1],
    )
    sizes = stops - words.starts[removed_idx]
    offsets = (
        words.byte_bounds
        - sizes_to_offsets(sizes)[np.searchsorted(removed_idx, words.bounds)]
    )
    texts = to_binary(
        np.delete(words.data, runs(words.starts[removed_idx], sizes)), offsets
    ).view(pa.string())

    columns = {name: batch[name] for name in batch.schema.names if name != "marks"}
    columns["text"] = pc.if_else(batch["text"].is_valid(), texts, None)
    return pa.record_batch(
        {
            **columns,
            "n_words": words.counts,
            "n_removed": words.count_per_text(is_removed),
        }
    )


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from ``text`` any ``window`` consecutive words that also occur in a document with a smaller id.

    Adds ``n_words`` (before removal) and ``n_removed``. Windows are compared on the original input, using 128-bit
    hashes of their exact words. Each word is removed with its trailing whitespace; the rest of the text is unchanged.

    Every row is returned. Null text stays null with a word count of 0, and a fully duplicated text loses all its
    words. Repeats within one text, or between rows with the same id, are kept. Rows with a null id are excluded from
    matching. Texts are searched in full, regardless of length.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    cover = DifferenceCover(window)
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    valid_df = passthrough.rows.where("doc_id IS NOT NULL").select("doc_id", "text")
    estimated_words = (
        valid_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // TYPICAL_WORD_BYTES
    estimated_entries = (
        estimated_words * len(DIFFERENCE_COVERS[cover.period]) // cover.period
    )
    anchors_df = _find_hash_matches(
        valid_df,
        partial(
            _hash_anchors, cover, estimated_entries.bit_length() + EXTRA_ANCHOR_BITS
        ),
        _is_duplicated,
        estimated_entries,
    )
    anchors_df, num_repeated_anchors = materialize_with_total(
        anchors_df, col("n_marks")
    )

    # Both joins use the same rows, columns and join key, so Spark reuses the exchange and shuffles the texts once.
    keyed_df = passthrough.rows.withColumn("variant", F.hash("text"))
    keyed_df = keyed_df.withColumn(
        "home", coalesce(col("doc_id").cast("bigint"), "variant")
    )
    # Bitmaps take one bit per word, so a shuffle hash join is far cheaper than sorting the texts for a sort-merge join.
    candidates_df = keyed_df.join(
        anchors_df.select("home", "marks").hint("shuffle_hash"), "home"
    )
    estimated_entries = min(num_repeated_anchors * cover.period, estimated_words)
    duplicates_df = _find_hash_matches(
        candidates_df,
        partial(_hash_windows_around_anchors, cover),
        _occurs_in_earlier_document,
        estimated_entries,
    )

    join_condition = expr(
        "home = marked_id AND doc_id IS NOT NULL AND (variant ^ marked_variant) = 0"
    )
    marked_df = keyed_df.join(
        duplicates_df.withColumnRenamed("home", "marked_id").hint("shuffle_hash"),
        join_condition,
        "left",
    )
    marked_df = marked_df.select(*passthrough.rows.columns, "marks")
    schema = (
        f"{marked_df.drop('marks').schema.toDDL()}, n_words bigint, n_removed bigint"
    )
    deduplicated_df = map_text_slices(
        marked_df, partial(map, partial(_remove_marked_windows, window)), schema
    )
    return passthrough.restore(deduplicated_df, "n_words", "n_removed")
