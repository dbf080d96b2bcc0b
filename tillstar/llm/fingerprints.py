"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range (FracMinHash).

All documents use the same sampling rate and hash function. A fingerprint therefore grows with its document,
a short text can be detected inside a very long one, and the union of fingerprints represents the combined texts.
A text too short to have a hash below the threshold keeps its minimum hash, so that it can still be matched.

A fingerprint is serialised as its hashes in ascending order, each as 16 hexadecimal digits, separated by spaces.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    lit,
    size,
    sort_array,
    split,
    try_divide,
)

from tillstar.llm.arrays import sizes_to_offsets
from tillstar.llm.steps import PassthroughColumns
from tillstar.llm.words import WordBatch
from tillstar.llm.workers import make_text_udf

DEFAULT_SAMPLE_FRACTION = 1 / 8
SHINGLE_WORDS = 5


def _max_hash(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("The fraction must be above 0 and at most 1")
    return int(fraction * 2**64) - 1


def _compute_fingerprints(
    highest: int, shingle_words: int, texts: pa.Array
) -> pa.Array:
    hashes, offsets = WordBatch(texts, fold_case=True).shingle_sets(shingle_words)
    sample_sizes = np.diff(sizes_to_offsets(hashes <= np.uint64(highest))[offsets])
    sample_ranges = zip(
        offsets, offsets[:-1] + np.maximum(sample_sizes, np.diff(offsets) > 0)
    )
    return pa.array(
        [
            hashes[start:stop].astype(">u8").tobytes().hex(" ", 8)
            for start, stop in sample_ranges
        ],
        pa.string(),
    )


def fingerprint(
    text: Column | str,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Fingerprint the full text's word shingles, with A-Z lower-cased. Empty if the text is null or has no words."""
    return make_text_udf(
        partial(_compute_fingerprints, _max_hash(fraction), shingle_words), "string"
    )(text)


def with_fingerprints(
    docs: DataFrame,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add ``fingerprint`` to every row without a shuffle. It depends only on the text, not on ids or duplicates."""
    passthrough = PassthroughColumns(docs, "text")
    fingerprinted = passthrough.rows.withColumn(
        "fingerprint", fingerprint("text", fraction, shingle_words)
    )
    return passthrough.restore(fingerprinted, "fingerprint")


def _split_fingerprint(column: Column | str) -> Column:
    return array_remove(split(column, " "), "")


def _ratio_or_one(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 1 for a zero denominator because an empty set counts as fully matched."""
    return coalesce(try_divide(numerator, denominator), lit(1.0))


def containment(left: Column | str, right: Column | str) -> Column:
    """Estimate from two fingerprints the fraction of the first text's shingles that also occur in the second."""
    return _ratio_or_one(
        size(array_intersect(_split_fingerprint(left), _split_fingerprint(right))),
        size(_split_fingerprint(left)),
    )


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their fingerprints. Equal fingerprints give 1."""
    hash_sets = _split_fingerprint(left), _split_fingerprint(right)
    return _ratio_or_one(
        size(array_intersect(*hash_sets)), size(array_union(*hash_sets))
    )


def merge_fingerprints(
    left: Column | str, right: Column | str, fraction: float = DEFAULT_SAMPLE_FRACTION
) -> Column:
    """Merge two fingerprints sampled at ``fraction`` into the fingerprint of the union of both texts' shingles."""
    max_hash_hex = f"{_max_hash(fraction):016x}"
    union = sort_array(array_union(_split_fingerprint(left), _split_fingerprint(right)))
    return array_join(
        F.filter(union, lambda value, index: (index == 0) | (value <= max_hash_hex)),
        " ",
    )
