"""Whitespace tokenisation, with word and n-gram hashing, for batches of texts."""

from __future__ import annotations

from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

from tillstar.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    is_group_start,
    runs,
    scramble,
)

# Only ASCII whitespace separates words.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au dans de du en est et la le les par pas pour que qui sur un une
    al con del el las lo los no para por se su una y
    """.split())

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_NUM_CACHED_POWERS = 2**18


@lru_cache(maxsize=2)
def _cached_powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(_NUM_CACHED_POWERS, base, np.uint64))


def _powers(base: int, count: int) -> np.ndarray:
    return (
        _cached_powers(base)[:count]
        if count <= _NUM_CACHED_POWERS
        else np.cumprod(np.full(count, base, np.uint64))
    )


class WordBatch:
    """A batch of tokenised texts, with words indexed across the whole batch. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans the word indices ``bounds[t]:bounds[t + 1]``.
    With ``fold_case``, hashing is case-insensitive for ASCII letters.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False) -> None:
        self._fold_case = fold_case
        self.data, self.byte_bounds = from_binary(texts)
        is_word_byte = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def position(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return runs(0, self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.counts, self.counts) - self.position

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: the sum of its 8-byte chunks, each hashed with the remaining byte count."""
        data = np.concatenate([self.data, np.zeros(8, np.uint8)])
        if self._fold_case:
            data |= (data - np.uint8(ord("A")) < 26).view(np.uint8) << np.uint8(5)
        uint64_view = np.ndarray(len(self.data), "<u8", data, strides=(1,))

        def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            values = uint64_view[offsets] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            return scramble(
                values + remaining_bytes.view(np.uint64) * np.uint64(_HASH_BASE)
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_word_idx] - 1) >> 3
        offsets = np.repeat(self.starts[long_word_idx], num_extra_chunks) + 8 * runs(
            1, num_extra_chunks
        )
        prefix_sums = np.cumsum(
            hash_chunks(
                offsets, np.repeat(self.ends[long_word_idx], num_extra_chunks) - offsets
            )
        )
        hashes[long_word_idx] += np.diff(
            prefix_sums[np.cumsum(num_extra_chunks) - 1], prepend=np.uint64(0)
        )
        return hashes

    def sequence_hashes(
        self, starts: np.ndarray, length: np.ndarray | int, seed: int = 0
    ) -> np.ndarray:
        """Return rolling hashes of the ``length``-word n-grams at ``starts``. Cost is independent of ``length``."""
        sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            scramble(self.hashes + np.uint64(seed)) * _powers(_HASH_BASE, len(self)),
            out=sums[1:],
        )
        return scramble(
            (sums[starts + length] - sums[starts])
            * _powers(pow(_HASH_BASE, -1, 2**64), len(self))[starts]
        )

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct ``width``-word shingle hashes, and the per-text offsets into them.

        A text shorter than ``width`` yields one shingle, and a text without words yields none.
        """
        sizes = np.maximum(self.counts - width + 1, self.counts > 0)
        hashes = self.sequence_hashes(
            runs(self.bounds[:-1], sizes),
            np.repeat(np.minimum(self.counts, width), sizes),
        )
        offsets = sizes_to_offsets(sizes)
        for start, stop in zip(offsets, offsets[1:]):
            hashes[start:stop].sort()
        distinct_mask = is_group_start(hashes)
        distinct_mask[offsets[:-1][sizes > 0]] = True
        return hashes[distinct_mask], sizes_to_offsets(distinct_mask)[offsets]

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(sizes_to_offsets(mask)[self.bounds])
