"""SetSketch (Ertl, 2021): a compact, mergeable sketch for estimating set similarity.

Each register stores the minimum of one exponential draw per element, quantized to a power of ``BASE``. The
probability that two sets match in a register approximates their Jaccard similarity, so bands of registers can be
used as locality-sensitive hashing (LSH) keys.
"""

from __future__ import annotations

import numpy as np

from tillstar.llm.arrays import scramble

NUM_REGISTERS = 256
# With this base and rate, a register fits in 16 bits for sets of any size.
BASE = 1.001
RATE = 20.0
# Reject a similarity whose log-likelihood is this far below the maximum. The error rate is 1 in 10^8 pairs.
DECISIVE_LOG_RATIO = 16.0

_MULTIPLIERS = scramble(np.arange(1, NUM_REGISTERS + 1)).astype(np.uint32) | np.uint32(
    1
)


def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers for each segment of random 64-bit ``hashes``. An empty set yields all zeros."""
    non_empty = np.flatnonzero(np.diff(offsets))
    seeds = hashes.astype(np.uint32) | np.uint32(1)
    starts = offsets[non_empty]
    draws = np.empty_like(seeds)
    min_draws = np.empty((NUM_REGISTERS, len(non_empty)), np.uint32)
    for multiplier, register in zip(_MULTIPLIERS, min_draws):
        np.minimum.reduceat(
            np.multiply(seeds, multiplier, out=draws), starts, out=register
        )
    exponential = -np.log1p(min_draws.T / -(2.0**32)) / RATE
    registers = np.zeros((len(offsets) - 1, NUM_REGISTERS), np.uint16)
    registers[non_empty] = np.clip(
        np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 2**16 - 1
    )
    return registers


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class JointEstimate:
    """Estimates the similarity of one sketch to several others, given the cardinalities of the non-empty sets.

    Each estimate uses the number of registers in which ``one`` is greater than, less than and equal to the other.
    """

    def __init__(
        self, one: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
    ) -> None:
        self._higher = (one > others).sum(axis=1)
        self._lower = (one < others).sum(axis=1)
        self._same = NUM_REGISTERS - self._higher - self._lower
        self._own = size / (size + other_sizes)
        self._other = other_sizes / (size + other_sizes)
        self._greatest_possible = np.minimum(size, other_sizes) / np.maximum(
            size, other_sizes
        )

    def _log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        exclusive = np.stack(
            [self._own - self._other * similarity, self._other - self._own * similarity]
        )
        p_higher, p_lower = -np.log1p(-exclusive * (BASE - 1) / BASE) / np.log(BASE)
        probabilities = np.maximum([p_higher, p_lower, 1 - p_higher - p_lower], 1e-12)
        return (np.log(probabilities) * [self._higher, self._lower, self._same]).sum(
            axis=0
        )

    def similarity(self) -> np.ndarray:
        """Return the maximum-likelihood Jaccard similarities. For a base this near 1, they are roots of a quadratic."""
        product = self._own * self._other
        linear = self._own**2 * (self._same + self._lower) + self._other**2 * (
            self._same + self._higher
        )
        sqrt_discriminant = np.sqrt(
            np.maximum(linear**2 - 4 * NUM_REGISTERS * self._same * product**2, 0)
        )
        return (linear - sqrt_discriminant) / (2 * NUM_REGISTERS * product)

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return a mask of the pairs for which a similarity of at least ``threshold`` cannot be ruled out."""
        estimate = self.similarity()
        log_ratio = self._log_likelihood(estimate) - self._log_likelihood(threshold)
        return (self._greatest_possible >= threshold) & (
            (estimate >= threshold) | (log_ratio <= DECISIVE_LOG_RATIO)
        )
