"""Plan sequence packing from the histogram of chunk lengths alone (based on Krell et al., 2021).

A *pattern* is a combination of lengths that fit in one sequence. Planning cost depends on the sequence capacity,
not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# For larger capacities, lengths are binned into at most this many classes, limiting the patterns to about 90,000.
MAX_LENGTH_CLASSES = 1024
FIT_ITERATIONS = 300
# A low initial weight makes the fit prefer pairs and use triples only for what pairs cannot match.
TRIPLE_INITIAL_WEIGHT = 1e-4
# Fractions of the fitted patterns to try repacking, to fill the gaps left by residual chunks.
REPACK_FRACTIONS = (0, 1 / 32, 1 / 8, 1 / 4, 1 / 2)

Pattern = tuple[int, ...]


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that exactly fill a sequence, as zero-padded rows."""
    capacity = len(histogram) - 1
    usable = np.append(True, histogram[1:] > 0)
    longest, middle = (
        grid.ravel()
        for grid in np.meshgrid(*[np.flatnonzero(usable)] * 2, indexing="ij")
    )
    patterns = np.stack([longest, middle, capacity - longest - middle], axis=1)
    patterns = patterns[
        (longest >= middle) & (middle >= patterns[:, 2]) & (patterns[:, 2] >= 0)
    ]
    return patterns[usable[patterns[:, 2]]]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the length histogram by non-negative least squares.

    Uses multiplicative updates, which keep counts non-negative and never increase the squared error.
    """
    slots = np.ascontiguousarray(patterns.T)

    def sum_per_pattern(length_counts: np.ndarray) -> np.ndarray:
        return np.append(0.0, length_counts[1:])[slots].sum(axis=0)

    target = sum_per_pattern(histogram)
    repeats = np.where(slots[2] > 0, TRIPLE_INITIAL_WEIGHT, 1.0)
    for _ in range(FIT_ITERATIONS):
        fitted_histogram = sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in slots
        )
        repeats = np.maximum(
            repeats * target / sum_per_pattern(fitted_histogram), 1e-30
        )
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> Counter[Pattern]:
    """Round the repeat counts, largest first, without exceeding the available chunks."""
    remaining = histogram.tolist()
    rounded = np.rint(repeats)
    plan = Counter()
    for row in np.argsort(-repeats, kind="stable")[: np.count_nonzero(rounded)]:
        pattern = tuple(length for length in patterns[row].tolist() if length)
        plan[pattern] = min(
            int(rounded[row]),
            *(remaining[length] // pattern.count(length) for length in pattern),
        )
        for length in pattern:
            remaining[length] -= plan[pattern]
    return +plan


def best_fit_decreasing(length_counts: Counter[int], capacity: int) -> Counter[Pattern]:
    """Assign chunks, longest first, to the sequence with the tightest fit. Identical sequences are updated in bulk."""
    bins: list[tuple[int, Pattern, int]] = [(capacity, (), length_counts.total())]
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            free_space, pattern, repeats = bins.pop(bisect_left(bins, (length,)))
            chunks_per_bin = min(free_space // length, remaining)
            bins_used = min(repeats, remaining // chunks_per_bin)
            insort(
                bins,
                (
                    free_space - chunks_per_bin * length,
                    pattern + (length,) * chunks_per_bin,
                    bins_used,
                ),
            )
            if bins_used < repeats:
                insort(bins, (free_space, pattern, repeats - bins_used))
            remaining -= chunks_per_bin * bins_used
    plan = Counter()
    for _, pattern, repeats in bins:
        plan[pattern] += repeats if pattern else 0
    return +plan


def _expand_length_classes(
    plan: Counter[Pattern], remaining: Counter[int], class_width: int
) -> Counter[Pattern]:
    """Replace each pattern's length classes with actual chunk lengths, decrementing ``remaining`` in place."""
    expanded = Counter()
    for classes, repeats in plan.items():
        while repeats:
            pattern: Pattern = ()
            for max_length in (class_width * length_class for length_class in classes):
                pattern += (
                    next(
                        size
                        for size in range(max_length, max_length - class_width, -1)
                        if remaining[size] > pattern.count(size)
                    ),
                )
            num_sequences = min(
                repeats,
                *(remaining[length] // pattern.count(length) for length in pattern),
            )
            remaining.subtract(
                {length: num_sequences * pattern.count(length) for length in pattern}
            )
            expanded[pattern] += num_sequences
            repeats -= num_sequences
    return expanded


def _pack_residuals(
    fitted: Counter[Pattern], residuals: Counter[int], capacity: int, fraction: float
) -> Counter[Pattern]:
    """Pack the residuals by best fit, also repacking the ``fraction`` of fitted patterns with the shortest chunks."""
    retained, unpacked = fitted.copy(), +residuals
    for pattern in sorted(fitted)[: int(fraction * len(fitted))]:
        repeats = retained.pop(pattern)
        for length in pattern:
            unpacked[length] += repeats
    return retained + best_fit_decreasing(unpacked, capacity)


def plan_sequences(length_counts: Counter[int], capacity: int) -> Counter[Pattern]:
    """Return patterns and repeat counts that hold exactly the given number of chunks of each length."""
    class_width = -(-capacity // MAX_LENGTH_CLASSES)
    remaining = length_counts.copy()
    histogram = np.zeros(capacity // class_width + 2, np.int64)
    for length, count in length_counts.items():
        histogram[-(-length // class_width)] += count
    histogram = histogram[:-1]
    patterns = enumerate_full_patterns(histogram)
    fitted = _expand_length_classes(
        round_repeats(patterns, fit_repeats(patterns, histogram), histogram),
        remaining,
        class_width,
    )
    return min(
        (
            _pack_residuals(fitted, remaining, capacity, fraction)
            for fraction in REPACK_FRACTIONS
        ),
        key=Counter.total,
    )
