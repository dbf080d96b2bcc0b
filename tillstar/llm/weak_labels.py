"""Weak supervision for quality labels: heuristics vote, and a label model infers their accuracy from agreement."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, when, xxhash64

from tillstar.llm.words import STOP_WORDS, WordBatch
from tillstar.llm.workers import make_text_udf

GOOD, JUNK, ABSTAIN = 1, -1, 0

# Label model priors, and their weight as a pseudo-count of documents.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.95
PRIOR_ACCURACY_ON_JUNK = 0.5
PRIOR_WEIGHT = 10
MAX_ITERATIONS = 500

Votes = tuple[int, ...]


@dataclass(frozen=True)
class Labeller:
    """A labelling function with two SQL predicates on text signals. Abstains on short texts or if neither matches."""

    name: str
    junk_if: str
    good_if: str
    least_words: int = 1

    @property
    def vote(self) -> Column:
        abstain_if_short = when(col("n_words") < self.least_words, ABSTAIN)
        return (
            abstain_if_short.when(expr(self.junk_if), JUNK)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


LABELLERS = (
    Labeller("symbols", "symbol_share > 0.1", "symbol_share < 0.02"),
    Labeller("capitals", "capital_share > 0.5", "capital_share < 0.2", least_words=10),
    Labeller(
        "punctuation",
        "punctuated_share > 0.5",
        "punctuated_share < 0.35",
        least_words=20,
    ),
    Labeller(
        "stop_words", "stop_word_share < 0.06", "stop_word_share > 0.12", least_words=30
    ),
    Labeller(
        "one_word", "top_word_share > 0.25", "top_word_share < 0.15", least_words=30
    ),
    Labeller("vocabulary", "variety < 0.8", "variety > 0.86", least_words=30),
    Labeller(
        "phrases",
        "repeated_phrase_share > 0.4",
        "repeated_phrase_share < 0.2",
        least_words=30,
    ),
    Labeller(
        "lines",
        "repeated_line_share > 0.4",
        "repeated_line_share < 0.2",
        least_words=30,
    ),
)

SIGNALS = (
    "n_words",
    "symbol_share",
    "capital_share",
    "punctuated_share",
    "stop_word_share",
    "top_word_share",
    "variety",
    "repeated_phrase_share",
    "repeated_line_share",
)


def count_ngram_occurrences(
    words: WordBatch, starts: np.ndarray, length: np.ndarray | int
) -> np.ndarray:
    """Count how often each n-gram occurs among the given n-grams of the same text."""
    keys = words.sequence_hashes(starts, length) + words.text[starts].view(np.uint64)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]


def _compute_signals(texts: pa.Array) -> pa.Array:
    """Compute quality signals for each text, mostly as fractions of its word count.

    ``variety`` is log(distinct words) / log(words), which is nearly independent of text length.
    """
    words = WordBatch(texts, fold_case=True)
    word_idx = np.arange(len(words))
    last_bytes = words.data[words.ends - 1]
    counts = np.maximum(words.counts, 1)

    def share(weights: np.ndarray, indices: np.ndarray = word_idx) -> np.ndarray:
        return np.bincount(words.text[indices], weights, len(texts)) / counts

    word_freqs = count_ngram_occurrences(words, word_idx, 1)
    max_word_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_freq, words.text, word_freqs)
    line_offsets = np.union1d(
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n"))),
        words.bounds,
    )
    line_starts = line_offsets[:-1]
    line_lengths = np.diff(line_offsets)
    signals = {
        "n_words": words.counts.astype(float),
        "symbol_share": share(np.isin(last_bytes, list(b"#*$%&|<>{}=_~^\\"))),
        "capital_share": share(
            words.data[np.minimum(words.starts + 1, words.ends - 1)]
            - np.uint8(ord("A"))
            < 26
        ),
        "punctuated_share": share(
            np.isin(
                last_bytes, [byte for byte in range(128) if not chr(byte).isalnum()]
            )
        ),
        "stop_word_share": share(
            np.isin(words.hashes, WordBatch(pa.array(STOP_WORDS)).hashes)
        ),
        "top_word_share": max_word_freq / counts,
        "variety": np.log1p(share(1 / word_freqs) * counts) / np.log1p(counts),
        "repeated_phrase_share": share(
            1
            - 1
            / count_ngram_occurrences(words, word_idx, np.minimum(words.remaining, 3))
        ),
        "repeated_line_share": share(
            line_lengths
            * (1 - 1 / count_ngram_occurrences(words, line_starts, line_lengths)),
            line_starts,
        ),
    }
    return pa.StructArray.from_arrays([signals[name] for name in SIGNALS], SIGNALS)


def apply_labellers(docs_df: DataFrame, labellers: Sequence[Labeller]) -> DataFrame:
    """Return the text hash (``content``) and labeller ``votes`` for each distinct text with at least one word."""
    signals_udf = make_text_udf(
        _compute_signals, ", ".join(f"{name} double" for name in SIGNALS)
    )
    signals_df = docs_df.select("text", inline(array(signals_udf("text")))).where(
        "n_words > 0"
    )
    votes = array(*(labeller.vote.cast("tinyint") for labeller in labellers))
    return signals_df.select(
        xxhash64("text").alias("content"), votes.alias("votes")
    ).distinct()


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each labeller's per-class accuracy, excluding abstentions."""

    good_share: float
    on_good: np.ndarray
    on_junk: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(good | votes) for each row of votes, assuming labeller errors are independent."""
        log_odds = (
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ np.log(self.on_good / (1 - self.on_junk))
            + (votes == JUNK) @ np.log((1 - self.on_good) / self.on_junk)
        )
        return sigmoid(log_odds)

    @classmethod
    def fit(cls, pattern_counts: Mapping[Votes, int], num_labellers: int) -> LabelModel:
        """Fit to document counts per vote pattern using expectation-maximisation (Dawid and Skene, 1979)."""
        votes = np.array(sorted(pattern_counts), np.int8).reshape(-1, num_labellers)
        doc_counts = np.array(
            [pattern_counts[pattern] for pattern in sorted(pattern_counts)], float
        )

        def smoothed_rate(
            successes: np.ndarray, trials: np.ndarray, prior: float
        ) -> np.ndarray:
            return (successes + PRIOR_WEIGHT * prior) / (trials + PRIOR_WEIGHT)

        # Each heuristic detects only one kind of junk, so a few JUNK votes initially outweigh many GOOD votes.
        prob_good = 0.5 ** (votes == JUNK).sum(axis=1)
        for _ in range(MAX_ITERATIONS):
            good_counts = doc_counts * prob_good
            junk_counts = doc_counts * (1 - prob_good)
            model = cls(
                smoothed_rate(good_counts.sum(), doc_counts.sum(), PRIOR_GOOD_SHARE),
                smoothed_rate(
                    good_counts @ (votes == GOOD),
                    good_counts @ (votes != ABSTAIN),
                    PRIOR_ACCURACY_ON_GOOD,
                ),
                smoothed_rate(
                    junk_counts @ (votes == JUNK),
                    junk_counts @ (votes != ABSTAIN),
                    PRIOR_ACCURACY_ON_JUNK,
                ),
            )
            prev_prob_good = prob_good
            prob_good = model.posterior(votes)
            if np.allclose(prev_prob_good, prob_good, rtol=0, atol=1e-9):
                break
        return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2
