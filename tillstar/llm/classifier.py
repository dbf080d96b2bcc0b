"""A weakly supervised quality classifier: a linear scorer on hashed features, trained without annotated data.

The label model is fitted to the votes on all distinct texts. Its posteriors are the soft labels of a bounded
sample, from which the scorer learns word, word-shape and repetition features that no single heuristic covers.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tillstar.llm.arrays import from_binary, runs, scramble, to_binary
from tillstar.llm.steps import PassthroughColumns, materialize_rows
from tillstar.llm.weak_labels import (
    LABELLERS,
    Labeller,
    LabelModel,
    apply_labellers,
    sigmoid,
    count_ngram_occurrences,
)
from tillstar.llm.words import WordBatch
from tillstar.llm.workers import make_text_udf
from tillstar.sources.files import Location

FEATURE_BITS = 14
TRAINING_DOCUMENTS = 10_000
TRAINING_STEPS = 1500
BATCH_SIZE = 64
LEARNING_RATE = 4.0
WEIGHT_DECAY = 1e-5

_FEATURE_DTYPE = np.dtype([("slot", "<u2"), ("value", "<f2")])
# Byte lookup table for word shapes: letters and digits map to their character class, other symbols to themselves.
_CHAR_SHAPE_TABLE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.int64)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed features and per-text offsets. Each value is the square root of the feature's frequency per word."""
    words = WordBatch(texts, fold_case=True)
    byte_positions = np.stack(
        [words.starts, (words.starts + words.ends) // 2, words.ends - 1]
    )
    first, middle, last = _CHAR_SHAPE_TABLE[words.data[byte_positions]]
    ngram_counts = count_ngram_occurrences(
        words, np.arange(len(words)), np.minimum(words.remaining, 3)
    )
    feature_groups = (
        words.hashes,
        first << 24 | middle << 16 | last << 8,
        np.minimum(ngram_counts, 4),
    )
    slots = (
        np.concatenate(list(map(scramble, feature_groups)))
        >> np.uint64(64 - FEATURE_BITS)
    ).astype(np.int64)
    packed_keys, counts = np.unique(
        np.tile(words.text, len(feature_groups)) << FEATURE_BITS | slots,
        return_counts=True,
    )
    text_index, slot = np.divmod(packed_keys, 2**FEATURE_BITS)
    features = np.empty(len(packed_keys), _FEATURE_DTYPE)
    features["slot"], features["value"] = slot, np.sqrt(
        counts / words.counts[text_index]
    )
    return features, np.searchsorted(text_index, np.arange(len(texts) + 1))


@dataclass(frozen=True)
class QualityScorer:
    """A logistic regression model that predicts the probability that a text is high quality."""

    weights: np.ndarray
    bias: float

    def chances(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        products = self.weights[features["slot"]] * features["value"]
        return sigmoid(
            self.bias
            + np.bincount(np.repeat(np.arange(len(sizes)), sizes), products, len(sizes))
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the predicted probability for each text, or 0 if it is null or has no words."""
        features, offsets = _extract_features(texts)
        return pa.array(
            self.chances(features, np.diff(offsets)) * (np.diff(offsets) > 0)
        )

    @classmethod
    def fit(
        cls, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, prior: float
    ) -> QualityScorer:
        """Minimise cross-entropy against soft ``labels`` with mini-batch SGD. The bias is the log-odds of ``prior``."""
        model = cls(np.zeros(2**FEATURE_BITS), float(np.log(prior / (1 - prior))))
        rng = np.random.default_rng(0)
        sizes = np.diff(offsets)
        weights = model.weights
        for step in range(TRAINING_STEPS if len(labels) else 0):
            batch_indices = rng.integers(len(labels), size=min(BATCH_SIZE, len(labels)))
            batch_sizes = sizes[batch_indices]
            batch = features.take(runs(offsets[batch_indices], batch_sizes))
            errors = (model.chances(batch, batch_sizes) - labels[batch_indices]) / len(
                batch_indices
            )
            gradient = np.bincount(
                batch["slot"],
                np.repeat(errors, batch_sizes) * batch["value"],
                len(weights),
            )
            weights -= (
                LEARNING_RATE
                * (1 - step / TRAINING_STEPS)
                * (gradient + WEIGHT_DECAY * weights)
            )
        return model

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        Location(spark, path).create(
            json.dumps({"weights": self.weights.tolist(), "bias": self.bias}).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityScorer:
        saved = (
            spark.read.schema("weights array<double>, bias double").json(path).first()
        )
        return cls(np.array(saved.weights), saved.bias)


def train_quality_scorer(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    training_documents: int = TRAINING_DOCUMENTS,
) -> tuple[QualityScorer, LabelModel]:
    """Train a scorer on unlabelled ``docs``, and return it with the estimated accuracies of the ``labellers``.

    ``training_documents`` limits the training sample: the distinct texts with the lowest hashes, each collected to
    the driver as at most ``2**FEATURE_BITS`` four-byte features. Texts are deduplicated, and those without words
    are ignored. With no training data, the scorer accepts every text that has at least one word.
    """
    doc_votes = materialize_rows(apply_labellers(docs, labellers))
    # Safe to collect: there are at most 3 ** len(labellers) vote patterns, regardless of corpus size.
    pattern_counts = {
        tuple(votes): count
        for votes, count in doc_votes.groupBy("votes").count().collect()
    }
    label_model = LabelModel.fit(pattern_counts, len(labellers))
    votes_by_hash = dict(doc_votes.orderBy("content").take(training_documents))

    features_udf = make_text_udf(
        lambda texts: to_binary(*_extract_features(texts)), "binary"
    )
    hashed = docs.select(xxhash64("text").alias("content"), "text")
    sampled_docs = hashed.where(
        col("content") <= max(votes_by_hash, default=-(2**63))
    ).dropDuplicates(["content"])
    examples = (
        sampled_docs.select("content", features_udf("text").alias("features"))
        .toArrow()
        .sort_by("content")
    )
    examples = examples.filter(np.isin(examples["content"], list(votes_by_hash)))
    votes = np.array(
        [
            votes_by_hash[content_hash]
            for content_hash in examples["content"].to_pylist()
        ]
    ).reshape(-1, len(labellers))
    features, offsets = from_binary(
        examples["features"].combine_chunks(), _FEATURE_DTYPE
    )
    return (
        QualityScorer.fit(
            features, offsets, label_model.posterior(votes), label_model.good_share
        ),
        label_model,
    )


def score_quality(
    docs: DataFrame, scorer: QualityScorer | None = None, min_score: float = 0.5
) -> DataFrame:
    """Add ``quality_score``, the probability of high quality, and ``kept``. Trains on ``docs`` if no scorer is given.

    Each row is scored on its full text, regardless of its id, so duplicate rows get the same score. A null text or
    one without words scores 0. The ``min_score`` threshold is inclusive.
    """
    passthrough = PassthroughColumns(docs, "text")
    scorer = scorer or train_quality_scorer(passthrough.rows)[0]
    scored = passthrough.rows.withColumn(
        "quality_score", make_text_udf(scorer.score, "double")("text")
    )
    return passthrough.restore(
        scored.withColumn("kept", col("quality_score") >= min_score),
        "quality_score",
        "kept",
    )


def drop_low_quality(
    docs: DataFrame, scorer: QualityScorer | None = None, min_score: float = 0.5
) -> DataFrame:
    """Return the rows with a quality score of at least ``min_score``, with their columns unchanged."""
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore(
        score_quality(passthrough.rows, scorer, min_score).where("kept")
    )
