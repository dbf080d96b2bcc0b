from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words
from tillstar.llm.classifier import QualityScorer, score_quality, train_quality_scorer
from tillstar.llm.queries import read_table
from tillstar.llm.weak_labels import ABSTAIN, GOOD, JUNK, LabelModel


@pytest.fixture(scope="module")
def labelled(spark, sample_dir):
    return read_table(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )


@pytest.fixture(scope="module")
def scorer(spark, sample_dir, labelled):
    held_out_df = labelled.where("doc_id % 2 = 0").select("text")
    return train_quality_scorer(
        read_table(spark, sample_dir).join(held_out_df, "text", "left_anti")
    )[0]


def test_label_model_recovers_accuracies_from_votes():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, GOOD, JUNK)
    votes = np.where(rng.random((40_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = LabelModel.fit(Counter(map(tuple, votes.tolist())), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good == pytest.approx(accuracies, abs=0.02)
    assert model.on_junk == pytest.approx(accuracies, abs=0.02)


def test_accuracy_on_held_out_documents(labelled, scorer):
    predictions = (
        score_quality(labelled.where("doc_id % 2 = 0"), scorer)
        .select("quality", "kept")
        .collect()
    )
    confusion = Counter(map(tuple, predictions))
    assert confusion[1, True] >= 0.97 * (confusion[1, True] + confusion[1, False])
    assert confusion[0, False] >= 0.8 * (confusion[0, True] + confusion[0, False]) > 0


def test_score_depends_only_on_row_text(spark, scorer):
    scored = score_quality(documents(spark, EDGE_CASE_ROWS), scorer).collect()
    assert len(scored) == len(EDGE_CASE_ROWS)
    for row in scored:
        assert row.quality_score == pytest.approx(
            scorer.score(pa.array([row.text], pa.string()))[0].as_py()
        )
        assert split_words(row.text) or (row.quality_score, row.kept) == (0, False)


def test_training_is_independent_of_partitioning_and_duplicates(spark, sample_dir):
    docs = read_table(spark, sample_dir)
    expected, _ = train_quality_scorer(docs, training_documents=200)
    actual, _ = train_quality_scorer(
        docs.union(docs.where("doc_id % 3 = 0")).repartition(5), training_documents=200
    )
    assert (expected.weights == actual.weights).all()


def test_scorer_save_load_round_trip(spark, scorer, tmp_path):
    scorer.save(spark, str(tmp_path / "scorer.json"))
    loaded = QualityScorer.load(spark, str(tmp_path / "scorer.json"))
    assert loaded.bias == scorer.bias and (loaded.weights == scorer.weights).all()
