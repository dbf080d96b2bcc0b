from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_text,
    token_ids,
)
from tillstar.llm.packing import assemble_sequences, pack_documents
from tillstar.llm.patterns import best_fit_decreasing, plan_sequences
from tillstar.llm.tokens import Vocabulary

CAPACITY = 128
ROWS = [*((100 + i, generate_text(i, i % 90)) for i in range(400)), *EDGE_CASE_ROWS]


def assert_holds_exactly(plan: Counter, piece_counts: Counter, capacity: int) -> None:
    planned_counts = Counter()
    for pattern, repeats in plan.items():
        assert 0 < sum(pattern) <= capacity
        for length in pattern:
            planned_counts[length] += repeats
    assert planned_counts == piece_counts


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 10**9)))
def test_plan_assigns_each_piece_exactly_once(histogram):
    assert_holds_exactly(plan_sequences(Counter(histogram), 24), Counter(histogram), 24)


@pytest.mark.parametrize(
    "capacity, count", [(1024, 1000), (1024, 500_000), (4099, 200_000)]
)
def test_sequence_count_is_near_optimal(capacity, count):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(capacity / 3), 0.9, count).astype(int)
        % capacity
        + 1
    )
    piece_counts = Counter(lengths.tolist())
    plan = plan_sequences(piece_counts, capacity)
    assert_holds_exactly(plan, piece_counts, capacity)
    assert plan.total() <= 1.01 * lengths.sum() / capacity


def test_plan_uses_fewer_sequences_than_best_fit_decreasing():
    piece_counts = Counter({4: 600, 3: 1200})
    assert (
        plan_sequences(piece_counts, 10).total(),
        best_fit_decreasing(piece_counts, 10).total(),
    ) == (600, 700)


@pytest.fixture(scope="module")
def packed(spark):
    return pack_documents(documents(spark, ROWS), Vocabulary(), CAPACITY)


def test_only_long_documents_are_split_and_only_first_piece_is_partial(packed):
    expected = Counter()
    for doc_id, text, *_ in ROWS:
        ids = np.array(token_ids(text), "<u4")
        offsets = [0, *range((len(ids) - 1) % CAPACITY + 1, len(ids) + 1, CAPACITY)]
        expected.update(
            (doc_id, i, start, ids[start : offsets[i + 1]].tobytes())
            for i, start in enumerate(offsets[:-1])
        )
    assert collect_row_counts(packed, "doc_id", "piece", "start", "ids") == expected


def test_sequences_are_filled_without_gaps(packed):
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_id, pieces in groupby(
        packed.orderBy("sequence_id", "offset").collect(), lambda row: row.sequence_id
    ):
        offsets, lengths, ids = zip(
            *((row.offset, row.length, row.ids) for row in pieces)
        )
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= CAPACITY
        )
        assert sequences[sequence_id] == b"".join(ids)


def test_packing_is_independent_of_partitioning(spark, packed):
    assert collect_row_counts(
        pack_documents(
            documents(spark, ROWS[::-1], partitions=7), Vocabulary(), CAPACITY
        )
    ) == collect_row_counts(packed)
