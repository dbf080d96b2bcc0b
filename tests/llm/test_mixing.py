import math
from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, collect_row_counts, documents, split_words
from tillstar.llm.mixing import mix_sources, plan_mixture

SOURCES = ["Z"] + ["a"] * 60 + ["b"] * 30 + ["é"] * 8 + [None] * 11
ROWS = [(i, "word " * (1 + i // 110 * 7 % 50), SOURCES[i % 110]) for i in range(2200)]


@pytest.fixture(scope="module")
def planned(spark):
    return plan_mixture(documents(spark, ROWS), (5, 2, 1)).collect()


def test_redistributes_excess_until_no_source_exceeds_cap(planned):
    unit = sum(row.size for row in planned) / 110
    # In code point order the weights are 5, 2, 1, 5, 2. "Z" is capped at 3 units and "é" at 24; redistributing
    # their excess brings the null source to its cap too.
    expected = {"Z": 3, "é": 24, None: 33, "a": 50 * 2 / 3, "b": 50 / 3}
    assert {row.source: row.target / unit for row in planned} == pytest.approx(expected)


def test_each_source_is_within_one_document_of_target(planned):
    for source in set(SOURCES):
        source_rows = [row for row in planned if row.source == source]
        rate = source_rows[0].target / source_rows[0].source_size
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(
            sum(row.size * row.copies for row in source_rows) - source_rows[0].target
        ) < max(row.size for row in source_rows)


def test_mixture_depends_on_seed_but_not_partitioning(spark, planned):
    docs = documents(spark, ROWS[::-1], partitions=7)
    expected = +Counter({(row.doc_id,): row.copies for row in planned})
    assert collect_row_counts(mix_sources(docs, (5, 2, 1)), "doc_id") == expected
    assert (
        collect_row_counts(mix_sources(docs, (5, 2, 1), seed=1), "doc_id") != expected
    )


def test_named_weights_on_edge_cases(spark):
    rows = plan_mixture(
        documents(spark, EDGE_CASE_ROWS), {"web": 1, None: 1}, max_repeats=2
    ).collect()
    expected = Counter(
        (doc_id, len(split_words(text)), 2 * (source in ("web", None)))
        for doc_id, text, source in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.size, row.copies) for row in rows) == expected


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mixture(documents(spark, []), [1, -1])
