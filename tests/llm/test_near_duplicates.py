import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    shingles,
    split_words,
)
from tillstar.llm import near_duplicates
from tillstar.llm.arrays import scramble
from tillstar.llm.groups import GroupStats, connected_components
from tillstar.llm.near_duplicates import find_near_duplicate_groups
from tillstar.llm.setsketch import JointEstimate, merge_sketches, build_sketches


def sketch_range(start: int, stop: int) -> np.ndarray:
    return build_sketches(
        scramble(np.arange(start, stop)), np.array([0, stop - start])
    )[0]


def brute_force_groups(rows: list[tuple], shingle_words: int) -> dict[int, tuple]:
    shingle_sets = [
        (row[0], shingles(row[1], shingle_words)) for row in rows if row[0] is not None
    ]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    sizes = {
        doc_id: len(shingle_set)
        for doc_id, shingle_set in sorted(shingle_sets, key=lambda entry: len(entry[1]))
    }
    return {
        doc_id: (sizes[doc_id], min(members), min(members) == doc_id)
        for doc_id, members in groups.items()
    }


def run_near_dedup(spark, rows: list[tuple], shingle_words: int) -> dict[int, tuple]:
    result_rows = find_near_duplicate_groups(
        documents(spark, rows), shingle_words
    ).collect()
    assert len(result_rows) == len({row.doc_id for row in result_rows})
    return {
        row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in result_rows
    }


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = split_words(text)
    rng = random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def test_merged_sketches_match_sketch_of_union():
    assert (
        merge_sketches(sketch_range(1, 700), sketch_range(400, 2000))
        == sketch_range(1, 2000)
    ).all()


@pytest.mark.parametrize(
    "first, stop", [(1, 1001), (101, 1101), (501, 1501), (1, 4001), (2001, 3001)]
)
def test_maximum_likelihood_similarity_approximates_exact_jaccard(first, stop):
    expected = max(1001 - first, 0) / len({*range(1, 1001), *range(first, stop)})
    estimate = JointEstimate(
        sketch_range(1, 1001),
        1000,
        sketch_range(first, stop)[None],
        np.array([stop - first]),
    )
    assert estimate.similarity()[0] == pytest.approx(expected, abs=0.08)
    assert estimate.may_reach(0.8)[0] == (expected >= 0.8)


def test_groups_match_brute_force(spark):
    words = split_words(generate_text(50, 600))
    rows = [
        (100 + step, " ".join(words[15 * step : 15 * step + 200])) for step in range(20)
    ]
    rows += [
        (
            200 + seed,
            apply_random_edits(generate_text(60 + seed % 8, 150), seed % 7, seed),
        )
        for seed in range(56)
    ]
    # Sharing 40 of 50 shingles is exactly at the threshold; 39 of 50 is below it.
    rows += [
        (300, generate_text(70, 53)),
        (301, generate_text(70, 43)),
        (302, generate_text(71, 53)),
        (303, generate_text(71, 42)),
    ]
    rows += [
        (400, "Two words"),
        (401, "two\nWORDS "),
        (402, "two words more"),
        (403, "É"),
        (404, "é"),
        *EDGE_CASE_ROWS,
    ]
    actual = run_near_dedup(spark, rows, 4)
    assert actual == brute_force_groups(rows, 4)
    assert [actual[doc_id][1] for doc_id in (119, 301, 303, 401, 404)] == [
        100,
        300,
        303,
        400,
        404,
    ]


def test_group_spanning_many_blocks_loses_no_matches(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "BLOCK_LOAD", 10 * near_duplicates.DOCUMENT_LOAD
    )
    base = generate_text(1, 200)
    variants = [apply_random_edits(base, seed % 8, seed) for seed in range(60)]
    rows = list(
        enumerate(
            [
                *variants,
                *(
                    apply_random_edits(text, 1, 100 + i)
                    for i, text in enumerate(variants)
                ),
                *[base] * 80,
            ]
        )
    )
    assert run_near_dedup(spark, rows, 5) == brute_force_groups(rows, 5)


def test_templated_texts_avoid_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "BLOCK_LOAD", 10 * near_duplicates.DOCUMENT_LOAD
    )
    original_compare = near_duplicates._compare
    assignment_counts = []

    def compare_spy(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    rows = [
        (
            page,
            " ".join([generate_text(1, 200), *(f"own{page}x{i}" for i in range(30))]),
        )
        for page in range(300)
    ]
    rows.append((300, f"{rows[7][1]} and some more"))
    actual = run_near_dedup(spark, rows, 5)
    assert actual == brute_force_groups(rows, 5)
    assert [doc_id for doc_id, (*_, is_kept) in actual.items() if not is_kept] == [300]
    assert assignment_counts[1] < 4 * assignment_counts[0]


def test_unshared_shingles_prune_candidates_only_beyond_bounds(spark):
    def encode_shingles(n_unshared: int, size: int) -> bytes:
        return np.append(
            np.arange(size - n_unshared),
            1000 * (n_unshared + size) + np.arange(n_unshared),
        ).tobytes()

    doc_specs = [
        (0, 0, 40),
        (1, 5, 45),
        (2, 6, 46),
        (3, 10, 50),
        (4, 11, 51),
        (5, 30, 40),
        (5, 1, 41),
    ]
    shingles_df = spark.createDataFrame(
        [(doc_id, encode_shingles(*spec)) for doc_id, *spec in doc_specs],
        "doc_id bigint, shingles binary",
    )
    actual = dict(
        near_duplicates._find_linkable_documents(shingles_df, Fraction(4, 5)).collect()
    )
    assert actual == {0: True, 1: True, 2: False, 3: False, 5: True}


def test_shared_id_links_exact_and_near_duplicates(spark):
    duplicate_text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (1, duplicate_text),
        (5, duplicate_text),
        (5, duplicate_text),
        (5, other_text),
        (7, apply_random_edits(other_text, 1, 0)),
        (8, ""),
        (9, ""),
    ]
    actual = run_near_dedup(spark, rows, 5)
    assert actual == brute_force_groups(rows, 5)
    assert [actual[doc_id][1] for doc_id in (5, 7, 9)] == [1, 1, 9]


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(30), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 50),
    ]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "one bigint, other bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 30), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )


def test_skewed_join_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    partition_counts = (
        GroupStats.of(df, "key")
        .join(df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 9000
    assert max(row["count"] for row in partition_counts) < 2250


def test_rejects_threshold_too_low_for_lsh_bands(spark):
    with pytest.raises(ValueError, match="similarities"):
        find_near_duplicate_groups(documents(spark, []), threshold=0.3)
