import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    word_ngrams,
    split_words,
)
from tillstar.llm import parcels
from tillstar.llm.substrings import (
    DIFFERENCE_COVERS,
    DifferenceCover,
    remove_repeated_passages,
)


def brute_force_dedup(rows: list[tuple], window: int) -> Counter:
    first_seen = {}
    for doc_id, text, *_ in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in word_ngrams(text, window):
            first_seen.setdefault(ngram, doc_id)
    expected = Counter()
    for doc_id, text, *_ in rows:
        ngrams = [] if doc_id is None else word_ngrams(text, window)
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if first_seen[ngram] < doc_id
            for offset in range(window)
        }
        remaining_words = tuple(
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        )
        expected[
            doc_id, len(split_words(text)), len(removed_positions), remaining_words
        ] += 1
    return expected


def run_substring_dedup(docs, window: int) -> Counter:
    deduped_rows = remove_repeated_passages(docs, window).collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
        for row in deduped_rows
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_every_difference_is_covered(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


def test_longer_windows_hash_fewer_positions():
    assert [
        (DifferenceCover(window).period, DifferenceCover(window).anchor)
        for window in (2, 13, 50)
    ] == [(1, 2), (7, 7), (31, 20)]


@pytest.mark.parametrize("window", [13, 50])
def test_detects_passages_at_any_alignment_unless_shorter_than_window(spark, window):
    original_words = split_words(generate_text(100, 400))
    rows = [(10, " ".join(original_words))]
    for shift in range(70):
        passage = original_words[3 * shift : 3 * shift + window - 1 + shift % 3]
        rows.append(
            (
                11 + shift,
                f"{generate_text(200 + shift, shift)}\n{'  '.join(passage)}\t{generate_text(300 + shift, shift % 4)}",
            )
        )
    rows += EDGE_CASE_ROWS
    assert run_substring_dedup(documents(spark, rows), window) == brute_force_dedup(
        rows, window
    )


def test_removes_overlapping_repeats_with_small_vocabulary(spark):
    rng = random.Random(0)
    rows = [
        (rng.randrange(40), " ".join(rng.choices("ab", k=rng.randrange(90))))
        for _ in range(80)
    ]
    assert run_substring_dedup(
        documents(spark, rows, partitions=5), 9
    ) == brute_force_dedup(rows, 9)


def test_preserves_remaining_text_even_with_duplicate_ids(spark):
    session = spark.newSession()
    passage = generate_text(1, 13)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    later_texts = [
        f"One,\ttwo:\n{passage} \nthree\n",
        f"{passage} again {passage}",
        None,
    ]
    docs = documents(session, [(1, passage), *((2, text) for text in later_texts)])
    texts = {row.text for row in remove_repeated_passages(docs, 13).collect()}
    assert texts == {passage, "One,\ttwo:\nthree\n", "again ", None}


def test_texts_are_shuffled_once(spark, tmp_path):
    documents(
        spark, [(1, generate_text(1, 60)), (2, generate_text(1, 60))]
    ).write.parquet(str(tmp_path / "docs"))
    deduped_df = remove_repeated_passages(spark.read.parquet(str(tmp_path / "docs")))
    assert sorted(row.n_removed for row in deduped_df.collect()) == [0, 60]
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        sum("FileScan" in line and "text#" in line for line in plan.splitlines()) == 1
    )


def test_shuffle_batches_do_not_shrink_as_corpus_grows():
    records = np.sort(
        np.random.default_rng(0).integers(0, 2**64, 2**19, np.uint64)
    ).view([("hash", "<u8")])
    assert {
        len(parcels.BucketShuffle.for_size(records.dtype, size, 8).send(records))
        for size in (10**10, 10**13)
    } == {2048}


def test_sorts_hashes_that_differ_only_in_low_bits():
    hashes = np.array([2**63 + 1, 5, 2**63, 4, 5, 0], np.uint64)
    assert parcels.argsort_hashes(hashes).tolist() == [5, 3, 1, 4, 2, 0]


def test_multi_hop_shuffle_finds_all_repeated_passages(spark, monkeypatch):
    monkeypatch.setattr(parcels, "BITS_PER_HOP", 2)
    rows = [
        (100 + i, f"{generate_text(i, i)} {generate_text(i % 7, 20)}")
        for i in range(40)
    ] + EDGE_CASE_ROWS
    assert run_substring_dedup(
        documents(spark, rows, partitions=3), 13
    ) == brute_force_dedup(rows, 13)
