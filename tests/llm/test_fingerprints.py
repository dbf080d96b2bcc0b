import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    jaccard,
    generate_text,
    shingles,
    split_words,
)
from tillstar.llm.fingerprints import (
    containment,
    fingerprint,
    merge_fingerprints,
    jaccard_similarity,
    with_fingerprints,
)


def make_fingerprints_df(spark, shingle_words: int = 5, **texts: str):
    df = spark.createDataFrame([texts])
    return df.select(
        *(fingerprint(name, shingle_words=shingle_words).alias(name) for name in texts)
    )


def test_unsampled_fingerprint_has_one_hash_per_shingle_on_edge_cases(spark):
    rows = with_fingerprints(documents(spark, EDGE_CASE_ROWS), fraction=1).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        len(row.fingerprint.split()) == len(shingles(row.text, 5)) for row in rows
    )
    assert len({(row.text, row.fingerprint) for row in rows}) == len(
        {row.text for row in rows}
    )


def test_containment_detects_short_excerpt_of_long_text(spark):
    book = generate_text(1, 40_000)
    fingerprints_df = make_fingerprints_df(
        spark,
        book=book,
        quote=" ".join(split_words(book)[30_000:30_150]).upper(),
        other=generate_text(2, 150),
    )
    row = fingerprints_df.select(
        containment("quote", "book"), containment("other", "book"), "book"
    ).first()
    assert row[:2] == (1, 0)
    assert len(row.book.split()) == pytest.approx(40_000 / 8, rel=0.05)


def test_fingerprint_similarity_approximates_exact_jaccard(spark):
    left = generate_text(1, 6000)
    right = f"{generate_text(1, 4000)} {generate_text(2, 2000)}"
    fingerprints_df = make_fingerprints_df(
        spark, one=left, other=right, word="word", blank=""
    )
    similarity_df = fingerprints_df.select(
        jaccard_similarity("one", "other"),
        jaccard_similarity("word", "blank"),
        jaccard_similarity("blank", "blank"),
    )
    assert similarity_df.first() == pytest.approx(
        (jaccard(shingles(left, 5), shingles(right, 5)), 0, 1), abs=0.05
    )


@pytest.mark.parametrize("lengths", [(300, 5000), (1, 1), (1, 300), (0, 2)])
def test_merged_fingerprints_match_fingerprint_of_concatenated_texts(spark, lengths):
    left = generate_text(1, lengths[0])
    right = generate_text(2, lengths[1])
    row = (
        make_fingerprints_df(spark, 1, one=left, other=right, both=f"{left} {right}")
        .select(merge_fingerprints("one", "other"), "both")
        .first()
    )
    assert row[0] == row[1]
