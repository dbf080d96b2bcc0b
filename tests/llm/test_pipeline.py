from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    token_ids,
    word_ngrams,
    with_conflicting_columns,
    split_words,
)
from tillstar.llm.queries import read_table
from tillstar.llm.steps import materialize_rows

COPY, NEAR_COPY, QUOTING, JUNK = range(10**12, 10**12 + 4)


def collect_stage_results(spark, docs) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize_rows(stage(spark, docs, ""))
    return results


@pytest.fixture(scope="module")
def planted(spark, sample_dir):
    """Run the pipeline on the sample plus four synthetic documents.

    These are an exact duplicate and a near-duplicate of a high-quality document, a document quoting it, and junk text.
    """
    docs = read_table(spark, sample_dir)
    high_quality_df = docs.join(
        read_table(spark, sample_dir, "labels").where("quality = 1"),
        "doc_id",
        "left_semi",
    )
    original_words, other_words = (
        split_words(row.text)
        for row in high_quality_df.where("n_chars > 2000").orderBy("doc_id").take(2)
    )
    synthetic_words = [
        original_words,
        [*original_words, "thanks"],
        [*other_words[::-1], *original_words[20:90]],
        ["#$%", "<|>", "&&&"] * 60,
    ]
    synthetic_df = documents(
        spark, zip((COPY, NEAR_COPY, QUOTING, JUNK), map(" ".join, synthetic_words))
    )
    return (
        collect_stage_results(
            spark, docs.unionByName(synthetic_df, allowMissingColumns=True)
        ),
        other_words,
    )


def test_junk_and_duplicates_are_dropped_at_expected_stages(planted):
    stages, _ = planted
    remaining_ids = [
        {row.doc_id for row in stages[name].where(f"doc_id >= {COPY}").collect()}
        for name in list(stages)[:2]
    ]
    assert remaining_ids == [{COPY, NEAR_COPY, QUOTING}, {QUOTING}]


def test_removes_quoted_passage_and_preserves_documents_without_repeats(planted):
    stages, other_words = planted
    deduped_by_id = {row.doc_id: row for row in stages["substring_dedup"].collect()}
    assert split_words(deduped_by_id[QUOTING].text) == other_words[
        ::-1
    ] and deduped_by_id[QUOTING].n_chars == len(deduped_by_id[QUOTING].text)
    seen = set()
    for row in stages["near_dedup"].orderBy("doc_id").collect():
        ngram_hashes = set(map(hash, word_ngrams(row.text, 50)))
        assert (
            row.doc_id in deduped_by_id and deduped_by_id[row.doc_id].text == row.text
        ) == seen.isdisjoint(ngram_hashes)
        seen |= ngram_hashes


def test_packs_every_token_in_mixture(planted):
    stages, expected = planted[0], Counter()
    for (doc_id, text), copies in collect_row_counts(
        stages["source_mixing"], "doc_id", "text"
    ).items():
        assert copies <= 3
        expected[doc_id] = copies * len(token_ids(text))
    assert (
        dict(stages["sequence_packing"].groupBy("doc_id").sum("length").collect())
        == expected
    )
    assert (
        stages["sequence_packing"].agg(F.max(col("offset") + col("length"))).first()[0]
        == 1024
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_passthrough_columns_on_edge_cases(
    spark, name, stage
):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    result_df = stage(spark, docs, "")
    assert result_df.dtypes == docs.dtypes
    assert {row[3:] for row in result_df.collect()} == {docs.first()[3:]}


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
