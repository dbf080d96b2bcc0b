"""End-to-end tests of the corpus queries against reference SQL, empty tables and conflicting column names."""

from collections import Counter

import duckdb
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    with_conflicting_columns,
)
from tillstar.llm import queries

QUERIES_WITH_SQL = [
    "repeated_passages",
    "quality_verdicts",
    "url_verdicts",
    "near_duplicate_components",
]
DOCUMENT_QUERIES = [
    queries.repeated_passages,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.stored_tokens,
    queries.shard_assignments,
    queries.near_duplicate_components,
    queries.packed_pieces,
    queries.mixture_shares,
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in "documents", "pages":
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.get_reference_sql(name))
        assert collect_row_counts(
            getattr(queries, name)(spark, sample_dir), *expected.columns
        ) == Counter(expected.fetchall())


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpora")
    edge_case_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    edge_case_df.write.parquet(str(root / "odd" / "documents.parquet"))
    edge_case_df.limit(0).write.parquet(str(root / "empty" / "documents.parquet"))
    return root


@pytest.mark.parametrize("query", DOCUMENT_QUERIES)
def test_empty_table_returns_no_rows(spark, folders, query):
    assert query(spark, str(folders / "empty")).collect() == []


@pytest.mark.parametrize("query", DOCUMENT_QUERIES)
def test_returns_all_edge_case_documents_despite_conflicting_columns(
    spark, folders, query
):
    actual_ids = {row.doc_id for row in query(spark, str(folders / "odd")).collect()}
    assert actual_ids | {None} == {row[0] for row in EDGE_CASE_ROWS}
