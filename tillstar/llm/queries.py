"""Queries that run each operator on a corpus folder and return a compact result for auditing or comparison.

A corpus folder contains ``documents.parquet`` (doc_id, text, source) and ``pages.parquet`` (page_id, url).
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    trim,
    when,
)

from tillstar.llm.classifier import score_quality
from tillstar.llm.mixing import plan_mixture
from tillstar.llm.near_duplicates import find_near_duplicate_groups
from tillstar.llm.packing import pack_documents
from tillstar.llm.rules import apply_quality_rules
from tillstar.llm.sharding import assign_shards, balance_shards, with_shard_position
from tillstar.llm.steps import materialize_rows
from tillstar.llm.substrings import remove_repeated_passages
from tillstar.llm.token_files import build_token_index, write_token_files
from tillstar.llm.tokens import Vocabulary
from tillstar.llm.urls import ALLOW, BLOCK, UrlRule, apply_url_rules
from tillstar.llm.words import WHITESPACE_PATTERN
from tillstar.session import scratch_path

NUM_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
SITE_RULES = (
    UrlRule.site(ALLOW, "com"),
    UrlRule.site(BLOCK, "example.com", "/en/"),
    UrlRule.site(ALLOW, "www.example.com", "/en/"),
    UrlRule.site(BLOCK, "net", "/es/"),
    UrlRule.site(BLOCK, "net", "/fr/"),
)
# Gambling, adult and spam keywords that block a URL when no site rule matches it.
BLOCKED_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the query ``name``, which runs over the same tables."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents, and return word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder).select("doc_id", "text"), window=13
    )
    normalized_text = trim(
        regexp_replace(
            coalesce("text", lit("")), rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and ``kept`` flag from a classifier trained on the corpus itself."""
    return score_quality(read_table(spark, folder)).select(
        "doc_id", "quality_score", "kept"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main metrics, whether it is too short or repetitive, and whether it passes all rules."""
    return apply_quality_rules(read_table(spark, folder)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed, array('n_words', 'repeated_word_share')) AS base_failed",
        "kept",
        "array_join(failed, ',') AS failed_rules",
    )


def stored_tokens(
    spark: SparkSession, folder: str, path: str | None = None
) -> DataFrame:
    """Write all documents' token ids to ORC files at ``path``, then read them back to build a per-document index."""
    path = path or scratch_path(spark, "tokens")
    write_token_files(read_table(spark, folder), path, Vocabulary())
    return build_token_index(spark, path)


def shard_assignments(
    spark: SparkSession, folder: str, maps: str | None = None
) -> DataFrame:
    """Assign each document to one of eight shards balanced by byte size, with its position in the shard as ``slot``.

    The slot map is stored in the ``maps`` folder. Balancing by bytes gives no guarantees about assignments when the
    shard count grows, so ``grown_shard`` is null.
    """
    docs = read_table(spark, folder)
    sharded = assign_shards(
        docs, balance_shards(docs, maps or scratch_path(spark, "slot-maps"), NUM_SHARDS)
    )
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    return with_shard_position(
        materialize_rows(
            sharded.select("doc_id", "size", checksum, "shard", "virtual_slot")
        )
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's verdict with its best-matching site ``rule``, falling back to a keyword ``pattern``."""
    keyword_rules = [UrlRule.pattern(BLOCK, f"^{word}^") for word in BLOCKED_WORDS]
    verdicts = apply_url_rules(
        read_table(spark, folder, "pages"), [*SITE_RULES, *keyword_rules]
    )
    is_site_rule = col("rule").isin([rule.name for rule in SITE_RULES])
    rule = when(is_site_rule, col("rule"))
    pattern = when(~is_site_rule, col("rule"))
    return verdicts.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component, using four-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(
        read_table(spark, folder), shingle_words=4, threshold=0.8
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token sequences and a checksum of its token ids."""
    return pack_documents(read_table(spark, folder), Vocabulary(), capacity=1024).drop(
        "ids"
    )


def mixture_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a mixture the same size as the corpus."""
    planned = plan_mixture(
        read_table(spark, folder), SOURCE_WEIGHTS, total_share=1.0, max_repeats=3
    )
    return planned.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )
