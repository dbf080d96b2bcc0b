"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Its result is materialized as Parquet, so losing an executor
recomputes at most one stage. Filtering runs first because it is cheapest, and deduplication runs before mixing so
that the only remaining duplicates come from intentional upsampling.

All stages accept null or empty texts, duplicate rows, empty tables and extra columns; see each operator for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillstar.llm.classifier import drop_low_quality
from tillstar.llm.mixing import mix_sources
from tillstar.llm.near_duplicates import drop_near_duplicates
from tillstar.llm.packing import pack_documents
from tillstar.llm.queries import SOURCE_WEIGHTS, read_table
from tillstar.llm.steps import PassthroughColumns, materialize_rows
from tillstar.llm.substrings import remove_repeated_passages
from tillstar.llm.tokens import Vocabulary


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``docs`` and drop documents that it rejects or that contain no words."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles, keeping the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and drop documents emptied as a result.

    ``n_chars`` is recomputed.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text", "n_chars")
    deduped_df = remove_repeated_passages(passthrough.rows, window=50).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    return passthrough.restore(
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Upsampled documents appear as duplicate rows."""
    return mix_sources(docs, SOURCE_WEIGHTS, total_share=1.0, max_repeats=3)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 1,024-token sequence."""
    return pack_documents(docs, Vocabulary(), capacity=1024)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sequence_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_rows(stage(spark, docs, sf_dir))
    return docs
