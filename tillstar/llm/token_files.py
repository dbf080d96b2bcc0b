"""Read and write token ids as ORC files, with one row per document in ascending ``doc_id`` order.

ORC stores the ids with integer run-length encoding in stripes, which tasks can read in parallel.
Each stripe has a row index and Bloom filters on the document ids, so a lookup decodes only the few rows
that may contain the requested documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.llm.arrays import to_lists
from tillstar.llm.ordering import with_prefix_sum
from tillstar.llm.tokens import TOKEN_SLICE_BYTES, Vocabulary
from tillstar.llm.workers import map_text_slices, ship_library

SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"
ORC_WRITE_OPTIONS = {
    "compression": "zstd",
    # Format version 0.12 uses the more compact RLE v2 encoding.
    "orc.write.format": "0.12",
    "orc.stripe.size": str(16 * 2**20),
    "orc.rows.between.memory.checks": "1000",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    write_options: Mapping[str, str] = ORC_WRITE_OPTIONS,
) -> None:
    """Tokenize ``docs`` and write them to the new directory ``path``. File name order matches ``doc_id`` order.

    Texts are never truncated, and null or empty text yields only the end-of-document id. Every row is written: null
    ids sort first, and duplicate ids are ordered by text. Other columns are dropped.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = vocabulary.encode(batch["text"])
        id_lists = to_lists(ids.view(np.int32), offsets)
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets), "ids": id_lists}
        )

    texts_df = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), col("text").alias("text")
    )
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    map_text_slices(
        sorted_df, partial(map, tokenize_batch), SCHEMA, TOKEN_SLICE_BYTES
    ).write.options(**write_options).orc(path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``n_tokens`` and ``ids`` for all stored documents, or only for ``doc_ids`` if given."""
    tokens_df = spark.read.schema(SCHEMA).orc(path)
    return (
        tokens_df if doc_ids is None else tokens_df.where(col("doc_id").isin(*doc_ids))
    )


def _compute_checksums(batch: pa.RecordBatch) -> pa.RecordBatch:
    ids = batch["ids"].values.to_numpy()
    offsets = batch["ids"].offsets.to_numpy()
    checksums = pa.array(
        [zlib.crc32(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])],
        pa.int64(),
    )
    return batch.drop_columns("ids").append_column("ids_crc32", checksums)


def build_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Scan all token ids and return each document's global ``start`` offset, ``n_tokens`` and ``ids_crc32``.

    The checksum is computed over the ids as little-endian 32-bit integers. Rows with the same ``doc_id`` are assigned
    offsets in order of length, then checksum.
    """
    ship_library(spark)
    tokens_df = read_token_files(spark, path)
    checksums_df = tokens_df.mapInArrow(
        partial(map, _compute_checksums),
        "doc_id bigint, n_tokens bigint, ids_crc32 bigint",
    )
    index_df = with_prefix_sum(
        checksums_df, "start", col("n_tokens"), checksums_df.columns, outline=tokens_df
    )
    return index_df.select("doc_id", "start", "n_tokens", "ids_crc32")
