from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_text,
)
from tillstar.llm.sharding import (
    SlotMap,
    assign_shards,
    balance_shards,
    with_shard_position,
    write_shards,
)

ROWS = [(i, generate_text(i % 2500, 5 + i % 50)) for i in range(3000)]


def bytes_per_shard(sharded_df) -> list[int]:
    return [
        total for _, total in sorted(sharded_df.groupBy("shard").sum("size").collect())
    ]


def test_shards_are_balanced_with_contiguous_positions_and_colocated_duplicates(
    spark, tmp_path
):
    docs = documents(spark, ROWS)
    sharded_df = with_shard_position(
        assign_shards(docs, balance_shards(docs, str(tmp_path), 8))
    )
    sizes = bytes_per_shard(sharded_df)
    rows = sharded_df.orderBy("doc_id").collect()
    assert len(sizes) == 8 and max(sizes) <= 1.02 * min(sizes)
    assert (
        len({(row.text, row.shard) for row in rows})
        == len({row.text for row in rows})
        < len(rows)
    )
    for shard, count in Counter(row.shard for row in rows).items():
        assert [row.position for row in rows if row.shard == shard] == list(
            range(count)
        )


def test_adding_shard_updates_slot_map_and_moves_few_rows(spark, tmp_path):
    docs = documents(spark, ROWS)
    map_dir = str(tmp_path)
    initial_map = balance_shards(docs, map_dir, 8)
    assert balance_shards(docs, map_dir, 8) == initial_map
    resized_map = balance_shards(docs, map_dir, 9)
    assert (
        resized_map.version,
        SlotMap.load(spark, map_dir),
        SlotMap.load(spark, map_dir, 1),
    ) == (2, resized_map, initial_map)

    moved_rows = collect_row_counts(
        assign_shards(docs, resized_map), "doc_id", "shard"
    ) - collect_row_counts(assign_shards(docs, initial_map), "doc_id", "shard")
    sizes = bytes_per_shard(assign_shards(docs, resized_map))
    assert (
        moved_rows.total() <= len(ROWS) / 8
        and len(sizes) == 9
        and max(sizes) <= 1.02 * min(sizes)
    )


def test_heavily_duplicated_text_is_spread_across_shards(spark, tmp_path):
    docs = documents(
        spark,
        [*ROWS, *((doc_id, generate_text(0, 30)) for doc_id in range(5000, 6500))],
    )
    sizes = bytes_per_shard(assign_shards(docs, balance_shards(docs, str(tmp_path), 8)))
    assert max(sizes) <= 1.02 * min(sizes)


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS)
    write_shards(
        docs, balance_shards(docs, str(tmp_path / "maps"), 3), str(tmp_path / "shards")
    )
    actual = collect_row_counts(
        spark.read.parquet(str(tmp_path / "shards")), *docs.columns, "size"
    )
    assert actual == Counter(
        (*row, len((row[1] or "").encode()) + 1) for row in EDGE_CASE_ROWS
    )
    with pytest.raises(ValueError, match="shards"):
        balance_shards(docs, str(tmp_path / "maps"), 0)
