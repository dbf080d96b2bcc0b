"""Size-balanced sharding using a fixed set of virtual slots.

A document's slot is derived from its text hash and never changes. A small versioned map assigns slots to shards, so
rebalancing updates the map and moves only the documents in reassigned slots.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tillstar.functions.search import numeric_array_literal
from tillstar.llm.ordering import with_prefix_sum
from tillstar.llm.steps import PassthroughColumns, materialize_with_total
from tillstar.sources.files import Location

DEFAULT_NUM_SLOTS = 4096


def document_size() -> Column:
    """Return the size of ``text`` in UTF-8 bytes, plus one for a separator."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


def _with_size_and_hash(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"size": document_size(), "content": xxhash64("text")})


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard assignment.

    Identical texts share a slot, and therefore a shard, unless their duplicates alone would exceed a shard's size.
    ``scattered`` lists the hashes of these skewed texts (fewer than there are shards), which are salted with the id.
    """

    version: int
    shards: int
    shard_of_slot: list[int]
    scattered: list[int]

    @classmethod
    def load(
        cls, spark: SparkSession, map_dir: str, version: int | None = None
    ) -> SlotMap | None:
        """Load ``version`` (the latest by default) from ``map_dir``, or return None if it does not exist."""
        text = Location(spark, map_dir).read_last(
            "*.json" if version is None else f"{version:010}.json"
        )
        return cls(**json.loads(text)) if text else None

    def save(self, spark: SparkSession, map_dir: str) -> None:
        """Write this version to ``map_dir``. Existing versions are never overwritten."""
        Location(spark, f"{map_dir}/{self.version:010}.json").create(
            json.dumps(asdict(self)).encode()
        )

    def slot(self) -> Column:
        """Return a row's slot, computed from the ``doc_id`` and ``content`` (text hash) columns."""
        salt = when(col("content").isin(self.scattered), col("doc_id").cast("bigint"))
        return pmod(xxhash64("content", salt), lit(len(self.shard_of_slot))).cast("int")

    def rebalanced(
        self, slot_bytes: Sequence[int], num_shards: int, tolerance: float
    ) -> SlotMap:
        """Return the next version of the map, reassigning few slots, or ``self`` if nothing changes.

        Unassigned slots go to the least-loaded shard, largest slot first. Slots then move one at a time to the
        least-loaded shard from the most-loaded shard with a suitable slot, until the loads differ by at most
        ``tolerance`` times the mean.
        """
        slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(num_shards)]
        loads = [0] * num_shards
        assignments = list(self.shard_of_slot)

        def assign_slot(slot: int, shard: int) -> None:
            insort(slots_by_shard[shard], (slot_bytes[slot], slot))
            loads[shard] += slot_bytes[slot]
            assignments[slot] = shard

        def try_move_slot() -> bool:
            target, *sources = sorted(range(num_shards), key=loads.__getitem__)
            for source in reversed(sources):
                gap = loads[source] - loads[target]
                mid = bisect_left(slots_by_shard[source], (gap / 2,))
                candidates = [
                    entry
                    for entry in slots_by_shard[source][max(mid - 1, 0) : mid + 1]
                    if 0 < entry[0] < gap
                ]
                if candidates and gap > tolerance * sum(loads) / num_shards:
                    size, slot = min(
                        candidates, key=lambda entry: abs(2 * entry[0] - gap)
                    )
                    slots_by_shard[source].remove((size, slot))
                    loads[source] -= size
                    assign_slot(slot, target)
                    return True
            return False

        for slot in sorted(
            range(len(assignments)),
            key=lambda slot: (assignments[slot] >= num_shards, -slot_bytes[slot]),
        ):
            if assignments[slot] < num_shards:
                assign_slot(slot, assignments[slot])
            else:
                assign_slot(
                    slot,
                    loads.index(min(loads)) if slot_bytes[slot] else slot % num_shards,
                )
        while try_move_slot():
            pass
        unchanged = (num_shards, assignments) == (self.shards, self.shard_of_slot)
        return (
            self
            if unchanged
            else replace(
                self,
                version=self.version + 1,
                shards=num_shards,
                shard_of_slot=assignments,
            )
        )


def balance_shards(
    docs: DataFrame,
    map_dir: str,
    num_shards: int,
    num_slots: int = DEFAULT_NUM_SLOTS,
    tolerance: float = 0.01,
) -> SlotMap:
    """Rebalance the latest map in ``map_dir`` for ``docs`` and ``num_shards``, saving a new version if it changes.

    ``num_slots`` is fixed by the first call and should allow a few hundred slots per shard.
    """
    spark = docs.sparkSession
    current_map = SlotMap.load(spark, map_dir)
    num_slots = len(current_map.shard_of_slot) if current_map else num_slots
    if not 0 < num_shards <= num_slots:
        raise ValueError(f"The number of shards must be from 1 to {num_slots}")
    sizes_df, total_bytes = materialize_with_total(
        _with_size_and_hash(docs.select("doc_id", "text")).drop("text"), col("size")
    )
    if current_map is None:
        oversized_df = (
            sizes_df.groupBy("content")
            .agg(F.sum("size").alias("size"))
            .where(col("size") > total_bytes / num_shards)
        )
        current_map = SlotMap(
            0,
            0,
            [num_slots] * num_slots,
            sorted(row.content for row in oversized_df.collect()),
        )

    slot_bytes = dict(sizes_df.groupBy(current_map.slot()).agg(F.sum("size")).collect())
    balanced_map = current_map.rebalanced(
        [slot_bytes.get(slot, 0) for slot in range(num_slots)], num_shards, tolerance
    )
    if balanced_map is not current_map:
        balanced_map.save(spark, map_dir)
    return balanced_map


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``size``, ``virtual_slot`` and ``shard`` to every row, without a shuffle.

    Null and empty texts both have size 1. Duplicate rows go to the same shard, and null ids are allowed.
    Texts are never split, so shard sizes can differ by as much as their largest group of identical texts.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    slotted_df = _with_size_and_hash(passthrough.rows).withColumn(
        "virtual_slot", slot_map.slot()
    )
    sharded_df = slotted_df.withColumn(
        "shard",
        get(numeric_array_literal(slot_map.shard_of_slot), "virtual_slot").cast("int"),
    )
    return passthrough.restore(sharded_df, "size", "virtual_slot", "shard")


def with_shard_position(sharded_df: DataFrame) -> DataFrame:
    """Add each row's zero-based ``position`` in its shard, ordered by ``doc_id``. A shard need not fit in one task."""
    passthrough = PassthroughColumns(sharded_df, "doc_id", "shard")
    numbered_df = with_prefix_sum(
        passthrough.rows, "position", lit(1), ["doc_id"], within=["shard"]
    )
    return passthrough.restore(numbered_df, "position")


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write ``docs`` to the new directory ``path`` as evenly sized Parquet files, partitioned by shard."""
    assign_shards(docs, slot_map).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)
