"""Shuffle billions of small records as binary payloads, so that one Spark row holds hundreds of records.

A record's *bucket* is the leading bits of its ``hash`` field. A larger corpus needs more buckets, and splitting a block
across all of them would produce ever smaller payloads. Each shuffle (a *hop*) therefore partitions on at most
``BITS_PER_HOP`` additional bits, and further shuffles subdivide the buckets if more bits are needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.arrays import is_group_start

PAYLOAD_SCHEMA = "bucket bigint, parcel binary"
# Number of records sorted in memory at a time, on either side of the shuffle.
BLOCK_RECORDS = 2**19
BITS_PER_HOP = 11

Batches = Iterator[pa.RecordBatch]


def blocks(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate record arrays into blocks of about ``BLOCK_RECORDS`` records."""
    buffer, num_records = [], 0
    for array in arrays:
        buffer.append(array.view(np.uint8))
        num_records += len(array)
        if num_records >= BLOCK_RECORDS:
            block = np.concatenate(buffer).view(array.dtype)
            buffer = []
            num_records = 0
            yield block
    if num_records:
        yield np.concatenate(buffer).view(array.dtype)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of hashes, made several times faster by packing indices into their low bits."""
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def _group_by_bucket(batches: Batches) -> Iterator[tuple[int, Iterator[bytes]]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["parcel"])
    )
    return (
        (bucket, (payload.as_py() for _, payload in group))
        for bucket, group in groupby(rows, itemgetter(0))
    )


def _shuffle_by_bucket(payloads: DataFrame) -> DataFrame:
    return payloads.repartition("bucket").sortWithinPartitions("bucket")


@dataclass(frozen=True)
class BucketShuffle:
    """A multi-stage shuffle that hash-partitions records of one ``dtype`` into ``2**bits`` buckets."""

    dtype: np.dtype
    bits: int
    bits_per_hop: int

    @classmethod
    def for_size(
        cls, dtype: np.dtype, num_records: int, num_tasks: int
    ) -> BucketShuffle:
        """Create a shuffle with at most one block per bucket and enough buckets to keep ``num_tasks`` tasks busy."""
        return cls(
            dtype,
            max(num_records // BLOCK_RECORDS, 2 * num_tasks).bit_length(),
            BITS_PER_HOP,
        )

    def send(self, records: np.ndarray, partitioned_bits: int = 0) -> pa.RecordBatch:
        """Serialize one payload per bucket of the next hop. ``records`` must be non-empty and sorted by hash."""
        bits = min(partitioned_bits + self.bits_per_hop, self.bits)
        buckets = (records["hash"] >> np.uint64(64 - bits)).view(np.int64)
        planes = self._planes(records)
        starts = np.flatnonzero(is_group_start(buckets)).tolist()
        payloads = [
            planes[:, start:stop].copy().tobytes()
            for start, stop in zip(starts, [*starts[1:], None])
        ]
        return pa.record_batch({"bucket": buckets[starts], "parcel": payloads})

    def send_along(self, records: np.ndarray) -> pa.RecordBatch:
        """Serialize records that do not need co-locating as a single payload with a negative bucket id."""
        payload = self._planes(records).copy().tobytes()
        return pa.record_batch({"bucket": [-1 - crc32(payload)], "parcel": [payload]})

    def deliver(
        self,
        payloads: DataFrame,
        process_buckets: Callable[[Iterator[tuple[int, np.ndarray]]], Batches],
        schema: str,
    ) -> DataFrame:
        """Shuffle the payloads and call ``process_buckets`` on each partition's buckets, each with all its records."""

        def process_partition(batches: Batches) -> Batches:
            return process_buckets(
                (bucket, self._unpack(bucket_payloads))
                for bucket, bucket_payloads in _group_by_bucket(batches)
            )

        for partitioned_bits in range(self.bits_per_hop, self.bits, self.bits_per_hop):
            payloads = _shuffle_by_bucket(payloads).mapInArrow(
                partial(self._relay, partitioned_bits), PAYLOAD_SCHEMA
            )
        return _shuffle_by_bucket(payloads).mapInArrow(process_partition, schema)

    def _relay(self, partitioned_bits: int, batches: Batches) -> Batches:
        for bucket, payloads in _group_by_bucket(batches):
            for block in blocks(self._unpack([payload]) for payload in payloads):
                if bucket < 0:
                    yield self.send_along(block)
                else:
                    yield self.send(
                        block.take(argsort_hashes(block["hash"])), partitioned_bits
                    )

    def _planes(self, records: np.ndarray) -> np.ndarray:
        """Transpose records into byte planes, so that ids and positions compress to a few bytes in the shuffle.

        Returns a view, on which ``tobytes`` is several times slower than on a copy.
        """
        return records.view(np.uint8).reshape(-1, self.dtype.itemsize).T

    def _unpack(self, payloads: Iterable[bytes]) -> np.ndarray:
        payload_planes = (
            np.frombuffer(payload, np.uint8).reshape(self.dtype.itemsize, -1)
            for payload in payloads
        )
        return np.frombuffer(
            b"".join(planes.T.copy().tobytes() for planes in payload_planes), self.dtype
        )
