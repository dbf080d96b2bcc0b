"""Warehouse tables stored as plain Parquet with atomic commits.

Overwriting Parquet in place loses the table if the job fails, and cannot work when the new rows are
derived from the existing ones. Instead, each write goes to a new directory and then commits a small
versioned manifest listing the table's directories. Progress markers are committed in the same manifest
as the data they describe, which makes an interrupted job safe to retry.

A table with an integer key is range-partitioned, so lookups read and upserts rewrite only the ranges
containing their keys. A range boundary (see ``cuts``) is any key whose hash is a multiple of ``KEYS_PER_RANGE``.
This works for both dense and sparse keys, and new keys add boundaries as the table grows.

A per-table lock serializes writes within an application, but only one application may write to a table at a time.
Data files are never deleted; see ``Table.unused_folders``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from threading import RLock
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillstar.functions.casts import literal
from tillstar.functions.search import count_below
from tillstar.operators.changes import BEFORE, CHANGE, apply_changes, merge_changes
from tillstar.operators.cleanse import LOADED_AT, loaded_after
from tillstar.operators.frames import project
from tillstar.operators.joins import null_safe_join
from tillstar.session import scratch_path
from tillstar.sources.files import Location

LAYERS = ("bronze", "silver", "gold", "audit")
# Average number of keys per range, which gives ranges of a few hundred megabytes.
KEYS_PER_RANGE = 2**22
# A range that must be sorted by key is split across tasks into hash buckets of roughly this many keys.
KEYS_PER_SLICE = 2**18

_RANGE, _SLICE = "_range", "_slice"
_CODEC = "spark.sql.parquet.compression.codec"
_MIN_KEY = -(2**63)
_locks: dict[str, AbstractContextManager] = {}


class MissingTable(LookupError):
    """Raised when reading a table that has no committed writes."""


def _range_key(df: DataFrame, key: str | None) -> str:
    """Return the SQL expression for the range partition key. Null and non-integer keys fall in the first range."""
    return f"bigint({key if dict(df.dtypes).get(key) in ('bigint', 'int') else 'NULL'})"


def _range_boundary_expr(df: DataFrame, key: str | None) -> str:
    key_expr = _range_key(df, key)
    return f"if(xxhash64({key_expr}) % {KEYS_PER_RANGE} = 0, {key_expr}, NULL)"


def find_range_boundaries(df: DataFrame, key: str) -> list[int]:
    """Return the sorted range boundaries in ``df``, scanning only the key column."""
    return sorted(
        project(df, f"collect_set({_range_boundary_expr(df, key)})").first()[0]
    )


def _with_range_id(df: DataFrame, key: str | None, cuts: Sequence[int]) -> DataFrame:
    return df.withColumn(
        _RANGE, count_below(cuts, expr(_range_key(df, key))) if cuts else lit(0)
    )


def repartition_for_write(
    df: DataFrame, key: str | None, cuts: Sequence[int], partition_by: Sequence[str]
) -> DataFrame:
    """Rebalance by output partition. Keep the added range column to write with ``cuts`` without another shuffle."""
    ranged_df = _with_range_id(df, key, cuts)
    partition_cols = [*([_RANGE] if cuts else []), *partition_by]
    return ranged_df.hint("rebalance", *partition_cols) if partition_cols else ranged_df


def arrange_by_key(df: DataFrame, key: Sequence[str], cuts: Sequence[int]) -> DataFrame:
    """Repartition by key range and hash bucket, co-locating rows with the same ``key`` in a single shuffle.

    No further shuffle is needed to group by the added columns and ``key``, or to write with the same ``cuts``.
    """
    num_buckets = max(KEYS_PER_RANGE // KEYS_PER_SLICE, 1)
    bucketed_df = _with_range_id(df, key[0], cuts).withColumn(
        _SLICE, pmod(xxhash64(*key), lit(num_buckets))
    )
    return bucketed_df.repartition(_RANGE, _SLICE)


class _RangePartition(NamedTuple):
    """A directory of keys between ``after`` and the next partition's bound, loaded no later than ``newest_load``."""

    after: int
    folder: str
    newest_load: str | None


@dataclass
class _Manifest:
    version: int = 0
    schema: dict = field(default_factory=dict)
    parts: list[_RangePartition] = field(default_factory=list)
    ranged_by: str | None = None
    cuts: list[int] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    last_upsert: str | None = None
    marks: dict[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.parts = [_RangePartition(*part) for part in self.parts]

    def parts_with(self, keys_df: DataFrame) -> list[_RangePartition]:
        """Return the range partitions that may contain any key in ``keys_df``."""
        if len(self.parts) < 2 or self.ranged_by not in keys_df.columns:
            return self.parts
        part_index = count_below(
            [part.after for part in self.parts[1:]],
            expr(_range_key(keys_df, self.ranged_by)),
        )
        return [
            self.parts[row[0]]
            for row in keys_df.select(part_index).distinct().collect()
        ]


@dataclass(frozen=True)
class Table:
    """A Parquet table tracked by versioned manifests.

    Every write returns its input row count and accepts two kinds of progress markers. ``high_water``
    names a column whose maximum across all writes is stored as a string under the column's name.
    Additional keyword arguments are stored in the manifest as is.
    """

    spark: SparkSession
    path: str

    @property
    def lock(self) -> AbstractContextManager:
        """The reentrant lock held during each write. Acquire it to make a read-modify-write thread-safe."""
        return _locks.setdefault(self.path, RLock())

    def exists(self) -> bool:
        return self._manifest().version > 0

    def marks(self) -> dict[str, object]:
        return self._manifest().marks

    def cuts(self) -> list[int]:
        """Return the range boundaries among the keys written so far."""
        return self._manifest().cuts

    def pieces(self) -> int:
        """Return the number of data directories that a full table scan reads."""
        return len(self._manifest().parts)

    def read(self) -> DataFrame:
        """Read the current snapshot as a plain Parquet scan. Later writes do not affect the DataFrame."""
        manifest = self._stored()
        return self._scan(manifest, manifest.parts)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return a null-safe semi join with ``keys_df`` on all its columns, reading only the relevant key ranges."""
        manifest = self._stored()
        return null_safe_join(
            self._scan(manifest, manifest.parts_with(keys_df)),
            keys_df,
            keys_df.columns,
            "left_semi",
        )

    def loaded_after(self, watermark: str | None) -> DataFrame:
        """Return rows loaded after ``watermark``, pruning partitions that were written before those loads."""
        manifest = self._stored()
        parts = [
            part
            for part in manifest.parts
            if not (watermark and part.newest_load) or part.newest_load > watermark
        ]
        return self._scan(manifest, parts).where(loaded_after(watermark))

    def last_changes(self) -> DataFrame:
        """Return the change set of the latest ``upsert``."""
        manifest = self._manifest()
        if not manifest.last_upsert:
            raise MissingTable(f"No changes are stored at {self.path}")
        return self._changes(manifest)

    def as_query(self) -> str:
        """Return a SQL query that reads the current snapshot directly from its Parquet files."""
        manifest = self._stored()
        df = self.read()
        root = unquote(Location(self.spark, self.path).uri)
        if not df.inputFiles():
            return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {name}' for name, dtype in df.dtypes)} LIMIT 0"
        columns = ", ".join(
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in df.dtypes
        )
        folders = ",".join(part.folder for part in manifest.parts)
        return f"SELECT {columns} FROM parquet.`{root}/{{{folders}}}` WITH (basePath = '{root}')"

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        key: str | None = None,
        cuts: Sequence[int] = (),
        expected_rows: int | None = None,
        high_water: str | None = None,
        **marks: object,
    ) -> int:
        """Overwrite the table with ``df``. Raise without committing if the row count differs from ``expected_rows``.

        Rows are range-partitioned at ``cuts``, ideally the boundaries of the table that ``key`` comes from.
        New boundaries found in the data take effect when their range is next rewritten.
        """
        with self._editing(marks) as manifest:
            manifest.schema, manifest.partition_by = df.drop(
                _RANGE, _SLICE
            ).schema.jsonValue(), list(partition_by)
            manifest.ranged_by, manifest.cuts, manifest.last_upsert = (
                key,
                list(cuts),
                None,
            )
            manifest.parts, row_count = self._write_parts(df, manifest, high_water)
            if expected_rows not in (None, row_count):
                raise ValueError(
                    f"Expected {expected_rows} rows for {self.path}, but {row_count} arrived"
                )
        return row_count

    def append(
        self, df: DataFrame, high_water: str | None = None, **marks: object
    ) -> int:
        """Append ``df`` without deduplicating by key, creating the table if it does not exist."""
        with self._editing(marks) as manifest:
            self._agree_on_columns(manifest, df)
            manifest.ranged_by, manifest.cuts = None, []
            parts, row_count = self._write_parts(df, manifest, high_water)
            manifest.parts += parts
        return row_count

    def upsert(
        self,
        changes: DataFrame,
        key: Sequence[str],
        high_water: str | None = None,
        **marks: object,
    ) -> int:
        """Upsert plain rows or a change set, which must be unique on ``key``. Range-partition by ``key[0]``."""
        with self._editing(marks) as manifest:
            self._agree_on_columns(manifest, changes.drop(CHANGE, BEFORE))
            same_range_key = manifest.ranged_by == key[0]
            manifest.ranged_by, manifest.cuts = key[0], (
                manifest.cuts if same_range_key else []
            )
            manifest.last_upsert = _new_folder_name()
            row_count = self._write(changes, manifest, manifest.last_upsert, high_water)
            if row_count or not same_range_key:
                changes = self._changes(manifest)
                affected_parts = (
                    manifest.parts_with(changes) if same_range_key else manifest.parts
                )
                existing_df = self._scan(manifest, affected_parts)
                # Hash bucketing a table with partition columns would write one file per bucket per partition.
                if manifest.cuts and not manifest.partition_by:
                    merged_df = merge_changes(
                        existing_df,
                        changes,
                        key,
                        partial(arrange_by_key, cuts=manifest.cuts),
                    )
                else:
                    merged_df = apply_changes(existing_df, changes, key)
                rewritten_parts, _ = self._write_parts(merged_df, manifest)
                manifest.parts = sorted(
                    {*manifest.parts, *rewritten_parts}.difference(affected_parts)
                )
        return row_count

    def mark(self, **marks: object) -> None:
        """Commit progress markers without changing any data."""
        with self._editing(marks):
            pass

    def compact(self) -> int:
        """Rewrite the table to merge small files from repeated appends, preserving its rows and progress markers."""
        with self.lock:
            manifest = self._stored()
            return self.replace(
                self.read(), manifest.partition_by, manifest.ranged_by, manifest.cuts
            )

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories, which are safe to delete once no job reads or writes the table."""
        manifest = self._manifest()
        active_dirs = {part.folder for part in manifest.parts}
        parents = {folder.partition("/")[0] for folder in active_dirs}
        names = Location(self.spark, self.path).names()
        names += [
            f"{base}/{name}"
            for base in parents
            for name in Location(self.spark, f"{self.path}/{base}").names()
        ]
        unused = set(names) - active_dirs - parents - {manifest.last_upsert}
        return sorted(
            f"{self.path}/{name}"
            for name in unused
            if name.split("/")[-1].startswith(("data=", _RANGE))
        )

    def _scan(self, manifest: _Manifest, parts: Sequence[_RangePartition]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        reader = self.spark.read.schema(schema).options(
            **{"basePath": self.path} if manifest.partition_by else {}
        )
        df = reader.parquet(*[f"{self.path}/{part.folder}" for part in parts])
        return df if df.columns == schema.names else project(df, *schema.names)

    def _changes(self, manifest: _Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add(CHANGE, "string")
        reader = self.spark.read.schema(
            schema.add(BEFORE, StructType.fromJson(manifest.schema))
        )
        return reader.parquet(f"{self.path}/{manifest.last_upsert}")

    def _agree_on_columns(self, manifest: _Manifest, df: DataFrame) -> None:
        manifest.schema = manifest.schema or df.schema.jsonValue()
        table_dtypes = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(manifest.schema)
        }
        if mismatches := table_dtypes.items() ^ set(df.dtypes):
            raise ValueError(
                f"Rows do not have the columns of {self.path}: {sorted(mismatches)}"
            )

    def _write_parts(
        self, df: DataFrame, manifest: _Manifest, high_water: str | None = None
    ) -> tuple[list[_RangePartition], int]:
        """Write one directory per non-empty key range and return the new partitions and the row count."""
        base = _new_folder_name()
        lower_bounds = [_MIN_KEY, *manifest.cuts]
        partition_cols = manifest.partition_by
        if _RANGE not in df.columns and (manifest.cuts or partition_cols):
            df = repartition_for_write(
                df, manifest.ranged_by, manifest.cuts, partition_cols
            )
        if manifest.cuts:
            row_count = self._write(
                df.drop(_SLICE), manifest, base, high_water, [_RANGE, *partition_cols]
            )
        else:
            row_count = self._write(
                df.drop(_RANGE, _SLICE),
                manifest,
                f"{base}/{_RANGE}=0",
                high_water,
                partition_cols,
            )
        names = (
            Location(self.spark, f"{self.path}/{base}").names()
            if manifest.cuts
            else [f"{_RANGE}=0"]
        )
        range_ids = sorted(
            int(name.partition("=")[2])
            for name in names
            if row_count and name.startswith(_RANGE)
        )
        max_loaded_at = manifest.marks.get(LOADED_AT)
        return [
            _RangePartition(lower_bounds[i], f"{base}/{_RANGE}={i}", max_loaded_at)
            for i in range_ids
        ], row_count

    def _write(
        self,
        df: DataFrame,
        manifest: _Manifest,
        folder: str,
        high_water: str | None,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Write an uncommitted data directory and record its range boundaries and high-water mark in ``manifest``."""
        boundary_expr = _range_boundary_expr(df, manifest.ranged_by)
        observation = Observation()
        metric_exprs = [
            "count(*) AS written",
            f"string(collect_set({boundary_expr})) AS cuts",
        ]
        if high_water:
            previous_max = f"CAST({literal(manifest.marks.get(high_water))} AS {dict(df.dtypes)[high_water]})"
            metric_exprs.append(
                f"string(greatest(max({high_water}), {previous_max})) AS mark"
            )
        writer = df.observe(observation, *map(expr, metric_exprs)).write.partitionBy(
            *partition_by
        )
        writer.parquet(
            f"{self.path}/{folder}", compression=self.spark.conf.get(_CODEC, "zstd")
        )
        metrics = observation.get
        manifest.cuts = sorted({*manifest.cuts, *json.loads(metrics["cuts"])})
        if high_water:
            manifest.marks[high_water] = metrics["mark"]
        return metrics["written"]

    @contextmanager
    def _editing(self, marks: dict[str, object]) -> Iterator[_Manifest]:
        """Yield the manifest under the table lock and commit it if the block succeeds."""
        with self.lock:
            manifest = self._manifest()
            manifest.marks.update(marks)
            yield manifest
            self._publish(manifest)

    def _manifest(self) -> _Manifest:
        latest_json = Location(self.spark, f"{self.path}/_manifests").read_last(
            "*.json"
        )
        return _Manifest(**json.loads(latest_json)) if latest_json else _Manifest()

    def _stored(self) -> _Manifest:
        manifest = self._manifest()
        if not manifest.version:
            raise MissingTable(f"No table is stored at {self.path}")
        return manifest

    def _publish(self, manifest: _Manifest) -> None:
        manifest.version += 1
        target = Location(
            self.spark, f"{self.path}/_manifests/{manifest.version:010d}.json"
        )
        target.create(json.dumps(asdict(manifest)).encode())


def _new_folder_name() -> str:
    """Return a unique Hive-style directory name, so that partition discovery works across separate writes."""
    return f"data=v{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Warehouse:
    """The bronze, silver and gold tables and the run log under one root directory."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Open the warehouse at ``root``, defaulting to an empty one in shared scratch storage."""
        return cls(spark, root or scratch_path(spark, "warehouse"))

    def table(self, layer: str, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{layer}/{name}")

    def bronze(self, name: str) -> Table:
        return self.table("bronze", name)

    def silver(self, name: str) -> Table:
        return self.table("silver", name)

    def gold(self, name: str) -> Table:
        return self.table("gold", name)

    @property
    def run_log(self) -> Table:
        return self.table("audit", "run_log")

    def exists(self) -> bool:
        return any(name in LAYERS for name in Location(self.spark, self.root).names())

    def unused_folders(self) -> list[str]:
        """List the unused data directories of all tables. See ``Table.unused_folders``."""
        tables = [
            (layer, name)
            for layer in LAYERS
            for name in Location(self.spark, f"{self.root}/{layer}").names()
        ]
        return [
            folder
            for layer, name in tables
            for folder in self.table(layer, name).unused_folders()
        ]
