"""Reader for the landing zone, where each nightly load appends the new and changed records of every source."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tillstar.functions.casts import literal
from tillstar.operators.cleanse import LOADED_AT
from tillstar.sources.catalog import INTEGER, RUN_LOG_SCHEMA, SOURCES, TEXT, Source
from tillstar.sources.files import Location

# These small lookup sources share the raw_lookups table. Every other source has its own table.
LOOKUP_TABLES = ("categories", "suppliers", "marketing_campaigns", "coupons")


@dataclass(frozen=True)
class Landing:
    """Reads ``<folder>/raw_<source>.<format>`` with the ``declared`` schemas, optionally filtered by load time."""

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    since: datetime | None = None
    before: datetime | None = None
    streaming: bool = False
    declared: Mapping[str, Source] = field(default_factory=SOURCES.copy, repr=False)

    def has(self, name: str) -> bool:
        return Location(self.spark, self._path(self._table(name))).exists()

    def count(self, name: str) -> int:
        return self.read(name).count()

    def read(self, name: str) -> DataFrame:
        """Read a source's raw rows, including duplicates and invalid rows."""
        source = self.declared[name]
        table = self._table(name)
        if table == "raw_lookups":
            shared_fields = [
                StructField("lookup_id", INTEGER),
                StructField("source_table", TEXT),
            ]
            lookups_df = self._scan(
                table, StructType(shared_fields + source.schema.fields[1:])
            )
            df = (
                lookups_df.where(f"source_table = '{name}'")
                .drop("source_table")
                .toDF(*source.schema.names)
            )
        else:
            df = self._scan(table, source.schema)
        if self.since:
            df = df.where(f"{LOADED_AT} >= {literal(self.since)}")
        if self.before:
            df = df.where(f"{LOADED_AT} < {literal(self.before)}")
        return df

    def run_log(self) -> DataFrame:
        """Read the historical run logs delivered with the source tables."""
        return self._scan("run_logs", RUN_LOG_SCHEMA)

    def loads(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> Landing:
        """Return a copy restricted to load times from ``since`` (inclusive) to ``before`` (exclusive)."""
        return replace(self, since=since, before=before)

    def as_stream(self, files_per_batch: int | None = None) -> Landing:
        """Return a copy that reads each table as a streaming file source."""
        rate_limit = (
            {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
        )
        return replace(self, streaming=True, options={**self.options, **rate_limit})

    def replay(
        self, run_times: Sequence[datetime], cumulative: bool
    ) -> Iterator[tuple[datetime, Landing]]:
        """Yield each run time with its preceding loads: all if ``cumulative``, otherwise those since the previous run.

        The last run has no upper bound, so no load is skipped.
        """
        boundaries = [None, *run_times[:-1], None]
        for run_time, since, before in zip(run_times, boundaries, boundaries[1:]):
            yield run_time, self.loads(None if cumulative else since, before)

    def _table(self, name: str) -> str:
        default_table = "raw_lookups" if name in LOOKUP_TABLES else f"raw_{name}"
        return (name in self.declared and self.declared[name].table) or default_table

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.{self.file_format}"

    def _scan(self, table: str, schema: StructType | str) -> DataFrame:
        reader = self.spark.readStream if self.streaming else self.spark.read
        options = {"mode": "FAILFAST", **self.options}
        return (
            reader.format(self.file_format)
            .schema(schema)
            .options(**options)
            .load(self._path(table))
        )
