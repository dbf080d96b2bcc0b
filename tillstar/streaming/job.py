"""Base class for the streaming jobs.

Records can arrive weeks late and corrections have no cutoff, so no watermark is used. State is persisted
in tables instead, and each micro-batch reads and rewrites only the affected key ranges.

Each table records its last committed batch ID. When Spark retries a batch after a failure, tables that
already committed it are skipped and the rest are updated, giving exactly-once semantics.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstar.model.silver import (
    CLEANING_RULES,
    SourceRegistry,
    CleaningRules,
    build_silver_table,
)
from tillstar.operators.changes import BEFORE, CHANGE, get_upsert_changes
from tillstar.operators.cleanse import LOADED_AT, PRECEDENCE, add_audit_columns
from tillstar.operators.frames import derive, project
from tillstar.operators.joins import null_safe_join
from tillstar.run import Run
from tillstar.session import materialize
from tillstar.sources.landing import Landing
from tillstar.sources.warehouse import Table


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``.

    It reads the sources declared by ``landing`` and cleans them using ``rules``, as a batch refresh does.
    """

    def __init__(
        self,
        landing: Landing,
        folder: str,
        files_per_batch: int | None = None,
        rules: Mapping[str, CleaningRules] = CLEANING_RULES,
    ) -> None:
        self.spark = landing.spark
        self.folder = folder
        self.book = SourceRegistry(landing.declared, rules)
        self.arrivals = landing.as_stream(files_per_batch)

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame of raw input rows."""

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Retrying the latest batch is idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the output table."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval`` (e.g. ``"5 minutes"``) or with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream().writeStream.foreachBatch(self.apply_batch).trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start().awaitTermination()

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")

    def has_taken(self, name: str, batch_id: int) -> bool:
        return self.table(name).marks().get("batch") == batch_id

    def upsert_cleaned(
        self,
        name: str,
        raw_df: DataFrame,
        batch_id: int,
        columns: Sequence[str] = (),
        per_load: bool = False,
    ) -> DataFrame:
        """Validate and clean a batch, upsert new or higher-precedence rows, and return the change set.

        If ``columns`` is given, keep only those and the key. If ``per_load`` is set, keep one row per key per load.
        """
        table = self.table(name)
        key = [self.book.sources[name].key, *([LOADED_AT] if per_load else [])]
        if not self.has_taken(name, batch_id):
            selected_cols = [*key, *columns] if columns else ()
            cleaned_df = build_silver_table(
                name,
                raw_df,
                selected_cols,
                per_load,
                keep_precedence=True,
                book=self.book,
            )
            incoming_df = (
                cleaned_df
                if columns
                else add_audit_columns(cleaned_df, "silver", Run.start("stream"))
            )
            existing_df = (
                table.matching(project(raw_df, *key).distinct())
                if table.exists()
                else incoming_df.limit(0)
            )
            table.upsert(
                get_upsert_changes(existing_df, incoming_df, key, PRECEDENCE),
                key,
                batch=batch_id,
            )
        return table.last_changes()

    def add_to_totals(
        self,
        name: str,
        deltas: DataFrame,
        key: Sequence[str],
        delete_when: str,
        batch_id: int,
    ) -> DataFrame:
        """Add signed ``deltas``, one row per ``key``, to the running totals and delete rows matching ``delete_when``.

        Return the change set.
        """
        table = self.table(name)
        if self.has_taken(name, batch_id):
            return table.last_changes()
        existing_df = deltas.limit(0)
        if table.exists():
            deltas = materialize(deltas)
            existing_df = table.matching(project(deltas, *key))
        sums = {
            column: f"CAST(coalesce({column}, 0) + coalesce({BEFORE}.{column}, 0) AS {dtype})"
            for column, dtype in deltas.dtypes
            if column not in key
        }
        totals = derive(
            null_safe_join(
                deltas,
                project(existing_df, *key, f"struct(*) AS {BEFORE}"),
                key,
                "left",
            ),
            **sums,
        )
        table.upsert(
            project(totals, "*", f"if({delete_when}, 'DELETE', NULL) AS {CHANGE}"),
            key,
            batch=batch_id,
        )
        return table.last_changes()
