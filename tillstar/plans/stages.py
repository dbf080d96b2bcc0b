"""The four stages that write tables. Each attempts and logs every table write, then raises if any failed."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstar.model.calendar import DATE, FIRST_DAY, LAST_DAY, build_date_dimension
from tillstar.model.dimensions import DIMENSIONS, SOURCE_OF
from tillstar.model.facts import FACTS, Fact
from tillstar.model.star import Star, StoredStar
from tillstar.operators.frames import literal_frame
from tillstar.operators.scd import Dimension
from tillstar.plans.store import (
    DEFAULT_SOURCE_SYSTEM,
    merge_dimension,
    restate_dimension,
    store_bronze,
    store_fact,
    store_silver,
)
from tillstar.run import Run, now
from tillstar.session import run_concurrently
from tillstar.sources.catalog import RUN_LOG_SCHEMA, SourceSystem
from tillstar.sources.warehouse import Warehouse

MAX_ERROR_LENGTH = 1000
# Every stage appends one small file to the run log. The log is compacted when it reaches this many files.
MAX_LOG_PIECES = 30


class Stage(Enum):
    """Pipeline stages in execution order. Each value is the prefix of that stage's run ids."""

    BRONZE = "bronze"
    SILVER = "silver"
    DIMENSIONS = "golddim"
    FACTS = "goldfact"
    VIEWS = "goldview"

    @property
    def log_name(self) -> str:
        return {Stage.BRONZE: "ingestion_log", Stage.SILVER: "silver_run_log"}.get(
            self, "gold_run_log"
        )


class History(Enum):
    """Whether a new SCD2 version of a customer or product takes effect at load time or at run time."""

    BY_LOAD = "load"
    BY_RUN = "run"


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"[:MAX_ERROR_LENGTH]


class StageFailed(RuntimeError):
    """Raised when any table write in a stage fails. ``errors`` maps each failed table to its exception."""

    def __init__(self, run: Run, errors: Mapping[str, Exception]) -> None:
        causes = [
            f"{name}: {_format_error(error).splitlines()[0]}"
            for name, error in errors.items()
        ]
        super().__init__("\n  ".join([f"Run {run.id} failed", *causes]))
        self.errors = errors


def run_table_writes(
    warehouse: Warehouse,
    stage: Stage,
    run: Run,
    writes: Mapping[str, Callable[[], int]],
    source_system: str | None = None,
    source_counts: Mapping[str, int] | None = None,
) -> dict[str, int]:
    """Run a stage's writes concurrently, append one log row for each, and return their row counts.

    Bronze writes may record their source row count in ``source_counts``. It is logged even if the write then fails.
    """
    if not writes:
        raise ValueError(f"Run {run.id} has no table to process")
    row_counts: dict[str, int] = {}
    errors: dict[str, Exception] = {}

    def try_write(name: str) -> dict[str, object]:
        entry = {
            "run_id": run.id,
            "log_name": stage.log_name,
            "object_name": name.upper(),
            "started_at": now(),
        }
        try:
            row_counts[name] = writes[name]()
        except Exception as error:
            errors[name] = error
            entry["error_message"] = _format_error(error)
        entry |= {
            "ended_at": now(),
            "status": "FAILED" if name in errors else "SUCCESS",
        }
        row_count = row_counts.get(name, 0)
        if stage is not Stage.BRONZE:
            return entry | {"row_count": row_count}
        system_name = source_system or DEFAULT_SOURCE_SYSTEM
        source_count = (source_counts or {}).get(name, row_count)
        return entry | {
            "source_system": system_name,
            "rows_extracted": source_count,
            "rows_loaded": row_count,
        }

    entries = run_concurrently(
        warehouse.spark, [partial(try_write, name) for name in writes]
    )
    run_log = warehouse.run_log
    entries_df = literal_frame(warehouse.spark, entries, RUN_LOG_SCHEMA)
    with run_log.lock:
        run_log.append(entries_df.coalesce(1))
        if run_log.pieces() >= MAX_LOG_PIECES:
            run_log.replace(run_log.read().coalesce(1))
    if errors:
        raise StageFailed(run, errors) from next(iter(errors.values()))
    return row_counts


def read_run_logs(warehouse: Warehouse, *runs: Run) -> DataFrame:
    """Return the run log rows for the given runs."""
    return warehouse.run_log.read().where(col("run_id").isin([run.id for run in runs]))


def ingest_bronze(
    warehouse: Warehouse,
    sources: SourceSystem,
    run: Run,
    names: Iterable[str] | None = None,
    source_system: str | None = None,
) -> None:
    """Overwrite the bronze tables with copies of their sources. Defaults to all declared sources."""
    source_counts: dict[str, int] = {}

    def ingest(name: str) -> int:
        source_counts[name] = sources.count(name)
        return store_bronze(
            warehouse.bronze(name),
            sources,
            name,
            run,
            source_counts[name],
            source_system,
        )

    writes = {
        name: partial(ingest, name)
        for name in (sources.declared if names is None else names)
    }
    run_table_writes(warehouse, Stage.BRONZE, run, writes, source_system, source_counts)


def refresh_silver(
    warehouse: Warehouse,
    run: Run,
    star: Star | None = None,
    names: Iterable[str] | None = None,
) -> None:
    """Rebuild the silver tables from bronze, or from the raw rows and cleaning rules of ``star`` if given."""
    star = star or StoredStar(warehouse)
    names = star.book.sources if names is None else names
    writes = {
        name: partial(store_silver, warehouse.silver(name), star, name, run)
        for name in names
    }
    run_table_writes(warehouse, Stage.SILVER, run, writes)


def load_dimensions(
    warehouse: Warehouse,
    run: Run,
    star: Star | None = None,
    history: History = History.BY_LOAD,
    days: tuple[date, date] = (FIRST_DAY, LAST_DAY),
) -> None:
    """Write the date dimension for ``days`` and merge into the other dimensions from stored tables or ``star``."""
    star = star or StoredStar(warehouse)
    watermarks = star.progress()

    def load(dimension: Dimension) -> int:
        table = warehouse.gold(dimension.table)
        if dimension is DATE:
            return table.replace(
                build_date_dimension(warehouse.spark, *days).coalesce(1)
            )
        if not dimension.versioned or history is History.BY_RUN:
            return merge_dimension(
                table, dimension, star.stage(dimension), run, applied=watermarks
            )
        table_existed = table.exists()
        boundaries = star.cuts(SOURCE_OF[dimension])
        rows_written = restate_dimension(
            table,
            dimension,
            star.observations(dimension),
            run,
            cuts=boundaries,
            applied=watermarks,
        )
        return table.read().count() if table_existed else rows_written

    writes = {
        dimension.table: partial(load, dimension) for dimension in DIMENSIONS.values()
    }
    run_table_writes(warehouse, Stage.DIMENSIONS, run, writes)


def load_facts(
    warehouse: Warehouse,
    run: Run,
    facts: Iterable[Fact] = FACTS.values(),
    by_month: bool = True,
) -> None:
    """Rebuild the facts from the stored silver tables and dimensions."""
    star = StoredStar(warehouse)
    write_fact = partial(
        store_fact, star=star, run=run, applied=star.progress(), by_month=by_month
    )
    writes = {
        fact.table: partial(write_fact, warehouse.gold(fact.table), fact=fact)
        for fact in facts
    }
    run_table_writes(warehouse, Stage.FACTS, run, writes)
