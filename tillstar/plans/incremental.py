"""Incremental loads: process only the data that has landed since a table was last written.

Each table stores the watermarks of its inputs at write time and derives its pending changes from
them. A job can therefore be interrupted at any point and safely rerun. Loads must arrive complete
and in order; the streaming jobs handle partial and out-of-order loads.

Reads of new rows and lookups by primary key scan only the relevant folders, and only the key ranges that change
are rewritten. Records that reference a late-arriving or corrected record are found in one pass over the key
columns of each table, with a min/max filter on the lookup keys pushed down to the scan. The search for events
affected by a new dimension version is pruned to the month partitions from that version's start onward.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.casts import literal
from tillstar.model.assembly import DimensionLookup, build_fact
from tillstar.model.calendar import (
    DATE,
    MONTH_COLUMN,
    build_date_dimension,
    date_key,
    month_of,
)
from tillstar.model.dimensions import PRODUCT, SOURCE_OF
from tillstar.model.facts import FACTS, SALES, Fact
from tillstar.model.registry import register_gold
from tillstar.model.silver import (
    CLEANING_RULES,
    SHOP_REGISTRY,
    SourceRegistry,
    CleaningRules,
    build_silver_table,
)
from tillstar.model.star import StoredStar
from tillstar.operators.changes import BEFORE, CHANGE, diff_rows
from tillstar.operators.cleanse import LOADED_AT, loaded_after, add_audit_columns
from tillstar.operators.frames import aggregate, project, union_all
from tillstar.operators.joins import key_lookup
from tillstar.operators.scd import START_OF_TIME, UNKNOWN_KEY, UPDATED_AT, Dimension
from tillstar.operators.skew import KeyFrequencies, hot_keys
from tillstar.plans.stages import Stage, run_table_writes
from tillstar.plans.store import (
    prepare_fact_for_write,
    merge_dimension,
    restate_dimension,
    store_fact,
    store_silver,
)
from tillstar.run import Run, now
from tillstar.session import (
    materialize,
    materialize_with_metrics,
    memoize_thread_safe,
    run_concurrently,
)
from tillstar.sources.catalog import SOURCES, SourceSystem
from tillstar.sources.landing import Landing
from tillstar.sources.warehouse import Warehouse, find_range_boundaries

PRODUCT_LOOKUPS = ("categories", "suppliers")
DIMENSION_SOURCES = (*SOURCE_OF.values(), *PRODUCT_LOOKUPS)

# The watermark of each input at the time a table was written; see ``Star.progress``.
Watermarks = Mapping[str, str | None]


class _KeyFilter(NamedTuple):
    """A filter for rows whose ``column`` is in the first column of ``keys`` and that satisfy ``also`` after the join.

    ``span`` is a pushdown predicate that all matching rows satisfy, or None if there are no keys.
    """

    column: str
    keys: DataFrame
    span: str | None
    also: str = "true"


def _build_key_filter(keys: DataFrame) -> _KeyFilter:
    """Build a filter from distinct keys, materializing them so their size and range are known at join time."""
    column = keys.columns[0]
    keys_df, metrics = materialize_with_metrics(
        keys, low=f"min({column})", high=f"max({column})"
    )
    range_predicate = f"{column} >= {literal(metrics['low'])} AND {column} <= {literal(metrics['high'])}"
    return _KeyFilter(
        column, keys_df, None if metrics["low"] is None else range_predicate
    )


def _find_matching_keys(
    df: DataFrame, key: str, filters: Sequence[_KeyFilter], or_predicate: str = "false"
) -> DataFrame:
    """Return the keys of the rows that match any filter or satisfy ``or_predicate``, in one pass."""
    filters = [key_filter for key_filter in filters if key_filter.span]
    skewed_keys = hot_keys(
        df, {key_filter.column: key_filter.keys for key_filter in filters}
    )
    df = df.where(
        " OR ".join([or_predicate, *(key_filter.span for key_filter in filters)])
    )
    conditions = [or_predicate]
    for column, keys, _, post_join_predicate in filters:
        df = key_lookup(
            df,
            keys.withColumnRenamed(column, f"_{column}"),
            column,
            f"_{column}",
            key,
            skewed_keys[column],
        )
        conditions.append(f"_{column} IS NOT NULL AND {post_join_predicate}")
    return project(df.where(" OR ".join(conditions)), key)


def ingest_new_loads(
    warehouse: Warehouse,
    sources: SourceSystem,
    run: Run,
    names: Iterable[str] = SOURCES,
) -> dict[str, int]:
    """Append the rows loaded after each bronze table's watermark and return the appended row counts."""

    def append(name: str) -> int:
        table = warehouse.bronze(name)
        source_df = sources.read(name)
        if LOADED_AT not in source_df.columns:
            raise ValueError(
                f"Without {LOADED_AT}, the new rows of {name} cannot be told apart: run a refresh"
            )
        return table.append(
            source_df.where(loaded_after(table.marks().get(LOADED_AT))),
            high_water=LOADED_AT,
        )

    return run_table_writes(
        warehouse, Stage.BRONZE, run, {name: partial(append, name) for name in names}
    )


def clean_new_loads(
    warehouse: Warehouse,
    run: Run,
    names: Iterable[str] = SOURCES,
    registry: SourceRegistry = SHOP_REGISTRY,
) -> None:
    """Upsert new bronze rows into silver. They are always newer, so they replace existing rows without a comparison."""

    def upsert(name: str) -> int:
        bronze_table = warehouse.bronze(name)
        silver_table = warehouse.silver(name)
        if not silver_table.exists():
            boundaries = find_range_boundaries(
                bronze_table.read(), registry.sources[name].key
            )
            return store_silver(
                silver_table, StoredStar(warehouse, registry), name, run, boundaries
            )
        watermark = silver_table.marks().get(LOADED_AT)
        if watermark and watermark == bronze_table.marks().get(LOADED_AT):
            return 0
        cleaned_df = build_silver_table(
            name, bronze_table.loaded_after(watermark), book=registry
        )
        return silver_table.upsert(
            add_audit_columns(cleaned_df, "silver", run),
            [registry.sources[name].key],
            high_water=LOADED_AT,
        )

    run_table_writes(
        warehouse, Stage.SILVER, run, {name: partial(upsert, name) for name in names}
    )


def _changed_members(
    star: StoredStar, dimension: Dimension, applied: Watermarks, lookups_changed: bool
) -> DataFrame:
    """Return the member ids loaded since the ``applied`` watermarks.

    If ``lookups_changed``, also include products whose category, parent category or supplier was loaded since then.
    """

    def get_updated_keys(name: str) -> DataFrame:
        return project(
            star.warehouse.silver(name).loaded_after(applied.get(name)),
            SOURCES[name].key,
        )

    def get_affected_keys(name: str, *foreign_key_dfs: DataFrame) -> DataFrame:
        filters = run_concurrently(
            star.spark, [partial(_build_key_filter, keys) for keys in foreign_key_dfs]
        )
        return _find_matching_keys(
            star.silver(name),
            SOURCES[name].key,
            filters,
            loaded_after(applied.get(name)),
        )

    if not lookups_changed:
        return materialize(get_updated_keys(SOURCE_OF[dimension]))
    category_ids = get_affected_keys(
        "categories", get_updated_keys("categories").toDF("parent_category_id")
    )
    return materialize(
        get_affected_keys("products", category_ids, get_updated_keys("suppliers"))
    )


def update_dimensions(
    warehouse: Warehouse, run: Run, registry: SourceRegistry = SHOP_REGISTRY
) -> None:
    """Merge only the members affected by new loads into each dimension, preserving surrogate keys.

    SCD2 history is extended from the stored versions and the new loads. Earlier loads are reread only when versions
    may need to be restated: after a category or supplier was loaded, or if the history was merged by run.
    """
    star = StoredStar(warehouse, registry)
    watermarks = star.progress()

    def update(dimension: Dimension) -> int:
        table = warehouse.gold(dimension.table)
        metadata = table.marks()
        source = SOURCE_OF[dimension]
        applied = metadata.get("applied", {})
        if not dimension.versioned:
            if watermarks[source] and watermarks[source] == applied.get(source):
                return 0
            staged_df = star.stage(
                dimension, warehouse.silver(source).loaded_after(applied.get(source))
            )
            return merge_dimension(table, dimension, staged_df, run, applied=watermarks)

        lookups_changed = dimension is PRODUCT and any(
            watermarks[name] != applied.get(name) for name in PRODUCT_LOOKUPS
        )
        member_ids = (
            _changed_members(star, dimension, applied, lookups_changed)
            if applied
            else None
        )
        if applied and metadata.get("by_load") and not lookups_changed:
            new_rows_df = warehouse.bronze(source).loaded_after(applied.get(source))
            observations = star.stage(
                dimension,
                build_silver_table(source, new_rows_df, per_load=True, book=registry),
            )
        else:
            observations = star.observations(dimension, member_ids)
        return restate_dimension(
            table,
            dimension,
            observations,
            run,
            member_ids,
            star.cuts(source),
            applied=watermarks,
        )

    writes = {dimension.table: partial(update, dimension) for dimension in SOURCE_OF}
    if not warehouse.gold(DATE.table).exists():
        writes[DATE.table] = partial(
            warehouse.gold(DATE.table).replace,
            build_date_dimension(warehouse.spark).coalesce(1),
        )
    run_table_writes(warehouse, Stage.DIMENSIONS, run, writes)


def _on_or_after_predicate(fact: Fact, timestamp: str) -> str:
    """Build a predicate for events at or after ``timestamp`` that lets the scan prune earlier month partitions.

    Events outside the calendar range are stored in the unknown date's partition, regardless of event time.
    """
    start = f"CAST({literal(timestamp)} AS timestamp_ntz)"
    partition_filter = f"{MONTH_COLUMN} >= {month_of(date_key(start))} OR {MONTH_COLUMN} = {month_of(str(UNKNOWN_KEY))}"
    return f"{fact.event_time} >= {start} AND ({partition_filter})"


class _PendingChanges:
    """Changes since a set of facts was built. Lookups, such as for affected orders, are cached across those facts."""

    def __init__(
        self,
        star: StoredStar,
        watermarks: Watermarks,
        built_at: str,
        applied: Iterable[tuple[str, str | None]],
    ) -> None:
        self.star = star
        self.built_at = built_at
        self.applied = dict(applied)
        self.grown = [
            dim
            for dim in SOURCE_OF
            if int(watermarks[dim.table] or 0) > self._last_key(dim)
        ]
        self.once = memoize_thread_safe(lambda func, *args: func(*args))

    def events(self, fact: Fact) -> DataFrame | None:
        """Return the ids of events whose fact row may have changed, each at most twice, or None if there are none."""
        tasks = [
            partial(self.once, self._touched, *fact.reads),
            partial(self._overtaken, fact),
        ]
        key_dfs = [
            key_filter.keys
            for key_filter in run_concurrently(self.star.spark, tasks)
            if key_filter.span
        ]
        return union_all(key_dfs) if key_dfs else None

    def _last_key(self, dimension: Dimension) -> int:
        return int(self.applied.get(dimension.table) or 0)

    def _is_newcomer(self, dimension: Dimension) -> str:
        is_added = f"{dimension.key} > {self._last_key(dimension)}"
        return (
            f"{is_added} AND valid_from = {literal(START_OF_TIME)}"
            if dimension.versioned
            else is_added
        )

    def _newcomers(self, dimension: Dimension) -> _KeyFilter:
        return _build_key_filter(
            project(
                self.star.dimension(dimension).where(self._is_newcomer(dimension)),
                dimension.id,
            )
        )

    def _touched(self, name: str, *parents: str) -> _KeyFilter:
        """Find records that were newly loaded, reference a new dimension member, or have an affected parent."""
        source = SOURCES[name]
        tasks = [
            (self._newcomers, dimension)
            for dimension in self.grown
            if dimension.id in source.columns
        ]
        if parents:
            tasks.append((self._touched, *parents))
        filters = run_concurrently(
            self.star.spark, [partial(self.once, *task) for task in tasks]
        )
        return _build_key_filter(
            _find_matching_keys(
                self.star.silver(name),
                source.key,
                filters,
                loaded_after(self.applied.get(name)),
            )
        )

    def _revisions(self, dimension: Dimension) -> tuple[DataFrame, dict[str, object]]:
        """Find each member's earliest ``valid_from`` among the versions written since the facts were built."""
        is_revised = f"{UPDATED_AT} > TIMESTAMP_NTZ {literal(self.built_at)} AND NOT ({self._is_newcomer(dimension)})"
        start_column = f"_{dimension.name}_from"
        revised_df = self.star.dimension(dimension).where(is_revised)
        valid_from_df = aggregate(
            revised_df, [dimension.id], **{start_column: "min(valid_from)"}
        )
        return materialize_with_metrics(
            valid_from_df, earliest=f"string(min({start_column}))"
        )

    def _overtaken(self, fact: Fact) -> _KeyFilter:
        """Find stored events that occurred at or after the start of a revised version of their dimension member."""
        filters = []
        for dimension in (
            dimension for dimension in fact.dimensions if dimension.versioned
        ):
            valid_from_df, metrics = self.once(self._revisions, dimension)
            range_predicate = metrics["earliest"] and _on_or_after_predicate(
                fact, metrics["earliest"]
            )
            filters.append(
                _KeyFilter(
                    dimension.id,
                    valid_from_df,
                    range_predicate,
                    f"{fact.event_time} >= _{dimension.name}_from",
                )
            )
        return _build_key_filter(
            _find_matching_keys(self.star.fact(fact), fact.grain, filters)
        )


class _FactInputSubset:
    """A fact's inputs, filtered to the given events and the parent records and dimension versions they reference."""

    def __init__(self, star: StoredStar, fact: Fact, event_ids: DataFrame) -> None:
        self.star, self.tables = star, {}
        referencing_df = None
        for name, columns in fact.reads.items():
            key = SOURCES[name].key
            lookup_keys = (
                event_ids
                if referencing_df is None
                else project(referencing_df, key).distinct()
            )
            referencing_df = materialize(
                project(
                    star.warehouse.silver(name).matching(lookup_keys), key, *columns
                )
            )
            self.tables[name] = referencing_df

    def silver(self, name: str, *columns: str) -> DataFrame:
        return project(self.tables[name], *columns)

    def members(
        self, dimension: Dimension, columns: Collection[str]
    ) -> DimensionLookup:
        if not dimension.versioned:
            return DimensionLookup(self.star.dimension(dimension))
        referencing_df = next(
            df for df in self.tables.values() if dimension.id in df.columns
        )
        return DimensionLookup(
            self.star.warehouse.gold(dimension.table).matching(
                project(referencing_df, dimension.id).distinct()
            )
        )

    def hot_keys(self, name: str, *columns: str) -> dict[str, KeyFrequencies]:
        # The referenced tables are filtered to match these rows, so use this table's size as a proxy for theirs.
        return hot_keys(self.tables[name], dict.fromkeys(columns, self.tables[name]))


def update_facts(
    warehouse: Warehouse, run: Run, facts: Iterable[Fact] = FACTS.values()
) -> None:
    """Recompute the fact rows that new loads may affect, and upsert only those that changed."""
    star = StoredStar(warehouse)
    watermarks = star.progress()
    get_pending_changes = memoize_thread_safe(
        partial(_PendingChanges, star, watermarks)
    )

    def update(fact: Fact) -> int:
        table = warehouse.gold(fact.table)
        if not table.exists():
            return store_fact(table, star, fact, run, watermarks, by_month=True)
        metadata = table.marks()
        event_ids = get_pending_changes(
            metadata["built_at"], frozenset(metadata["applied"].items())
        ).events(fact)
        if event_ids is None:
            changes_df = star.fact(fact).limit(0)
        else:
            rebuilt_df = build_fact(fact, _FactInputSubset(star, fact, event_ids))
            changes_df = prepare_fact_for_write(
                diff_rows(table.matching(event_ids), rebuilt_df, [fact.grain]), run
            )
        return table.upsert(
            changes_df, [fact.grain], applied=watermarks, built_at=str(run.at)
        )

    run_table_writes(
        warehouse,
        Stage.FACTS,
        run,
        {fact.table: partial(update, fact) for fact in facts},
    )


def apply_new_loads(
    warehouse: Warehouse,
    sources: SourceSystem,
    facts: Collection[Fact] = (),
    rules: Mapping[str, CleaningRules] = CLEANING_RULES,
    database: str | None = None,
) -> list[Run]:
    """Propagate new loads through bronze, silver and the dimensions into ``facts``; by default, update every table.

    The warehouse may be empty or built by a full refresh, in which case its date dimension is kept. The resulting
    facts match those of a full refresh. See ``refresh`` for ``rules`` and ``database``.
    """
    run_time = now()
    for fact in FACTS.values():
        built_at = warehouse.gold(fact.table).marks().get("built_at")
        if built_at and datetime.fromisoformat(built_at) >= run_time:
            raise ValueError(
                f"{fact.table} was built as of {built_at}, so later changes cannot be told apart"
            )

    names = (
        {*DIMENSION_SOURCES, *(name for fact in facts for name in fact.reads)}
        if facts
        else sources.declared
    )
    registry = SourceRegistry(sources.declared, rules)
    runs = {
        stage: Run.start(stage.value, run_time)
        for stage in Stage
        if stage is not Stage.VIEWS
    }
    ingest_new_loads(warehouse, sources, runs[Stage.BRONZE], names)
    clean_new_loads(warehouse, runs[Stage.SILVER], names, registry)
    update_dimensions(warehouse, runs[Stage.DIMENSIONS], registry)
    update_facts(warehouse, runs[Stage.FACTS], facts or FACTS.values())
    if database:
        register_gold(warehouse, database)
    return list(runs.values())


def incremental_fact_sales(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    since: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Load the sales fact up to ``since``, apply the later loads, and return the order lines they changed."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    landing = Landing(spark, landing_dir)
    apply_new_loads(warehouse, landing.loads(before=since), [SALES])
    apply_new_loads(warehouse, landing, [SALES])
    return project(
        warehouse.gold(SALES.table).last_changes(),
        "order_item_id",
        change_type=CHANGE,
        old_net_revenue=f"{BEFORE}.net_revenue",
        old_gross_margin=f"{BEFORE}.gross_margin",
        new_net_revenue="net_revenue",
        new_gross_margin="gross_margin",
    )


def incremental_ingest(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    name: str = "order_items",
    cutoffs: Sequence[datetime] = (datetime(2024, 7, 1), datetime(2025, 7, 1)),
) -> DataFrame:
    """Backfill a bronze table up to each cutoff, ingest the remainder, then rerun to confirm nothing is left.

    Returns one row per run: the appended row count, and the table's total row count and watermark afterwards.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    landing = Landing(spark, landing_dir)
    reports = []
    for run_number, cutoff in enumerate([*cutoffs, None, None], start=1):
        run = Run.start(Stage.BRONZE.value)
        rows_appended = ingest_new_loads(
            warehouse, landing.loads(before=cutoff), run, [name]
        )[name]
        metrics_df = aggregate(
            warehouse.bronze(name).read(),
            [],
            rows_total="count(*)",
            high_water_mark="max(_loaded_at)",
        )
        reports.append(
            project(
                metrics_df,
                f"{run_number}L AS run_number",
                f"{rows_appended}L AS rows_appended",
                "*",
            )
        )
    return union_all(reports)
