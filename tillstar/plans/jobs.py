"""Jobs that run the refresh or one of its stages on a landing folder and return a report of what was written.

Without ``warehouse_dir`` a job writes to a new warehouse in shared scratch space.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.model.dimensions import DIMENSIONS
from tillstar.model.facts import FACTS, RETURNS, REVIEWS, SALES, Fact
from tillstar.model.star import LandingStar, StoredStar
from tillstar.model.views import build_run_history, publish_views
from tillstar.operators.cleanse import LOADED_AT
from tillstar.operators.frames import aggregate, project, union_tagged
from tillstar.plans.refresh import refresh
from tillstar.plans.stages import (
    Stage,
    ingest_bronze,
    load_dimensions,
    load_facts,
    read_run_logs,
    refresh_silver,
)
from tillstar.plans.store import DEFAULT_SOURCE_SYSTEM
from tillstar.quality.star_checks import fact_control_totals, view_cardinality
from tillstar.run import Run
from tillstar.session import run_concurrently
from tillstar.sources.catalog import SOURCES
from tillstar.sources.landing import Landing
from tillstar.sources.warehouse import Warehouse


def _get_log_with_metrics(
    warehouse: Warehouse, run: Run, tables: Mapping[str, DataFrame], **metrics: str
) -> DataFrame:
    """Join a run's log rows with ``metrics`` for the tables it wrote, all computed in one pass."""
    union_df = union_tagged(
        {name.upper(): df for name, df in tables.items()}, "object_name"
    )
    return read_run_logs(warehouse, run).join(
        aggregate(union_df, ["object_name"], **metrics), "object_name", "left"
    )


def full_refresh(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all five stages. Returns this run's log, one row per table written, with the facts' control totals."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    runs = refresh(warehouse, Landing(spark, landing_dir))
    log_df = build_run_history(read_run_logs(warehouse, *runs)).join(
        fact_control_totals(StoredStar(warehouse)), "object_name", "left"
    )
    return project(
        log_df, "layer", "object_name", "row_count", "status", "control_total"
    )


def bronze_ingest(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
) -> DataFrame:
    """Ingest every source unchanged as a single new load. Returns row and distinct key counts per table."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    run = Run.start(Stage.BRONZE.value)
    ingest_bronze(
        warehouse, Landing(spark, landing_dir), run, source_system=source_system
    )

    key_dfs = {
        name: project(warehouse.bronze(name).read(), key=source.key)
        for name, source in SOURCES.items()
    }
    return project(
        _get_log_with_metrics(
            warehouse, run, key_dfs, distinct_keys="count(DISTINCT key)"
        ),
        "object_name AS table_name",
        "rows_extracted",
        "rows_loaded",
        "coalesce(distinct_keys, 0) AS distinct_keys",
        "status",
        "run_id AS ingestion_id",
    )


def silver_refresh(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Clean every source and write it to silver. Returns the row count and load timestamp range per table."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    run = Run.start(Stage.SILVER.value)
    refresh_silver(warehouse, run, LandingStar(Landing(spark, landing_dir)))

    load_time_dfs = {
        name: project(warehouse.silver(name).read(), LOADED_AT) for name in SOURCES
    }
    report_df = _get_log_with_metrics(
        warehouse,
        run,
        load_time_dfs,
        oldest_load=f"min({LOADED_AT})",
        newest_load=f"max({LOADED_AT})",
    )
    return project(
        report_df,
        "object_name AS table_name",
        "row_count",
        "oldest_load",
        "newest_load",
        "status",
        silver_run_id="run_id",
    )


def gold_dimensions_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create or merge into the five dimensions. Returns row, current row and distinct key counts per dimension."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    run = Run.start(Stage.DIMENSIONS.value)
    load_dimensions(warehouse, run, LandingStar(Landing(spark, landing_dir)))

    star, dimension_dfs = StoredStar(warehouse), {}
    for dimension in DIMENSIONS.values():
        is_current = "is_current" if dimension.versioned else "true"
        dimension_dfs[dimension.table] = project(
            star.dimension(dimension), key=dimension.key, is_current=is_current
        )
    metrics = {
        "current_rows": "count_if(is_current)",
        "distinct_keys": "count(DISTINCT key)",
    }
    report_df = _get_log_with_metrics(warehouse, run, dimension_dfs, **metrics)
    return project(
        report_df, "object_name", "row_count", *metrics, "status", gold_run_id="run_id"
    )


def _build_facts(
    warehouse: Warehouse, landing: Landing, facts: Collection[Fact]
) -> Run:
    """Write the dimensions and the silver tables that ``facts`` depend on, then build the facts from them."""
    landing_star = LandingStar(landing)
    required_sources = dict.fromkeys(name for fact in facts for name in fact.reads)
    prerequisites = [
        partial(
            load_dimensions, warehouse, Run.start(Stage.DIMENSIONS.value), landing_star
        ),
        partial(
            refresh_silver,
            warehouse,
            Run.start(Stage.SILVER.value),
            landing_star,
            required_sources,
        ),
    ]
    run_concurrently(warehouse.spark, prerequisites)
    run = Run.start(Stage.FACTS.value)
    load_facts(warehouse, run, facts)
    return run


def gold_facts_load(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the six facts against stored dimensions. Returns the row count and control total per fact."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    run = _build_facts(warehouse, Landing(spark, landing_dir), FACTS.values())
    log_df = read_run_logs(warehouse, run).join(
        fact_control_totals(StoredStar(warehouse)), "object_name", "left"
    )
    return project(
        log_df,
        "object_name",
        "row_count",
        "control_total",
        "status",
        gold_run_id="run_id",
    )


def gold_views_publish(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the reporting views over the stored star schema and the landed run logs, and check their cardinality."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    landing = Landing(spark, landing_dir)
    _build_facts(warehouse, landing, [SALES, RETURNS, REVIEWS])
    star = StoredStar(warehouse)
    log_df = landing.run_log()
    publish_views(star, log_df)
    return view_cardinality(star, log_df)
