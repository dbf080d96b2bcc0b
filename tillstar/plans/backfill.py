"""Backfills that replay landed loads as a series of runs at given times.

Each run merges into the previous run's output, exactly as a scheduled run would. The last
run processes all remaining loads.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.casts import literal
from tillstar.model.dimensions import CAMPAIGN, COUPON, CUSTOMER, PRODUCT, SOURCE_OF
from tillstar.model.star import LandingStar, StoredStar
from tillstar.operators.frames import aggregate, project, union_all, union_tagged
from tillstar.operators.scd import Dimension
from tillstar.plans.refresh import refresh
from tillstar.plans.stages import History, Stage, read_run_logs
from tillstar.plans.store import merge_dimension
from tillstar.run import Run
from tillstar.sources.landing import Landing
from tillstar.sources.warehouse import Warehouse

SCD1_RUN_TIMES = (datetime(2025, 1, 1), datetime(2027, 1, 1))
SCD2_RUN_TIMES = (datetime(2024, 7, 1), datetime(2025, 7, 1), datetime(2027, 1, 1))


def backfill_dimension(
    warehouse: Warehouse,
    landing: Landing,
    dimension: Dimension,
    run_times: Sequence[datetime],
) -> DataFrame:
    """Merge a dimension once per run time and return the result.

    Each run reads only the loads since the previous run. Products are the exception and are staged in
    full, because renaming a category or supplier also affects products that were not reloaded.
    """
    table = warehouse.gold(dimension.table)
    for run_time, loads in landing.replay(run_times, cumulative=dimension is PRODUCT):
        run = Run.start(Stage.DIMENSIONS.value, run_time)
        merge_dimension(
            table, dimension, LandingStar(loads).stage(dimension), run, applied={}
        )
    return project(
        table.read(),
        *dimension.columns,
        *([] if dimension.versioned else ["_updated_at"]),
    )


def backfill_campaigns(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = SCD1_RUN_TIMES,
) -> DataFrame:
    """Backfill the campaign dimension (SCD Type 1) and return it with each row's last upsert time."""
    return backfill_dimension(
        Warehouse.at(spark, warehouse_dir),
        Landing(spark, landing_dir),
        CAMPAIGN,
        run_times,
    )


def backfill_coupons(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = SCD1_RUN_TIMES,
) -> DataFrame:
    """Backfill the coupon dimension (SCD Type 1) and return it with each row's last upsert time."""
    return backfill_dimension(
        Warehouse.at(spark, warehouse_dir),
        Landing(spark, landing_dir),
        COUPON,
        run_times,
    )


def backfill_customers(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = SCD2_RUN_TIMES,
) -> DataFrame:
    """Backfill the customer dimension (SCD Type 2), adding a version whenever a run detects a change."""
    return backfill_dimension(
        Warehouse.at(spark, warehouse_dir),
        Landing(spark, landing_dir),
        CUSTOMER,
        run_times,
    )


def backfill_products(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = SCD2_RUN_TIMES,
) -> DataFrame:
    """Backfill the product dimension (SCD Type 2), versioning product changes and category or supplier renames."""
    return backfill_dimension(
        Warehouse.at(spark, warehouse_dir),
        Landing(spark, landing_dir),
        PRODUCT,
        run_times,
    )


def _flag_dimension_changes(
    warehouse: Warehouse, dimension: Dimension, last_key: str | None, run_time: datetime
) -> DataFrame:
    """Flag whether each dimension row was inserted or expired by the run at ``run_time``."""
    return project(
        warehouse.gold(dimension.table).read(),
        object_name=literal(dimension.table.upper()),
        inserted="true" if last_key is None else f"{dimension.key} > {int(last_key)}",
        expired=f"valid_to = {literal(run_time)}" if dimension.versioned else "false",
    )


def backfill_warehouse(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    run_times: Sequence[datetime] = SCD1_RUN_TIMES,
) -> DataFrame:
    """Refresh the whole warehouse at each run time, then again a day later to demonstrate idempotency.

    Returns each gold table's row count after each run, and the number of dimension rows inserted and expired.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    landing = Landing(spark, landing_dir)
    schedule = [
        *landing.replay(run_times, cumulative=True),
        (run_times[-1] + timedelta(days=1), landing),
    ]

    row_counts, change_flags = {}, {}
    for run_number, (run_time, loads) in enumerate(schedule, start=1):
        prior_progress = StoredStar(warehouse).progress()
        runs = refresh(warehouse, loads, at=run_time, history=History.BY_RUN)
        row_counts[run_number] = read_run_logs(warehouse, *runs).where(
            f"log_name = {literal(Stage.FACTS.log_name)}"
        )
        change_flags[run_number] = union_all(
            _flag_dimension_changes(warehouse, dim, prior_progress[dim.table], run_time)
            for dim in SOURCE_OF
        )

    join_keys = ["run_number", "object_name"]
    count_exprs = {
        "rows_inserted": "count_if(inserted)",
        "rows_expired": "count_if(expired)",
    }
    change_counts_df = aggregate(
        union_tagged(change_flags, "run_number"), join_keys, **count_exprs
    )
    report_df = union_tagged(row_counts, "run_number").join(
        change_counts_df, join_keys, "left"
    )
    return project(
        report_df,
        "bigint(run_number) AS run_number",
        "object_name",
        "row_count",
        *count_exprs,
    )
