"""Writers for bronze, silver, dimension and fact tables, including their audit columns and watermarks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillstar.model.assembly import build_fact
from tillstar.model.calendar import DATE, MONTH_COLUMN, month_of
from tillstar.model.facts import Fact
from tillstar.model.silver import build_silver_table
from tillstar.model.star import Star, StoredStar
from tillstar.operators.cleanse import LOADED_AT, normalize_columns, add_audit_columns
from tillstar.operators.frames import derive, project
from tillstar.operators.scd import (
    Dimension,
    init_dimension,
    scd1_upsert,
    scd2_history,
    scd2_merge,
    scd2_restate,
)
from tillstar.operators.skew import can_be_broadcast, hot_keys
from tillstar.run import Run
from tillstar.session import materialize
from tillstar.sources.catalog import AUDIT_COLUMN_TYPES, SourceSystem
from tillstar.sources.warehouse import Table, repartition_for_write, arrange_by_key

DEFAULT_SOURCE_SYSTEM = "shop"
# Reset the watermark on overwrite so that it reflects only the new rows.
_LOAD_WATERMARK_ARGS = {"high_water": LOADED_AT, LOADED_AT: None}


def store_bronze(
    table: Table,
    sources: SourceSystem,
    name: str,
    run: Run,
    expected_rows: int,
    source_system: str | None = None,
) -> int:
    """Copy a source to bronze unchanged. The write is committed only if its row count equals ``expected_rows``.

    Existing audit columns, and therefore the load history, are preserved unless ``source_system``
    is given. Otherwise the rows are stamped as a single load at the run timestamp.
    """
    df = normalize_columns(sources.read(name))
    if source_system or not set(AUDIT_COLUMN_TYPES) <= set(df.columns):
        source_system_col = lit(source_system or DEFAULT_SOURCE_SYSTEM)
        df = add_audit_columns(df.drop(*AUDIT_COLUMN_TYPES), "bronze", run).withColumn(
            "_source_system", source_system_col
        )
    return table.replace(
        df,
        key=sources.declared[name].key,
        expected_rows=expected_rows,
        **_LOAD_WATERMARK_ARGS,
    )


def store_silver(
    table: Table, star: Star, name: str, run: Run, cuts: Sequence[int] = ()
) -> int:
    """Rebuild a silver table from all raw source rows, range-partitioned at ``cuts`` (default: those of ``star``).

    A single shuffle both co-locates each key's rows and assigns them to their range. Only a source with a hot key
    needs two, so that each task can first deduplicate that key's rows locally.
    """
    raw_df = star.landed(name)
    key = star.book.sources[name].key
    cuts = cuts or star.cuts(name)
    partitioner = (
        partial(arrange_by_key, cuts=cuts)
        if cuts and not hot_keys(raw_df, {key: raw_df})[key]
        else None
    )
    silver_df = add_audit_columns(
        build_silver_table(name, raw_df, book=star.book, arrange=partitioner),
        "silver",
        run,
    )
    return table.replace(silver_df, key=key, cuts=cuts, **_LOAD_WATERMARK_ARGS)


def _last_key(table: Table, dimension: Dimension) -> int:
    """Return the highest surrogate key ever assigned, even if its version has since been deleted."""
    return max(int(table.marks().get(dimension.key) or 0), 0)


def merge_dimension(
    table: Table,
    dimension: Dimension,
    staged_df: DataFrame,
    run: Run,
    **metadata: object,
) -> int:
    """Merge one row per member into a stored dimension as of the run timestamp. Returns the dimension's row count."""
    existing_df = (
        table.read() if table.exists() else init_dimension(staged_df, dimension, run)
    )
    merge = scd2_merge if dimension.versioned else scd1_upsert
    merged_df = merge(
        existing_df, staged_df, dimension, run, _last_key(table, dimension)
    )
    return table.replace(
        merged_df, key=dimension.id, high_water=dimension.key, by_load=False, **metadata
    )


def restate_dimension(
    table: Table,
    dimension: Dimension,
    observations: DataFrame,
    run: Run,
    member_ids: DataFrame | None = None,
    cuts: Sequence[int] = (),
    **metadata: object,
) -> int:
    """Restate a dimension's SCD2 history from per-load observations. Returns the number of versions that changed.

    If given, ``member_ids`` must include every observed id, and only those members' history is read. A new table
    is range-partitioned at ``cuts``. The ``by_load`` metadata flag records that the entire history is versioned by
    load time, so later loads can extend it incrementally.
    """
    if not table.exists():
        versions_df = add_audit_columns(
            scd2_history(observations, dimension), "dimension", run
        )
        df = versions_df.select(*dimension.stored_columns).unionByName(
            init_dimension(observations, dimension, run)
        )
        return table.replace(
            df,
            key=dimension.id,
            cuts=cuts,
            high_water=dimension.key,
            by_load=True,
            **metadata,
        )
    if member_ids is None:
        existing_df, metadata["by_load"] = table.read(), True
    else:
        existing_df = table.matching(member_ids)
        observations = materialize(observations)
    changes_df = scd2_restate(
        existing_df, observations, dimension, run, _last_key(table, dimension)
    )
    return table.upsert(
        changes_df, [dimension.id, dimension.key], high_water=dimension.key, **metadata
    )


def prepare_fact_for_write(df: DataFrame, run: Run) -> DataFrame:
    """Add the audit columns and the month partition column to fact rows."""
    return derive(
        add_audit_columns(df, "fact", run), **{MONTH_COLUMN: month_of(DATE.key)}
    )


def store_fact(
    table: Table,
    star: Star,
    fact: Fact,
    run: Run,
    applied: Mapping[str, object],
    by_month: bool,
) -> int:
    """Overwrite a fact table. ``by_month`` partitions it by month so that date filters can prune partitions.

    Dimension keys skewed enough to need salting are saved in the table metadata, so reports need not detect them.
    """
    boundaries = star.cuts(next(iter(fact.reads)))
    partition_columns = [MONTH_COLUMN] if by_month else []
    # Add derived and audit columns after the last shuffle to keep the shuffled rows narrow.
    raw_df = derive(
        build_fact(fact, star, fact.raw_columns), **{MONTH_COLUMN: month_of(DATE.key)}
    )
    partitioned_df = repartition_for_write(
        raw_df, fact.grain, boundaries, partition_columns
    )
    column_exprs = {
        column: fact.formulas.get(column, column) for column in fact.columns
    }
    fact_df = prepare_fact_for_write(
        project(
            partitioned_df,
            *partitioned_df.columns[len(raw_df.columns) :],
            **column_exprs,
        ),
        run,
    )
    row_count = table.replace(
        fact_df,
        partition_columns,
        fact.grain,
        boundaries,
        applied=applied,
        built_at=str(run.at),
        hot={},
    )
    if isinstance(star, StoredStar):
        dimension_dfs = {
            dimension.key: star.dimension(dimension)
            for dimension in fact.dimensions
            if dimension is not DATE
        }
        if large_dimensions := {
            key: df for key, df in dimension_dfs.items() if not can_be_broadcast(df)
        }:
            table.mark(
                hot={
                    key: list(frequencies.items())
                    for key, frequencies in hot_keys(
                        table.read(), large_dimensions
                    ).items()
                }
            )
    return row_count
