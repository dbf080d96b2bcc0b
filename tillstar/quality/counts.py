"""Row count reconciliation across the source, bronze, silver and fact tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.numbers import or_zero, percent, sum_amounts
from tillstar.model.facts import PAYMENTS, RETURNS, SALES, SHIPMENTS, Fact
from tillstar.model.silver import is_valid
from tillstar.model.star import Star, open_star
from tillstar.operators.cleanse import (
    AUDIT_COLUMNS,
    LOADED_AT,
    conform_types,
    add_audit_columns,
)
from tillstar.operators.frames import (
    aggregate,
    derive,
    literal_frame,
    project,
    union_all,
    union_tagged,
)
from tillstar.operators.joins import key_lookup, join_coarser_aggregate
from tillstar.operators.ranking import preview
from tillstar.run import Run
from tillstar.sources.catalog import SourceSystem
from tillstar.sources.warehouse import Warehouse


def _add_row_counts(
    tables_df: DataFrame, **table_groups: Mapping[str, DataFrame]
) -> DataFrame:
    """Add one row count column per table group for each ``table_name``, computed in a single job."""
    marker_dfs = [
        union_tagged(
            {name: project(df, **{group: "1"}) for name, df in tables.items()},
            "table_name",
        )
        for group, tables in table_groups.items()
        if tables
    ]
    unioned_df = union_all(
        [derive(tables_df, **dict.fromkeys(table_groups, "int(NULL)")), *marker_dfs]
    )
    metadata_aggs = {
        name: f"max({name})" for name in tables_df.columns if name != "table_name"
    }
    return aggregate(
        unioned_df,
        ["table_name"],
        **metadata_aggs,
        **{group: f"count({group})" for group in table_groups},
    )


def source_inventory(
    spark: SparkSession, sources: SourceSystem, expected: Iterable[str] | None = None
) -> DataFrame:
    """Check each expected source's existence and row count before a load. Defaults to all declared sources."""
    present = {
        name: sources.has(name)
        for name in map(str.lower, sources.declared if expected is None else expected)
    }
    entries = [
        {"table_name": name, "present": exists} for name, exists in present.items()
    ]
    tables_df = literal_frame(spark, entries, "table_name string, present boolean")
    counts_df = _add_row_counts(
        tables_df,
        row_count={name: sources.read(name) for name in present if present[name]},
    )
    return derive(counts_df, row_count="if(present, row_count, NULL)")


def reconcile_counts(warehouse: Warehouse, sources: SourceSystem) -> DataFrame:
    """Compare source and bronze row counts per table, with an overall match flag. Missing tables count as 0."""
    bronze_tables = {name.upper(): warehouse.bronze(name) for name in sources.declared}
    counts_df = _add_row_counts(
        literal_frame(
            warehouse.spark,
            [{"table_name": name} for name in bronze_tables],
            "table_name string",
        ),
        source_rows={
            name.upper(): sources.read(name)
            for name in sources.declared
            if sources.has(name)
        },
        bronze_rows={
            name: table.read()
            for name, table in bronze_tables.items()
            if table.exists()
        },
    )
    counts_match = "bronze_rows = source_rows"
    comparison_df = derive(
        counts_df,
        diff="bronze_rows - source_rows",
        status=f"if({counts_match}, 'OK', 'MISMATCH')",
    )
    return join_coarser_aggregate(
        comparison_df, aggregate(counts_df, [], all_match=f"every({counts_match})")
    )


def _flag_valid_rows(star: Star, name: str) -> DataFrame:
    """Return the key and a validity flag for every landed row of a source."""
    source = star.book.sources[name]
    return project(
        conform_types(star.landed(name), source.schema),
        key=source.key,
        valid=is_valid(name, star.book),
    )


def retention_report(spark: SparkSession, source: str | Star) -> DataFrame:
    """Count the landed rows per source that cleansing retains, rejects as invalid or drops as superseded."""
    star = open_star(spark, source)
    flagged_df = union_tagged(
        {name.upper(): _flag_valid_rows(star, name) for name in star.book.sources},
        "table_name",
    )
    per_key_df = aggregate(
        flagged_df, ["table_name", "key"], landed="count(*)", valid="count_if(valid)"
    )
    counts_df = aggregate(
        per_key_df,
        ["table_name"],
        landed="sum(landed)",
        valid="sum(valid)",
        kept="count_if(valid > 0)",
    )

    tables_df = literal_frame(
        spark,
        [{"table_name": name.upper()} for name in star.book.sources],
        "table_name string",
    )
    landed_count, valid_count, retained_count = map(
        or_zero, ["landed", "valid", "kept"]
    )
    return project(
        tables_df.join(counts_df, "table_name", "left"),
        "table_name",
        bronze_rows=landed_count,
        silver_rows=retained_count,
        invalid_rows=f"{landed_count} - {valid_count}",
        superseded_rows=f"{valid_count} - {retained_count}",
        diff=f"{retained_count} - {landed_count}",
        pct_kept=percent(retained_count, landed_count),
    )


def _find_dropped_records(star: Star, fact: Fact) -> DataFrame:
    """Return the control amount and first failed parent join for each silver record missing from ``fact``."""
    grain_table, *parent_tables = fact.reads
    df = star.silver(grain_table, fact.grain, *fact.reads[grain_table])
    when_clauses = []
    for depth, (child, parent) in enumerate(pairwise(fact.reads), start=1):
        key, *remaining_keys = (
            star.book.sources[table].key for table in (parent, *parent_tables[depth:])
        )
        parent_df = aggregate(
            _flag_valid_rows(star, parent),
            [f"key AS {key}"],
            **{f"{parent}_kept": "bool_or(valid IS TRUE)"},
        )
        if remaining_keys:
            parent_df = parent_df.join(
                star.silver(parent, key, remaining_keys[0]), key, "left"
            )
        lookup_df = parent_df.withColumnRenamed(key, "_parent")
        hot_keys = star.hot_keys(child, key)[key]
        df = key_lookup(df, lookup_df, key, "_parent", fact.grain, hot_keys).drop(
            "_parent"
        )
        when_clauses += [
            f"WHEN {key} IS NULL THEN '{key} is null'",
            f"WHEN {parent}_kept IS NULL THEN '{key} never landed'",
            f"WHEN NOT {parent}_kept THEN '{key} has no valid row'",
        ]
    amount_expr = fact.formulas.get(fact.control_column, fact.control_column)
    return project(
        df, reason=f"CASE {' '.join(when_clauses)} END", lost=amount_expr
    ).where("reason IS NOT NULL")


def lost_records(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return the count and total amount of orphaned silver records dropped from each fact, by reason.

    A parent that never landed may be late-arriving; one without a valid row must be corrected at the source.
    """
    star = open_star(spark, source)
    dropped_dfs = {
        fact.table.upper(): _find_dropped_records(star, fact)
        for fact in (SALES, PAYMENTS, SHIPMENTS, RETURNS)
    }
    unioned_df = union_tagged(dropped_dfs, "fact_name")
    return aggregate(
        unioned_df,
        ["fact_name", "reason"],
        lost_rows="count(*)",
        lost_amount=sum_amounts("lost"),
    )


def lineage_rollup(
    spark: SparkSession, source: str | Star, name: str = "orders"
) -> DataFrame:
    """Count the rows of a silver table by ingestion batch and silver run."""
    silver_df = open_star(spark, source).silver(name)
    processed_at_col, run_id_col = AUDIT_COLUMNS["silver"]
    if run_id_col not in silver_df.columns:
        silver_df = add_audit_columns(silver_df, "silver", Run.start("silver"))
    return aggregate(
        silver_df,
        ["_ingestion_id", LOADED_AT, run_id_col, processed_at_col],
        row_count="count(*)",
    )


def table_preview(
    spark: SparkSession,
    source: str | Star,
    name: str = "order_items",
    columns: Iterable[str] = (
        "quantity",
        "unit_price",
        "discount",
        "tax",
        "line_total",
    ),
    n: int = 5,
) -> DataFrame:
    """Return the key and selected columns of the first ``n`` silver rows in key order."""
    star = open_star(spark, source)
    key = star.book.sources[name].key
    return preview(star.silver(name, *dict.fromkeys([key, *columns])), key, n)
