"""Type validation for numeric and date columns that are ingested as strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.casts import read_date, read_integer
from tillstar.functions.numbers import or_zero
from tillstar.model.star import Star, open_star
from tillstar.operators.cleanse import LOADED_AT, ColumnRules, standardize
from tillstar.operators.frames import aggregate, derive, project
from tillstar.operators.joins import header_join
from tillstar.operators.skew import hot_keys
from tillstar.session import materialize, scratch_path
from tillstar.sources.warehouse import Table

INVENTORY_PARSERS = {"stock_qty": read_integer, "restock_date": read_date}
INGESTION_ID = "_ingestion_id"


def find_unparseable_values(
    df: DataFrame, parsers: ColumnRules, id_cols: Sequence[str]
) -> DataFrame:
    """Return one row per value that parses to null, including null inputs."""
    check_structs = ", ".join(
        f"struct('{name}' AS column_name, {name} AS raw_value, {parse(name)} IS NULL AS bad)"
        for name, parse in parsers.items()
    )
    return (
        project(df, *id_cols, f"inline(array({check_structs}))")
        .where("bad")
        .drop("bad")
    )


def store_parseable_loads(
    df: DataFrame, parsers: ColumnRules, table: Table
) -> DataFrame:
    """Cast the loads whose non-null values all parse and overwrite ``table`` with them. Return each load's status."""
    is_invalid = " OR ".join(
        f"({name} IS NOT NULL AND {parse(name)} IS NULL)"
        for name, parse in parsers.items()
    )
    counts_df = aggregate(
        df, [INGESTION_ID], total_rows="count(*)", bad_rows=f"count_if({is_invalid})"
    )
    status_df = materialize(
        derive(counts_df, status="if(bad_rows > 0, 'FAILED', 'SUCCESS')")
    )
    valid_loads_df = project(status_df.where("bad_rows = 0"), INGESTION_ID)
    hot_load_ids = hot_keys(df, {INGESTION_ID: status_df})[INGESTION_ID]
    table.replace(
        standardize(
            header_join(df, valid_loads_df, INGESTION_ID, hot=hot_load_ids), parsers
        )
    )
    return status_df


def uncastable_rows(spark: SparkSession, source: str | Star) -> DataFrame:
    """Find null or unparseable stock quantities and restock dates in all landed inventory rows."""
    landed_df = open_star(spark, source).landed("inventory")
    return find_unparseable_values(
        landed_df, INVENTORY_PARSERS, ["inventory_id", LOADED_AT]
    )


def strict_type_check(
    spark: SparkSession, source: str | Star, target: str | None = None
) -> DataFrame:
    """Write the inventory loads with no parse failures to ``target`` and report the status of every load."""
    table = Table(spark, target or scratch_path(spark, "typed-inventory"))
    status_df = store_parseable_loads(
        open_star(spark, source).landed("inventory"), INVENTORY_PARSERS, table
    )
    stored_totals_df = aggregate(
        table.read(),
        [INGESTION_ID],
        rows_stored="count(*)",
        stock_total="sum(stock_qty)",
    )
    return derive(
        status_df.join(stored_totals_df, INGESTION_ID, "left"),
        rows_stored=or_zero("rows_stored"),
    )
