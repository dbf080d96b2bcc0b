"""Register views in the Spark catalog so other sessions can query the warehouse in SQL without this library."""

from __future__ import annotations

from tillstar.functions.numbers import or_zero
from tillstar.model.calendar import DATE, MONTH_COLUMN, month_of
from tillstar.model.dimensions import CUSTOMER, DIMENSIONS
from tillstar.model.facts import FACTS, SALES
from tillstar.model.views import (
    LIFETIME_METRICS,
    CUSTOMER_ATTRIBUTES,
    LOG_COLUMNS,
    SALE_AMOUNTS,
    SALE_ATTRIBUTES,
    COLUMN_ALIASES,
    get_fact_aggregations,
)
from tillstar.sources.warehouse import Warehouse


def _sales_detail_sql(database: str) -> str:
    columns, joins = list(SALES.ids), []
    for name, attributes in SALE_ATTRIBUTES.items():
        table, key = DIMENSIONS[name].table, DIMENSIONS[name].key
        columns += [
            f"{table}.{column} AS {COLUMN_ALIASES.get(column, column)}"
            for column in attributes
        ]
        partition_condition = (
            f" AND sales.{MONTH_COLUMN} = {month_of(f'{table}.{key}')}"
            if name == DATE.name
            else ""
        )
        joins.append(
            f"JOIN {database}.{table} ON sales.{key} = {table}.{key}{partition_condition}"
        )
    return f"SELECT {', '.join([*columns, *SALE_AMOUNTS])} FROM {database}.{SALES.table} AS sales {' '.join(joins)}"


def _customer_360_sql(database: str) -> str:
    joins = []
    for fact in FACTS.values():
        if aggregations := ", ".join(
            f"{expr} AS {name}"
            for name, expr in get_fact_aggregations(fact, LIFETIME_METRICS).items()
        ):
            subquery = f"SELECT customer_id, {aggregations} FROM {database}.{fact.table} GROUP BY customer_id"
            joins.append(f"LEFT JOIN ({subquery}) USING (customer_id)")
    columns = [
        *CUSTOMER_ATTRIBUTES,
        *(
            f"{or_zero(name)} AS {name}" if name.startswith("total_") else name
            for name in LIFETIME_METRICS
        ),
    ]
    current_filter = "is_current AND customer_id IS NOT NULL"
    return f"SELECT {', '.join(columns)} FROM {database}.{CUSTOMER.table} {' '.join(joins)} WHERE {current_filter}"


def register_gold(warehouse: Warehouse, database: str) -> None:
    """Create or replace permanent views in ``database``: one per stored dimension and fact, plus the reporting views.

    Each view switches atomically to its table's current files and persists as long as the session's catalog does.
    """
    tables = {
        model.table: warehouse.gold(model.table)
        for model in [*DIMENSIONS.values(), *FACTS.values()]
    }
    definitions = {name: table.as_query() for name, table in tables.items()} | {
        "vw_run_history": f"SELECT {', '.join(LOG_COLUMNS)} FROM ({warehouse.run_log.as_query()})",
        "vw_sales_detail": _sales_detail_sql(database),
        "vw_customer_360": _customer_360_sql(database),
    }
    warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, query in definitions.items():
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
