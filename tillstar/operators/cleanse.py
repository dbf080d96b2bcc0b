"""Column normalization, type casting, audit columns and deduplication for landed data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType, IntegralType, StructType

from tillstar.functions.casts import literal, strict_cast
from tillstar.operators.frames import aggregate, derive, project
from tillstar.run import Run

LOADED_AT = "_loaded_at"
PRECEDENCE = "_precedence"

# The (timestamp, run ID) audit column names for each table type.
AUDIT_COLUMNS = {
    "bronze": (LOADED_AT, "_ingestion_id"),
    "silver": ("_processed_at", "_silver_run_id"),
    "dimension": ("_updated_at", "_dim_run_id"),
    "fact": ("_fact_loaded_at", "_fact_run_id"),
}

# Maps a column name to a function that builds its replacement SQL expression.
ColumnRules = Mapping[str, Callable[[str], str]]


def normalize_columns(
    df: DataFrame, convert_case: Callable[[str], str] = str.lower
) -> DataFrame:
    """Convert all column names to the same case."""
    names = [convert_case(name) for name in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"Column names differ only in case: {df.columns}")
    return df if names == df.columns else df.toDF(*names)


def add_audit_columns(df: DataFrame, table_type: str, run: Run) -> DataFrame:
    """Add the run timestamp and run ID to every row."""
    time_column, id_column = AUDIT_COLUMNS[table_type]
    return derive(df, **{time_column: literal(run.at), id_column: literal(run.id)})


def loaded_after(watermark: str | None) -> str:
    """Build a SQL predicate for rows loaded after ``watermark``, a timestamp string. None matches all rows."""
    return (
        "true"
        if watermark is None
        else f"{LOADED_AT} > TIMESTAMP_NTZ {literal(watermark)}"
    )


def conform_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``. An invalid cast fails the job.

    Fractional values are rounded rather than truncated when cast to an integer type.
    """
    casts = {}
    for field in schema:
        source_type = df.schema[field.name].dataType
        if source_type != field.dataType:
            needs_rounding = isinstance(source_type, FractionalType) and isinstance(
                field.dataType, IntegralType
            )
            expr = f"round({field.name})" if needs_rounding else field.name
            casts[field.name] = strict_cast(expr, field.dataType.simpleString())
    typed_df = derive(df, **casts)
    return typed_df if df.columns == schema.names else project(typed_df, *schema.names)


def standardize(df: DataFrame, rules: ColumnRules) -> DataFrame:
    """Apply each column's rule, skipping columns that are missing from ``df``."""
    return derive(
        df, **{name: rule(name) for name, rule in rules.items() if name in df.columns}
    )


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str = LOADED_AT,
    keep_precedence: bool = False,
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` per key, breaking ties by the greatest values in column order.

    The result does not depend on row order or partitioning. Partial aggregation means each task
    shuffles at most one row per key, regardless of the number of duplicates.

    ``keep_precedence`` adds the selected row's ordering struct, for comparison with later records.
    """
    order_columns = [
        name for name in dict.fromkeys([order_by, *df.columns]) if name not in keys
    ]
    if not order_columns:
        return df.distinct()
    latest_df = aggregate(
        df, keys, **{PRECEDENCE: f"max(struct({', '.join(order_columns)}))"}
    )
    columns = [name if name in keys else f"{PRECEDENCE}.{name}" for name in df.columns]
    return project(latest_df, *columns, *([PRECEDENCE] if keep_precedence else []))
