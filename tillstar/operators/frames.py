"""DataFrame helpers for named SQL expressions, unions, and small DataFrames built from settings or logs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.functions.casts import literal


def _alias_expressions(columns: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS {name}" for name, expr in columns.items()]


def project(df: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` columns, followed by the computed ``columns``."""
    return df.selectExpr(*kept, *_alias_expressions(columns))


def derive(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input values."""
    return (
        df.withColumns({name: F.expr(expr) for name, expr in columns.items()})
        if columns
        else df
    )


def aggregate(df: DataFrame, by: Iterable[str], /, **columns: str) -> DataFrame:
    """Aggregate to one row per ``by`` group, or to a single row if ``by`` is empty."""
    if not columns:
        return project(df, *by).distinct()
    return df.groupBy(*map(F.expr, by)).agg(*map(F.expr, _alias_expressions(columns)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str | int, DataFrame], tag_column: str) -> DataFrame:
    """Apply ``union_all`` with a leading ``tag_column`` that identifies each row's source DataFrame."""
    return union_all(
        df.selectExpr(f"{literal(label)} AS {tag_column}", "*")
        for label, df in dfs.items()
    )


def literal_frame(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )
