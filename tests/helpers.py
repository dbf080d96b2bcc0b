"""Test helpers for building small DataFrames, comparing them with rows or DuckDB results, and injecting failures."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.operators.frames import literal_frame
from tillstar.sources.warehouse import Table

# Surrogate key values are arbitrary, so the reference SQL cannot reproduce them.
SURROGATE_KEYS = {"customer_key", "product_key", "campaign_key", "coupon_key"}
RUN_AUDIT_COLUMNS = {
    "ingestion_id",
    "silver_run_id",
    "gold_run_id",
    "_silver_run_id",
    "_processed_at",
}
SPARK_TYPES = {"varchar": "string", "timestamp": "timestamp_ntz"}


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    names = StructType.fromDDL(schema).names
    return literal_frame(spark, [dict(zip(names, row)) for row in rows], schema)


def run_sql(query: str, landing_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for path in [
        *Path(landing_dir).glob("raw_*.parquet"),
        Path(landing_dir) / "run_logs.parquet",
    ]:
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.sql(query)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return [repr(non_floats), [value for value in row if isinstance(value, float)]]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floating-point values."""
    actual_rows, expected_rows = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"\n{left}\n{right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, query: str, landing_dir: str) -> None:
    """Assert that the schema and rows match the query result, ignoring surrogate key values and run audit columns."""
    expected = run_sql(query, landing_dir)
    types = [
        SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual.drop(*RUN_AUDIT_COLUMNS).dtypes == list(
        zip(expected.columns, types)
    ), f"\n{actual.dtypes}\n{types}"
    compared_columns = [name for name in expected.columns if name not in SURROGATE_KEYS]
    assert_same_rows(
        actual.select(compared_columns), expected.select(*compared_columns).fetchall()
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def unreadable(files: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt local files so that reading any of them fails."""
    contents = {
        path: path.read_bytes()
        for path in (Path(file.removeprefix("file://")) for file in files)
    }
    for path in contents:
        path.write_bytes(b"not parquet")
    try:
        yield
    finally:
        for path, content in contents.items():
            path.write_bytes(content)


@contextmanager
def failing_writes(table_name: str, after_publishing: bool = False) -> Iterator[None]:
    """Fail writes to one table once its data files are written, just before or after the manifest is published."""
    original_publish = Table._publish

    def failing_publish(table: Table, manifest: object) -> None:
        should_fail = table.path.endswith(f"/{table_name}")
        if after_publishing or not should_fail:
            original_publish(table, manifest)
        if should_fail:
            raise OSError("failure staged by the test")

    with patch.object(Table, "_publish", failing_publish):
        yield
