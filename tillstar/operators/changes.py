"""Change data capture (CDC). A change set has a table's columns, a change type and an optional before image."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillstar.operators.frames import project
from tillstar.operators.joins import null_safe_join

# Change type: INSERT, UPDATE or DELETE. A row with no change type is treated as an upsert.
CHANGE = "_change"
BEFORE = "_before"
SIGN = "_sign"
IS_NOT_DELETED = f"{CHANGE} IS DISTINCT FROM 'DELETE'"


def _before_columns_sql(columns: Sequence[str]) -> str:
    return ", ".join(f"{BEFORE}.{name}" for name in columns)


def _join_before_image(
    new_df: DataFrame, old_df: DataFrame, key_columns: Sequence[str], how: str
) -> DataFrame:
    return new_df.join(
        project(old_df, *key_columns, f"struct(*) AS {BEFORE}"), list(key_columns), how
    )


def _select_changes(
    joined_df: DataFrame, columns: Sequence[str], change_expr: str
) -> DataFrame:
    return project(joined_df, *columns, f"{change_expr} AS {CHANGE}", BEFORE).where(
        f"{CHANGE} IS NOT NULL"
    )


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the change set from ``old_df`` to ``new_df``, comparing only the columns of ``new_df``.

    Keys must be unique and non-null in both inputs. A deleted row keeps only its key and before image.
    """
    value_columns = [name for name in new_df.columns if name not in key_columns]
    change_expr = f"""
        CASE WHEN {BEFORE} IS NULL THEN 'INSERT'
             WHEN _present IS NULL THEN 'DELETE'
             WHEN struct({', '.join(value_columns)}) IS DISTINCT FROM struct({_before_columns_sql(value_columns)}) THEN 'UPDATE'
        END"""
    return _select_changes(
        _join_before_image(
            project(new_df, "*", _present="true"), old_df, key_columns, "full"
        ),
        new_df.columns,
        change_expr,
    )


def get_upsert_changes(
    target_df: DataFrame,
    source_df: DataFrame,
    key_columns: Sequence[str],
    order_column: str,
) -> DataFrame:
    """Return inserts for new source keys, and updates for source rows whose ``order_column`` exceeds the target's."""
    change_expr = f"CASE WHEN {BEFORE} IS NULL THEN 'INSERT' WHEN {order_column} > {BEFORE}.{order_column} THEN 'UPDATE' END"
    return _select_changes(
        _join_before_image(source_df, target_df, key_columns, "left"),
        source_df.columns,
        change_expr,
    )


def apply_changes(
    target_df: DataFrame, changes_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Apply a change set with at most one change per key to ``target_df``. Key matching is null-safe."""
    unchanged_df = null_safe_join(
        target_df, project(changes_df, *key_columns), key_columns, "left_anti"
    )
    return unchanged_df.union(
        project(changes_df.where(IS_NOT_DELETED), *target_df.columns)
    )


def merge_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    key_columns: Sequence[str],
    repartition: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Apply changes like ``apply_changes``, using only the shuffle in ``repartition`` and keeping the columns it adds."""
    incoming_df = project(
        changes_df, *target_df.columns, _arrives="true", _stays=IS_NOT_DELETED
    )
    combined_df = project(target_df, "*", _arrives="false", _stays="true").union(
        incoming_df
    )
    partitioned_df = repartition(combined_df, key_columns)
    partition_columns = partitioned_df.columns[len(combined_df.columns) :]
    window_spec = f"PARTITION BY {', '.join([*partition_columns, *key_columns])} ORDER BY _arrives DESC ROWS UNBOUNDED PRECEDING"
    flagged_df = project(
        partitioned_df, "*", _is_changed=f"first(_arrives) OVER ({window_spec})"
    )
    return project(
        flagged_df.where("_stays AND _arrives = _is_changed"),
        *target_df.columns,
        *partition_columns,
    )


def to_signed_rows(changes_df: DataFrame, *columns: str) -> DataFrame:
    """Expand each change into its after image with sign +1 and its before image with sign -1.

    Summing ``sign * value`` gives the net change to a total.
    """
    after_image = (
        f"CASE WHEN {IS_NOT_DELETED} THEN struct(1 AS {SIGN}, {', '.join(columns)}) END"
    )
    before_image = f"CASE WHEN {BEFORE} IS NOT NULL THEN struct(-1 AS {SIGN}, {_before_columns_sql(columns)}) END"
    return project(changes_df, f"inline(array({after_image}, {before_image}))").where(
        f"{SIGN} IS NOT NULL"
    )
