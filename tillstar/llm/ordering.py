"""Prefix sums and lags over a total order, without sorting a whole table or a large group in a single task.

The key space is partitioned into ranges of roughly equal size. Window functions run within each range, and only one
subtotal or boundary row is carried over to the next. Results do not depend on the choice of range bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    get,
    lag,
    lit,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillstar.functions.search import count_below, numeric_array_literal
from tillstar.llm.steps import get_shuffle_partitions
from tillstar.operators.joins import null_safe_join

RANGES_PER_TASK = 8


def _sample_range_bounds(df: DataFrame, key_col: str) -> list[int]:
    """Return the sorted distinct keys of a fixed-size, hash-based sample of rows."""
    keys = df.select(key_col).where(col(key_col).isNotNull())
    return sorted(
        {
            row[0]
            for row in keys.orderBy(xxhash64(key_col)).take(
                RANGES_PER_TASK * get_shuffle_partitions(df)
            )
        }
    )


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    outline: DataFrame | None = None,
    group_attributes: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``amount`` per ``within`` group, ordered by ``order_by``.

    The first ``order_by`` column must be an integer with few duplicates. ``df`` is read three times and shuffled once.
    If it is expensive to compute, pass ``outline`` to replace two of the reads: a projection of the same rows with
    just that integer, the group keys and the amount's inputs. ``group_attributes`` has one row per group. Its columns
    are added through the per-range join, which avoids joining ``df`` on a potentially skewed group key.
    """
    outline = df if outline is None else outline
    range_id = count_below(
        _sample_range_bounds(outline, order_by[0]), col(order_by[0])
    ).alias("_lane")
    # A single non-null key lets the join and the window share a shuffle.
    partition_key = to_json(struct(*within, "_lane")).alias("_cell")

    def sum_preceding(values: Column, window: Window) -> Column:
        return coalesce(
            F.sum(values).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    range_totals = outline.groupBy(*within, range_id).agg(
        F.sum(amount).alias("_amount")
    )
    range_totals = range_totals.withColumn(
        output_col,
        sum_preceding(col("_amount"), Window.partitionBy(*within).orderBy("_lane")),
    )
    if group_attributes is not None:
        range_totals = null_safe_join(range_totals, group_attributes, within, "left")
    range_offsets = range_totals.select("*", partition_key).drop(
        *within, "_lane", "_amount"
    )
    joined = (
        df.select("*", range_id)
        .select("*", partition_key)
        .join(range_offsets, "_cell", "left")
    )
    local_sum = sum_preceding(amount, Window.partitionBy("_cell").orderBy(*order_by))
    return joined.withColumn(output_col, col(output_col) + local_sum).drop(
        "_cell", "_lane"
    )


def with_cyclic_lag(
    df: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the previous row's ``value_col`` when ordered by the integer ``key_col``. The first row
    wraps around to the last.

    Null keys sort first, and ties are broken by value. The rows are shuffled once, with each range's last row
    replicated into the next range.
    """
    upper_bounds = sorted(
        {*_sample_range_bounds(df, key_col), df.agg(F.max(key_col)).first()[0] or 0}
    )
    bucketed = df.withColumn("_lane", count_below(upper_bounds, col(key_col)))
    is_boundary = col(key_col) == get(
        numeric_array_literal(upper_bounds), col("_lane").cast("int")
    )
    replicated = bucketed.withColumn(
        "_guest", explode(sequence(lit(0), when(is_boundary, 1).otherwise(0)))
    )
    replicated = replicated.withColumn(
        "_lane", (col("_lane") + col("_guest")) % len(upper_bounds)
    )
    previous_value = lag(value_col).over(
        Window.partitionBy("_lane").orderBy(desc("_guest"), key_col, value_col)
    )
    return (
        replicated.withColumn(output_col, previous_value)
        .where("_guest = 0")
        .select(*df.columns, output_col)
    )
