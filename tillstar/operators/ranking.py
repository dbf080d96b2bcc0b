"""Top-k selection and consecutive row numbering without sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, row_number

from tillstar.operators.frames import aggregate, derive, project
from tillstar.operators.joins import null_safe_join
from tillstar.session import materialize


def top_k(
    df: DataFrame,
    order_by: Sequence[Column],
    k: int,
    rank_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, optionally per group, numbered from 1 in ``rank_column``.

    Spark applies small limits before the shuffle, so each task emits at most ``k`` rows per group.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return number_rows(df, order_by, rank_column, within).where(
            f"{rank_column} <= {k}"
        )
    ranked_df = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    return derive(
        ranked_df.where(f"{rank_column} <= {k}"),
        **{rank_column: f"bigint({rank_column})"},
    )


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the ``n`` rows with the smallest keys for a deterministic spot check."""
    return df.orderBy(asc_nulls_last(key)).limit(n)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    output_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Number rows from 1 by ``order_by``, optionally within groups of any size.

    Rows are range-partitioned evenly and numbered within each partition. Only a partition's last
    group can continue into the next, so the offset table needs at most two rows per partition.
    The partitions are materialized first because their boundaries are determined by sampling.
    """
    partitioned_df = materialize(
        derive(df.repartitionByRange(*within, *order_by), _slice="spark_partition_id()")
    )
    partition_keys = ["_slice", *within]

    counts = aggregate(partitioned_df, partition_keys, _rows="count(*)")
    if within:
        group_expr = f"struct({', '.join(within)}, _rows)"
        boundary_groups = aggregate(
            counts,
            ["_slice"],
            _ends=f"array_distinct(array(min({group_expr}), max({group_expr})))",
        )
        counts = project(boundary_groups, "_slice", "inline(_ends)")
    running_total = F.sum("_rows").over(Window.partitionBy(*within).orderBy("_slice"))
    offsets = project(
        counts.withColumn("_so_far", running_total),
        *partition_keys,
        _offset="_so_far - _rows",
    )

    ranked_df = partitioned_df.withColumn(
        "_place",
        row_number().over(Window.partitionBy(*partition_keys).orderBy(*order_by)),
    )
    joined_df = null_safe_join(ranked_df, broadcast(offsets), partition_keys, "left")
    return project(
        joined_df, *df.columns, **{output_column: "coalesce(_offset, 0) + _place"}
    )
