"""Helpers shared by all operators for passing through input columns and materializing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstar.session import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class PassthroughColumns:
    """Temporarily renames the columns an operator does not read, to avoid collisions with its intermediate columns."""

    def __init__(self, df: DataFrame, *input_cols: str) -> None:
        self._names = {
            name.lower() if name.lower() in input_cols else f"_passenger{index}": name
            for index, name in enumerate(df.columns)
        }
        self.rows = df.toDF(*self._names)

    def restore(self, df: DataFrame, *output_cols: str) -> DataFrame:
        """Restore the original column names and append ``output_cols``, replacing any columns of the same name."""
        original_cols = [
            col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in output_cols
        ]
        return df.select(*original_cols, *output_cols)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize_rows(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and let Spark clean up the upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_with_total(df: DataFrame, value_col: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` with ``materialize_rows`` and sum ``value_col`` in the same pass."""
    observation = Observation()
    materialized_df = materialize_rows(
        df.observe(observation, F.sum(value_col).alias("total"))
    )
    return materialized_df, observation.get["total"] or 0
