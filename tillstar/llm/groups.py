"""Skew-resistant joins and connected components, for data where one key holds a large fraction of the rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillstar.llm.steps import (
    get_shuffle_partitions,
    materialize_rows,
    materialize_with_total,
)

# A group is salted once it exceeds 1 / SPLITS_PER_TASK of the average number of rows per task.
SPLITS_PER_TASK = 4


@dataclass(frozen=True)
class GroupStats:
    """Materialized per-group aggregates: one row per ``key``, with the group's row count in ``members``."""

    key: str
    figures: DataFrame
    members: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        having: str = "true",
        among: DataFrame | None = None,
        **aggregates: Column,
    ) -> GroupStats:
        """Aggregate ``df`` by ``key``, keeping groups that satisfy ``having`` and appear in ``among``, if given."""
        agg_columns = [column.alias(name) for name, column in aggregates.items()]
        stats = (
            df.groupBy(key).agg(count("*").alias("members"), *agg_columns).where(having)
        )
        if among is not None:
            stats = stats.join(among, key, "left_semi")
        return cls(key, *materialize_with_total(stats, col("members")))

    def join(
        self, df: DataFrame, lookup: DataFrame | None = None, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to its group aggregates, or to ``lookup``, salting each key in proportion to its group size.

        Fewer than ``SPLITS_PER_TASK`` groups per task can exceed the split size, which bounds the broadcast.
        """
        split_size = self.members // (SPLITS_PER_TASK * get_shuffle_partitions(df)) + 1
        skewed_groups = self.figures.where(col("members") > split_size)
        salt_counts = broadcast(
            skewed_groups.select(
                self.key, ceil(col("members") / split_size).alias("_salts")
            )
        )
        num_salts = coalesce("_salts", lit(1))

        def add_salt(side: DataFrame, salt: Column) -> DataFrame:
            return (
                side.join(salt_counts, self.key, "left")
                .withColumn("_salt", salt)
                .drop("_salts")
            )

        salted = add_salt(df, pmod(xxhash64(*df.columns), num_salts))
        replicated = add_salt(
            self.figures if lookup is None else lookup,
            explode(sequence(lit(0), num_salts - 1)),
        )
        return salted.join(replicated, [self.key, "_salt"], how).drop("_salt")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in ``edges``. The root is the smallest id in its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). Neither increases the edge count, and
    a path graph converges in a number of iterations logarithmic in its length.
    """
    endpoints = [
        greatest(*edges.columns).alias("node"),
        least(*edges.columns).alias("root"),
    ]
    edges = materialize_rows(edges.select(*endpoints).where("node <> root").distinct())
    while True:
        symmetric_edges = edges.union(edges.select("root", "node"))
        internal_nodes = GroupStats.of(
            symmetric_edges,
            "root",
            "lowest < root AND members > 1",
            lowest=F.min("node"),
        )
        if not internal_nodes.members:
            return edges
        large_star_edges = internal_nodes.join(edges, how="left").select(
            "node", coalesce("lowest", "root").alias("root")
        )
        edges = materialize_rows(large_star_edges.distinct())

        multi_root_nodes = GroupStats.of(
            edges, "node", "members > 1", lowest=F.min("root")
        )
        if multi_root_nodes.members:
            relinked_node = when(col("root") > col("lowest"), col("root")).otherwise(
                col("node")
            )
            joined = multi_root_nodes.join(edges, how="left")
            edges = materialize_rows(
                joined.select(
                    relinked_node.alias("node"),
                    coalesce("lowest", "root").alias("root"),
                ).distinct()
            )
