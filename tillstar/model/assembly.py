"""Build fact tables by joining silver rows to their parent tables and looking up dimension members."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tillstar.functions.casts import literal
from tillstar.model.calendar import DATE
from tillstar.model.dimensions import PRODUCT
from tillstar.model.facts import UNIT_COST, Fact, joined_name
from tillstar.operators.frames import project
from tillstar.operators.joins import header_join, key_lookup, point_in_time_join
from tillstar.operators.scd import Dimension
from tillstar.operators.skew import KeyFrequencies
from tillstar.sources.catalog import SOURCES


class DimensionLookup(NamedTuple):
    """Dimension rows to join events against. See ``point_in_time_join`` for ``changes``."""

    rows: DataFrame
    changes: DataFrame | None = None


class FactInputs(Protocol):
    """Provides the silver tables and dimensions needed to build a fact."""

    def silver(self, name: str, *columns: str) -> DataFrame: ...

    def members(
        self, dimension: Dimension, columns: Collection[str]
    ) -> DimensionLookup: ...

    def hot_keys(self, name: str, *columns: str) -> dict[str, KeyFrequencies]: ...


def prepare_dimension_join(
    dimension_df: DataFrame, dimension: Dimension, columns: Collection[str]
) -> DataFrame:
    """Select and alias columns for a join. Only the date dimension is known to be small enough to broadcast."""
    renamed_df = project(
        dimension_df, **{joined_name(dimension, column): column for column in columns}
    )
    return broadcast(renamed_df) if dimension is DATE else renamed_df


def _member_or_unknown(dimension: Dimension, column: str) -> str:
    """Return SQL for a looked-up column, falling back to the unknown member's value for unmatched rows."""
    joined_column = joined_name(dimension, column)
    defaults = dimension.unknown_values
    if column not in defaults:
        return joined_column
    match_column = (
        joined_column
        if column == dimension.key
        else joined_name(dimension, dimension.id)
    )
    return f"if({match_column} IS NULL, {literal(defaults[column])}, {joined_column})"


class _FactBuilder:
    """Builds the joins for one fact, looking up only the dimension columns in ``required_columns``.

    Each lookup runs as soon as its join columns are available. For example, orders are joined to customers before
    being joined to the much larger order lines table. The date lookup needs no shuffle and runs last.
    """

    def __init__(
        self,
        fact: Fact,
        inputs: FactInputs,
        required_columns: dict[Dimension, list[str]],
    ) -> None:
        self.fact = fact
        self.inputs = inputs
        self.wanted = required_columns
        self.pending = [
            dim
            for dim in fact.dimensions
            if dim in required_columns and dim is not DATE
        ]
        self.hot: dict[str, KeyFrequencies] = {}

    def events(self) -> DataFrame:
        """Return the fact's silver rows joined to their parent tables and dimensions."""
        grain_table, *parent_tables = self.fact.reads
        df = self._read(grain_table)
        grain = self.fact.grain
        for name in parent_tables:
            key = SOURCES[name].key
            df = self._look_up_pending(
                header_join(df, self._read(name), key, grain, self.hot[key]), grain
            )
        return self._look_up(df, DATE, grain) if DATE in self.wanted else df

    def _read(self, name: str) -> DataFrame:
        """Read a silver table and apply the dimension lookups that need only its own columns."""
        unused_ids = {
            dimension.id
            for dimension in self.fact.dimensions
            if dimension not in self.wanted
        }
        key = SOURCES[name].key
        columns = [
            column for column in self.fact.reads[name] if column not in unused_ids
        ]
        silver_df = self.inputs.silver(name, key, *columns)
        self.hot |= self.inputs.hot_keys(name, *self._still_to_join(columns))
        enriched_df = self._look_up_pending(silver_df, key)

        # Propagate skew: a hot parent's foreign keys also become hot once its child rows are joined.
        if self.hot.get(key) and (pending_keys := self._still_to_join(columns)):
            hot_parents = silver_df.where(col(key).isin(*self.hot[key])).collect()
            for column in pending_keys:
                frequencies = Counter(self.hot[column])
                for parent in hot_parents:
                    frequencies[parent[column]] += self.hot[key][parent[key]]
                self.hot[column] = {
                    value: frequency
                    for value, frequency in frequencies.items()
                    if value is not None
                }
        return enriched_df

    def _still_to_join(self, columns: list[str]) -> list[str]:
        join_keys = {
            *(dimension.id for dimension in self.pending),
            *(SOURCES[name].key for name in self.fact.reads),
        }
        return [column for column in columns if column in join_keys]

    def _look_up_pending(self, df: DataFrame, key: str) -> DataFrame:
        columns = df.columns if self.pending else ()
        for dimension in list(self.pending):
            if dimension.id in columns and (
                self.fact.event_time in columns or not dimension.versioned
            ):
                self.pending.remove(dimension)
                df = self._look_up(df, dimension, key)
        return df

    def _look_up(self, df: DataFrame, dimension: Dimension, key: str) -> DataFrame:
        """Left join the required dimension columns, with nulls for unmatched rows. No row is added or dropped."""
        lookup = self.inputs.members(dimension, self.wanted[dimension])
        event_time = self.fact.event_time
        scd_columns = ["valid_from", "valid_to"] if dimension.versioned else []
        lookup_df = prepare_dimension_join(
            lookup.rows,
            dimension,
            [dimension.id, *scd_columns, *self.wanted[dimension]],
        )
        lookup_key = joined_name(dimension, dimension.id)
        hot_keys = self.hot.get(dimension.id)
        if dimension is DATE:
            return df.join(
                lookup_df, F.expr(f"date({event_time}) = {lookup_key}"), "left"
            )
        if not dimension.versioned:
            return key_lookup(df, lookup_df, dimension.id, lookup_key, key, hot_keys)
        validity = joined_name(dimension, "valid_from"), joined_name(
            dimension, "valid_to"
        )
        return point_in_time_join(
            df,
            lookup_df,
            dimension.id,
            lookup_key,
            event_time,
            key,
            hot_keys,
            validity,
            lookup.changes,
        )


def build_fact(
    fact: Fact,
    inputs: FactInputs,
    columns: Collection[str] | None = None,
    attributes: Collection[tuple[Dimension, str]] = (),
) -> DataFrame:
    """Build a fact with ``columns`` (all by default), plus dimension ``attributes`` under their joined names.

    Unused lookups are pruned here because Spark would run them even if nothing read their results.
    """
    columns, links = fact.columns if columns is None else columns, fact.links
    exprs = {column: fact.formulas.get(column, column) for column in columns}
    lookup_columns = {column: links[column] for column in columns if column in links}
    lookup_columns |= {joined_name(*attribute): attribute for attribute in attributes}

    required_columns = (
        {PRODUCT: ["cost"]} if any(UNIT_COST in expr for expr in exprs.values()) else {}
    )
    for name, (dimension, column) in lookup_columns.items():
        required_columns.setdefault(dimension, []).append(column)
        preserve_null = name in links and column != dimension.key
        exprs[name] = (
            joined_name(dimension, column)
            if preserve_null
            else _member_or_unknown(dimension, column)
        )
    return project(_FactBuilder(fact, inputs, required_columns).events(), **exprs)
