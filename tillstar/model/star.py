"""Read access to the star schema, either stored in a warehouse or computed from raw landing data.

Reports query a ``Star`` for a fact's rows with the attributes they need, such as
``star.rows(SALES, "date.year", "product.brand", "net_revenue")``, and get the same result from either backend.

A ``Star`` opens each table once, so all parts of a report see the same snapshot. Create a new one to see later writes.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping
from copy import copy
from functools import wraps
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstar.functions.casts import literal
from tillstar.model.assembly import DimensionLookup, prepare_dimension_join, build_fact
from tillstar.model.calendar import DATE, MONTH_COLUMN, build_date_dimension, month_of
from tillstar.model.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    PRODUCT,
    SOURCE_OF,
    stage_customers,
    stage_products,
)
from tillstar.model.facts import FACTS, Fact, joined_name
from tillstar.model.silver import SHOP_REGISTRY, SourceRegistry, build_silver_table
from tillstar.operators.cleanse import LOADED_AT
from tillstar.operators.frames import derive, project
from tillstar.operators.joins import END_OF_TIME, header_join
from tillstar.operators.scd import (
    START_OF_TIME,
    Dimension,
    assign_surrogate_keys,
    scd2_history,
    build_unknown_member,
)
from tillstar.operators.skew import KeyFrequencies, hot_keys
from tillstar.sources.catalog import SOURCE_BY_KEY, SOURCES
from tillstar.sources.landing import Landing
from tillstar.sources.warehouse import Warehouse

T = TypeVar("T")


class Attribute(NamedTuple):
    """A column of a dimension or a fact, written like ``customer.country`` or ``returns.reason``."""

    owner: Dimension | Fact
    column: str

    @classmethod
    def named(cls, name: str) -> Attribute:
        table, _, column = name.partition(".")
        owner = DIMENSIONS.get(table) or FACTS.get(table)
        if not owner or column not in owner.columns:
            valid_names = (
                [f"{table}.{column}" for column in owner.columns]
                if owner
                else [*DIMENSIONS, *FACTS]
            )
            raise ValueError(
                f"Unknown attribute {name!r}; see {', '.join(valid_names)}"
            )
        return cls(owner, column)

    def reaches(self, fact: Fact) -> bool:
        """Return whether this attribute belongs to the fact or its dimensions, and so can filter or group its rows."""
        return self.owner is fact or self.owner in fact.dimensions

    @property
    def joined(self) -> str:
        """Return this attribute's column name after a fact is joined to its dimensions."""
        return self.column if isinstance(self.owner, Fact) else joined_name(*self)


def _filter_condition(column_name: str, criterion: object) -> Column:
    column = col(column_name)
    if callable(criterion):
        return criterion(column)
    allowed_values = (
        list(criterion)
        if isinstance(criterion, (list, tuple, set, frozenset, range))
        else [criterion]
    )
    condition = column.isin([value for value in allowed_values if value is not None])
    return condition | column.isNull() if None in allowed_values else condition


def _memoize_method(method: Callable[..., T]) -> Callable[..., T]:
    """Memoize a method by its arguments. DataFrames are lazy, so no rows are cached."""

    @wraps(method)
    def wrapper(star: Star, *args: object) -> T:
        if (method, args) not in star.known:
            star.known[method, args] = method(star, *args)
        return star.known[method, args]

    return wrapper


class Star(ABC):
    """Base class for querying facts and dimensions with a set of active filters (``selection``)."""

    def __init__(self, spark: SparkSession, book: SourceRegistry) -> None:
        self.spark, self.book = spark, book
        self.selection: tuple[tuple[Attribute, object], ...] = ()
        self.known: dict[tuple, object] = {}

    @abstractmethod
    def landed(self, name: str) -> DataFrame:
        """Return all raw rows of a source."""

    @abstractmethod
    def silver(self, name: str, *columns: str) -> DataFrame:
        """Return the given columns of a silver table, or all columns by default."""

    @abstractmethod
    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return a dimension table, including its unknown member."""

    @abstractmethod
    def hot_keys(self, name: str, *columns: str) -> dict[str, KeyFrequencies]:
        """Return the skewed foreign key values in a source's ``columns`` that joins should salt."""

    @abstractmethod
    def run_log(self) -> DataFrame:
        """Return the run log, with one row per run and table written."""

    @abstractmethod
    def _join(
        self, fact: Fact, columns: Collection[str], attributes: Collection[Attribute]
    ) -> DataFrame:
        """Return the fact's ``columns`` joined with the dimension ``attributes``."""

    def members(
        self, dimension: Dimension, columns: Collection[str]
    ) -> DimensionLookup:
        """Return the lookup that events are joined to for the given dimension ``columns``."""
        return DimensionLookup(self.dimension(dimension))

    def progress(self) -> dict[str, str | None]:
        """Return each stored table's high-water mark: its latest load, or a dimension's last surrogate key."""
        return {}

    def cuts(self, name: str) -> list[int]:
        """Return the range partition boundaries for a source's key, if available without scanning the source."""
        return []

    def stage(
        self, dimension: Dimension, cleaned_df: DataFrame | None = None
    ) -> DataFrame:
        """Transform cleaned rows into a dimension's staging schema, reading its silver table by default."""
        cleaned_df = (
            self.silver(SOURCE_OF[dimension]) if cleaned_df is None else cleaned_df
        )
        if dimension is CUSTOMER:
            return stage_customers(cleaned_df)
        if dimension is PRODUCT:
            product_hot_keys = self.hot_keys("products", "category_id", "supplier_id")
            return stage_products(
                cleaned_df,
                self.silver("categories"),
                self.silver("suppliers"),
                product_hot_keys,
            )
        return project(cleaned_df, *dimension.staged_columns)

    def observations(
        self, dimension: Dimension, ids_df: DataFrame | None = None
    ) -> DataFrame:
        """Return one staged row per dimension member and load, optionally limited to the ids in ``ids_df``."""
        source = SOURCE_OF[dimension]
        raw_df = (
            self.landed(source)
            if ids_df is None
            else self.landed(source).join(ids_df, dimension.id, "left_semi")
        )
        return self.stage(
            dimension, build_silver_table(source, raw_df, per_load=True, book=self.book)
        )

    def where(self, filters: Mapping[str, object] | None) -> Star:
        """Return a copy with additional filters. Each applies only to the facts related to its attribute.

        ``filters`` maps attribute names to a value, a list of values, or a function from a column to a condition.
        """
        star = copy(self)
        star.selection += tuple(
            (Attribute.named(name), criterion)
            for name, criterion in (filters or {}).items()
        )
        return star

    def ignoring(self, dimension: Dimension) -> Star:
        """Return a copy without the filters on ``dimension``."""
        star = copy(self)
        star.selection = tuple(
            entry for entry in self.selection if entry[0].owner is not dimension
        )
        return star

    def selected(self, dimension: Dimension) -> DataFrame:
        """Return the dimension rows that match the active filters on that dimension."""
        dimension_df = self.dimension(dimension)
        for attribute, criterion in self.selection:
            if attribute.owner is dimension:
                dimension_df = dimension_df.where(
                    _filter_condition(attribute.column, criterion)
                )
        return dimension_df

    def rows(self, fact: Fact, /, *names: str, **aliases: str) -> DataFrame:
        """Return the filtered fact rows with the requested columns and point-in-time dimension attributes.

        Only dimensions that are selected or filtered on are joined. Each output column takes its
        unqualified name, or its alias if passed as a keyword argument.
        """
        requested = [
            (name.rpartition(".")[2], name) for name in dict.fromkeys(names)
        ] + list(aliases.items())
        outputs = [
            (alias, Attribute.named(name if "." in name else f"{fact.name}.{name}"))
            for alias, name in requested
        ]
        if unrelated := [
            alias for alias, attribute in outputs if not attribute.reaches(fact)
        ]:
            raise ValueError(f"{fact.table} is not related to {', '.join(unrelated)}")

        filters = [
            (attribute, criterion)
            for attribute, criterion in self.selection
            if attribute.reaches(fact)
        ]
        required_attributes = dict.fromkeys(
            [
                *(attribute for _, attribute in outputs),
                *(attribute for attribute, _ in filters),
            ]
        )
        fact_columns = [
            attribute.column
            for attribute in required_attributes
            if attribute.owner is fact
        ]
        joined_df = self._join(
            fact,
            fact_columns,
            [
                attribute
                for attribute in required_attributes
                if attribute.owner is not fact
            ],
        )
        for attribute, criterion in filters:
            joined_df = joined_df.where(_filter_condition(attribute.joined, criterion))
        return project(
            joined_df,
            *[f"{attribute.joined} AS {alias}" for alias, attribute in outputs],
        )


class StoredStar(Star):
    """A star schema materialized in the warehouse by a refresh. Tables include their audit columns."""

    def __init__(
        self, warehouse: Warehouse, book: SourceRegistry = SHOP_REGISTRY
    ) -> None:
        super().__init__(warehouse.spark, book)
        self.warehouse = warehouse

    def landed(self, name: str) -> DataFrame:
        return self._read("bronze", name)

    def silver(self, name: str, *columns: str) -> DataFrame:
        return (
            project(self._read("silver", name), *columns)
            if columns
            else self._read("silver", name)
        )

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self._read("gold", dimension.table)

    def fact(self, fact: Fact) -> DataFrame:
        """Return all stored rows of a fact, ignoring the active filters."""
        return self._read("gold", fact.table)

    @_memoize_method
    def hot_keys(self, name: str, *columns: str) -> dict[str, KeyFrequencies]:
        dimension_dfs = {
            dimension.id: self.dimension(dimension)
            for dimension in SOURCE_OF
            if dimension.id in columns
        }
        parent_dfs = {
            column: self.silver(SOURCE_BY_KEY[column])
            for column in columns
            if column not in dimension_dfs
        }
        return hot_keys(self.silver(name), dimension_dfs | parent_dfs)

    def run_log(self) -> DataFrame:
        return self.warehouse.run_log.read()

    def progress(self) -> dict[str, str | None]:
        latest_loads = {
            name: self.warehouse.silver(name).marks().get(LOADED_AT) for name in SOURCES
        }
        return latest_loads | {
            dimension.table: self.warehouse.gold(dimension.table)
            .marks()
            .get(dimension.key)
            for dimension in SOURCE_OF
        }

    def cuts(self, name: str) -> list[int]:
        return self.warehouse.bronze(name).cuts() or self.warehouse.silver(name).cuts()

    @_memoize_method
    def _hot_members(self, fact: Fact) -> dict[str, KeyFrequencies]:
        """Return the hot surrogate keys recorded when the fact was built."""
        return {
            key: dict(frequencies)
            for key, frequencies in self.warehouse.gold(fact.table)
            .marks()
            .get("hot", {})
            .items()
        }

    @_memoize_method
    def _read(self, layer: str, name: str) -> DataFrame:
        return self.warehouse.table(layer, name).read()

    def _join(
        self, fact: Fact, columns: Collection[str], attributes: Collection[Attribute]
    ) -> DataFrame:
        # Dimension business keys are denormalized onto the fact, so they need no join.
        denormalized = [
            (owner, column) for owner, column in attributes if column in fact.links
        ]
        fact_df = derive(
            self.fact(fact),
            **{joined_name(owner, column): column for owner, column in denormalized},
        )
        columns_by_dimension: dict[Dimension, list[str]] = {}
        for dimension, column in attributes:
            if column not in fact.links:
                columns_by_dimension.setdefault(dimension, [dimension.key]).append(
                    column
                )

        for dimension, columns in columns_by_dimension.items():
            join_key = dimension.key
            dimension_df = prepare_dimension_join(
                self.dimension(dimension), dimension, columns
            )
            lookup_df = dimension_df.withColumnRenamed(
                joined_name(dimension, join_key), join_key
            )
            if dimension is DATE:
                # Also join on the month so that date filters can prune the fact's partitions.
                fact_df = fact_df.join(
                    derive(lookup_df, **{MONTH_COLUMN: month_of(join_key)}),
                    [join_key, MONTH_COLUMN],
                )
            else:
                fact_df = header_join(
                    fact_df,
                    lookup_df,
                    join_key,
                    fact.grain,
                    self._hot_members(fact).get(join_key),
                )
        return fact_df


class LandingStar(Star):
    """A star schema computed on demand from raw landing data, for queries that cannot wait for a refresh."""

    def __init__(self, landing: Landing, book: SourceRegistry = SHOP_REGISTRY) -> None:
        super().__init__(landing.spark, book)
        self.landing = landing

    @_memoize_method
    def landed(self, name: str) -> DataFrame:
        return self.landing.read(name)

    @_memoize_method
    def silver(self, name: str, *columns: str) -> DataFrame:
        return build_silver_table(name, self.landed(name), columns, book=self.book)

    @_memoize_method
    def dimension(self, dimension: Dimension) -> DataFrame:
        if dimension is DATE:
            return build_date_dimension(self.spark)
        dimension_df = project(self._keyed(dimension), *dimension.columns)
        return dimension_df.unionByName(build_unknown_member(dimension_df, dimension))

    def members(
        self, dimension: Dimension, columns: Collection[str]
    ) -> DimensionLookup:
        """Build the minimal dimension lookup that provides the requested ``columns``.

        Id-only lookups need no SCD2 history, since a member's versions cover all time. Price lookups need only
        the price history. Both avoid cleaning and hashing the string columns.
        """
        value_columns = sorted(set(columns) - {dimension.id})
        if dimension is DATE:
            return DimensionLookup(self.dimension(DATE))
        if not dimension.versioned:
            return DimensionLookup(
                self._keyed(dimension)
                if dimension.key in value_columns
                else self.stage(dimension)
            )
        loads_df = project(self.landed(SOURCE_OF[dimension]), dimension.id, LOADED_AT)
        if not value_columns:
            ids_df = self.silver(SOURCE_OF[dimension], dimension.id)
            always_valid_df = project(
                ids_df,
                "*",
                valid_from=literal(START_OF_TIME),
                valid_to=literal(END_OF_TIME),
            )
            return DimensionLookup(always_valid_df, changes=loads_df.limit(0))
        only_prices = set(value_columns) <= {"unit_price", "cost"}
        return DimensionLookup(
            (
                self._price_history(*value_columns)
                if only_prices
                else self._keyed(dimension)
            ),
            changes=loads_df,
        )

    @_memoize_method
    def hot_keys(self, name: str, *columns: str) -> dict[str, KeyFrequencies]:
        return hot_keys(
            self.landed(name),
            {column: self.landed(SOURCE_BY_KEY[column]) for column in columns},
        )

    def run_log(self) -> DataFrame:
        return self.landing.run_log()

    @_memoize_method
    def _keyed(self, dimension: Dimension) -> DataFrame:
        if dimension.versioned:
            return scd2_history(self.observations(dimension), dimension)
        return assign_surrogate_keys(self.stage(dimension), dimension)

    @_memoize_method
    def _price_history(self, *price_columns: str) -> DataFrame:
        columns = [PRODUCT.id, *price_columns, LOADED_AT]
        prices_df = build_silver_table(
            "products", self.landed("products"), columns, per_load=True, book=self.book
        )
        return scd2_history(
            project(prices_df, "*", row_hash=f"struct({', '.join(price_columns)})"),
            PRODUCT,
        )

    def _join(
        self, fact: Fact, columns: Collection[str], attributes: Collection[Attribute]
    ) -> DataFrame:
        return build_fact(fact, self, columns, attributes)


def open_star(spark: SparkSession, source: str | Star) -> Star:
    """Open a ``Star`` from a warehouse root or landing directory. An existing ``Star`` is returned with its filters."""
    if isinstance(source, Star):
        return source
    warehouse = Warehouse(spark, str(source))
    return (
        StoredStar(warehouse)
        if warehouse.exists()
        else LandingStar(Landing(spark, str(source)))
    )
