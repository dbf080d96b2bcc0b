"""Slowly changing dimensions (SCD): surrogate keys, Type 1 upserts and Type 2 history.

Members are hashed into buckets, and each bucket generates its own interleaved sequence of surrogate keys.
This needs no global sort or counter and is deterministic across task retries. Change detection
and key assignment both happen within the bucket, so a merge takes one shuffle
and one sort.

Each member contributes at most one row per load to its bucket, regardless of how many rows were landed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from tillstar.functions.casts import literal
from tillstar.operators.changes import BEFORE, CHANGE, diff_rows
from tillstar.operators.cleanse import AUDIT_COLUMNS, LOADED_AT, add_audit_columns
from tillstar.operators.frames import aggregate, derive, project, union_all
from tillstar.operators.joins import END_OF_TIME
from tillstar.run import Run

UNKNOWN_KEY = -1
# First versions are backdated to this time so that events predating the first load still match a member.
START_OF_TIME = datetime(1900, 1, 1)
NUM_HASH_BUCKETS = 65_536
UPDATED_AT = AUDIT_COLUMNS["dimension"][0]


@dataclass(frozen=True)
class Dimension:
    """A dimension's column definitions and the placeholder values for its unknown member."""

    name: str
    attributes: tuple[str, ...]
    placeholders: Mapping[str, object] = field(default_factory=dict, compare=False)
    versioned: bool = False
    natural_key: str | None = None

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        """The surrogate key column."""
        return f"{self.name}_key"

    @property
    def id(self) -> str:
        """The business key column."""
        return self.natural_key or f"{self.name}_id"

    @property
    def staged_columns(self) -> tuple[str, ...]:
        """The columns a source must provide."""
        return (self.id, *self.attributes, *(["row_hash"] if self.versioned else []))

    @property
    def columns(self) -> tuple[str, ...]:
        scd2_columns = (
            ["valid_from", "valid_to", "is_current"] if self.versioned else []
        )
        return (self.key, *self.staged_columns, *scd2_columns)

    @property
    def stored_columns(self) -> tuple[str, ...]:
        """``columns`` plus the audit columns, including each version's load timestamp for SCD Type 2."""
        return (
            *self.columns,
            *([LOADED_AT] if self.versioned else []),
            *AUDIT_COLUMNS["dimension"],
        )

    @property
    def unknown_values(self) -> dict[str, object]:
        """The unknown member's non-null column values."""
        scd2_values = (
            {"row_hash": "UNKNOWN", "valid_from": START_OF_TIME, "is_current": True}
            if self.versioned
            else {}
        )
        return {self.key: UNKNOWN_KEY, **self.placeholders, **scd2_values}


def build_unknown_member(template_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build the unknown member row (key -1) with the schema of ``template_df``."""
    values = dimension.unknown_values
    columns = {
        name: f"CAST({literal(values.get(name))} AS {dtype})"
        for name, dtype in template_df.dtypes
    }
    return project(template_df.sparkSession.range(0, 1, numPartitions=1), **columns)


def init_dimension(staged_df: DataFrame, dimension: Dimension, run: Run) -> DataFrame:
    """Create a dimension containing only the unknown member, with column types taken from ``staged_df``."""
    timestamps = dict.fromkeys(["valid_from", "valid_to", LOADED_AT], literal(run.at))
    template_df = derive(
        staged_df, is_current="true", **timestamps, **{dimension.key: "0L"}
    )
    return project(
        add_audit_columns(
            build_unknown_member(template_df, dimension), "dimension", run
        ),
        *dimension.stored_columns,
    )


def filter_known_members(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return rows with a non-null business key, which excludes the unknown member."""
    return df.where(f"{dimension.id} IS NOT NULL")


def filter_current_members(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the current version of each member, excluding the unknown member."""
    known_df = filter_known_members(df, dimension)
    return known_df.where("is_current") if dimension.versioned else known_df


def _repartition_by_bucket(df: DataFrame, dimension: Dimension) -> DataFrame:
    return project(
        df, "*", _lane=f"pmod(xxhash64({dimension.id}), {NUM_HASH_BUCKETS})"
    ).repartition("_lane")


def _member_window(dimension: Dimension, order_by: str) -> str:
    """Build the window clause over a member's rows, sorted by ``order_by``."""
    return f"OVER (PARTITION BY _lane, {dimension.id} ORDER BY {order_by})"


def _surrogate_key_expr(
    key: str, dimension: Dimension, order_by: str, last_key: int
) -> str:
    """Build SQL that fills a null ``key`` with the bucket's next key above ``last_key``. ``order_by`` breaks ties."""
    bucket_window = f"OVER (PARTITION BY _lane ORDER BY {dimension.id}, {order_by} ROWS UNBOUNDED PRECEDING)"
    return f"coalesce({key}, {last_key + 1} + (count_if({key} IS NULL) {bucket_window} - 1) * {NUM_HASH_BUCKETS} + _lane)"


def assign_surrogate_keys(
    df: DataFrame, dimension: Dimension, last_key: int = 0
) -> DataFrame:
    """Assign a unique surrogate key above ``last_key`` to each row without one. The sequence may have gaps."""
    existing_key = dimension.key if dimension.key in df.columns else "NULL"
    key_expr = _surrogate_key_expr(
        existing_key,
        dimension,
        "valid_from" if dimension.versioned else dimension.id,
        last_key,
    )
    return derive(
        _repartition_by_bucket(df, dimension), **{dimension.key: key_expr}
    ).drop("_lane")


def _union_stored_and_staged(
    stored_df: DataFrame, staged_df: DataFrame, dimension: Dimension, run: Run
) -> DataFrame:
    """Union stored and staged rows and repartition by hash bucket. Staged rows have a null surrogate key."""
    incoming_df = project(
        filter_known_members(staged_df, dimension), *dimension.staged_columns
    )
    return _repartition_by_bucket(
        union_all([stored_df, add_audit_columns(incoming_df, "dimension", run)]),
        dimension,
    )


def scd1_upsert(
    stored_df: DataFrame,
    staged_df: DataFrame,
    dimension: Dimension,
    run: Run,
    last_key: int,
) -> DataFrame:
    """Return the dimension after an SCD Type 1 upsert of ``staged_df`` (one row per member).

    Existing members keep their key and take all staged values, including nulls. New members get a key
    above ``last_key``. Members missing from ``staged_df`` are unchanged.
    """
    key = dimension.key
    staged_first = f"{dimension.key} NULLS FIRST"
    window = _member_window(dimension, staged_first)
    ranked_df = derive(
        _union_stored_and_staged(stored_df, staged_df, dimension, run),
        _place=f"row_number() {window}",
        _known_key=f"coalesce({key}, lead({key}) {window})",
    )
    keyed_df = derive(
        ranked_df.where("_place = 1"),
        **{key: _surrogate_key_expr("_known_key", dimension, staged_first, last_key)},
    )
    return project(keyed_df, *dimension.stored_columns)


def scd2_merge(
    stored_df: DataFrame,
    staged_df: DataFrame,
    dimension: Dimension,
    run: Run,
    last_key: int,
) -> DataFrame:
    """Return the dimension after an SCD Type 2 merge of ``staged_df`` (one row per member) at the run time.

    A changed ``row_hash`` expires the current version, preserving its audit columns, and inserts a new one
    at the same timestamp, so history has no gaps. Members with the same hash or no staged row are unchanged.
    The job fails if a change is not later than the current version's ``valid_from``.
    """
    run_time = literal(run.at)
    is_staged = f"{dimension.key} IS NULL"
    staged_last = "valid_from NULLS LAST"
    window = _member_window(dimension, staged_last)
    flagged_df = derive(
        _union_stored_and_staged(stored_df, staged_df, dimension, run),
        _seen_before=f"lag(is_current) {window} IS NOT NULL",
        _repeats=f"({is_staged} AND lag(is_current) {window} AND lag(row_hash) {window} = row_hash) IS TRUE",
        _closes=f"(is_current AND lead(row_hash) {window} <> row_hash) IS TRUE",
    )
    error_message = (
        f"Run time {run.at} is not after the current version of {dimension.id} "
    )
    error_expr = f"raise_error({literal(error_message)} || {dimension.id})"
    merged_df = derive(
        flagged_df.where("NOT _repeats"),
        valid_from=f"coalesce(valid_from, if(_seen_before, {run_time}, {literal(START_OF_TIME)}))",
        valid_to=f"CASE WHEN NOT _closes THEN valid_to WHEN {run_time} > valid_from THEN {run_time} ELSE {error_expr} END",
        is_current=f"{is_staged} OR (is_current AND NOT _closes)",
        **{
            LOADED_AT: f"if({is_staged}, {run_time}, {LOADED_AT})",
            dimension.key: _surrogate_key_expr(
                dimension.key, dimension, staged_last, last_key
            ),
        },
    )
    return project(merged_df, *dimension.stored_columns)


def scd2_history(snapshots_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build the full SCD Type 2 history from one row per member and load, as if merging each load in order.

    A row starts a new version if it is the member's first or its ``row_hash`` differs from the previous row's.
    """
    window = _member_window(dimension, LOADED_AT)
    is_first = f"lag({LOADED_AT}) {window} IS NULL"
    bucketed_df = _repartition_by_bucket(
        filter_known_members(snapshots_df, dimension), dimension
    )
    flagged_df = derive(
        bucketed_df,
        _opens=f"{is_first} OR lag(row_hash) {window} IS DISTINCT FROM row_hash",
    )
    return project(
        flagged_df.where("_opens"),
        f"{_surrogate_key_expr('NULL', dimension, LOADED_AT, 0)} AS {dimension.key}",
        "* EXCEPT (_lane, _opens)",
        valid_from=f"if({is_first}, {literal(START_OF_TIME)}, {LOADED_AT})",
        valid_to=f"lead({LOADED_AT}) {window}",
        is_current=f"lead({LOADED_AT}) {window} IS NULL",
    )


def scd2_restate(
    stored_df: DataFrame,
    snapshots_df: DataFrame,
    dimension: Dimension,
    run: Run,
    last_key: int,
) -> DataFrame:
    """Return the changes that reconcile stored history with ``snapshots_df``, including late-arriving rows.

    For each member it contains, ``snapshots_df`` must be complete from that member's earliest row onward.
    Earlier versions are retained, so pruning old loads does not lose history. A version is identified
    by its business key and ``valid_from``, and keeps its surrogate key for as long as it exists.
    """
    first_seen_df = aggregate(
        snapshots_df, [dimension.id], _first_seen=f"min({LOADED_AT})"
    )
    affected_df = stored_df.join(first_seen_df, dimension.id)
    earlier_df = affected_df.where(f"{LOADED_AT} < _first_seen")
    combined_df = union_all(
        project(df, *dimension.staged_columns, LOADED_AT)
        for df in (snapshots_df, earlier_df)
    )
    rebuilt_df = scd2_history(combined_df, dimension).drop(dimension.key)

    changes_df = diff_rows(
        affected_df.drop("_first_seen"), rebuilt_df, [dimension.id, "valid_from"]
    )
    keyed_df = assign_surrogate_keys(
        project(changes_df, "*", f"{BEFORE}.{dimension.key}"), dimension, last_key
    )

    # As in scd2_merge, preserve the audit columns when a version is expired but otherwise unchanged.
    is_expired = f"valid_to < coalesce({BEFORE}.valid_to, {literal(END_OF_TIME)}) AND row_hash = {BEFORE}.row_hash"
    audit_exprs = {
        name: f"if({is_expired}, {BEFORE}.{name}, {name})"
        for name in AUDIT_COLUMNS["dimension"]
    }
    return project(
        derive(add_audit_columns(keyed_df, "dimension", run), **audit_exprs),
        *dimension.stored_columns,
        CHANGE,
    )
