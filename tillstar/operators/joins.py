"""Many-to-one joins that handle skewed join keys.

- Keys in ``hot`` (see ``skew.hot_keys``) are salted: their rows are distributed by ``spread_by``, a
  high-cardinality column, and the matching lookup rows are replicated once per salt. The number of salts
  grows with the key's frequency and the number of shuffle partitions.
- Rows with a null key are also distributed by ``spread_by``.
- Adaptive query execution (AQE) splits any remaining skewed partitions, but only if both inputs come
  directly from a shuffle and nothing downstream relies on the join's partitioning. A plain join to a table
  just deduplicated on the same key satisfies neither condition. Joining on an expression of the
  key satisfies both.

Spark decides whether to broadcast the "one" side based on its size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstar.functions.casts import literal
from tillstar.operators.frames import aggregate, project, union_all
from tillstar.operators.skew import KeyFrequencies, can_be_broadcast
from tillstar.session import materialize_with_count

END_OF_TIME = datetime(9999, 12, 31)
# Hot keys are salted so that this many splits add up to the size of an average task.
SPLITS_PER_TASK = 2

# Histories with more changes than this are split into one time bucket per change, up to MAX_TIME_BUCKETS.
LONG_HISTORY = 32
MAX_TIME_BUCKETS = 4096


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    extra_condition: str = "true",
) -> DataFrame:
    """Join on null-safe equality of ``keys`` plus ``extra_condition``, keeping the left side's key columns."""
    aliases = {name: f"_other_{name}" for name in keys}
    condition = " AND ".join(
        [
            *(f"{name} <=> {alias}" for name, alias in aliases.items()),
            f"({extra_condition})",
        ]
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def _salted_join(
    df: DataFrame,
    members: DataFrame,
    keys: tuple[str, str],
    match: str,
    how: str,
    spread_by: str,
    hot: KeyFrequencies | None,
) -> DataFrame:
    """Join on ``match``, salting any ``hot`` keys. The condition must imply that the two ``keys`` are equal."""
    if not hot:
        return df.join(members, expr(match), how)
    num_splits = SPLITS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    cases = " ".join(
        f"WHEN {literal(key)} THEN {max(ceil(hot[key] * num_splits), 2)}L"
        for key in sorted(hot)
    )
    row_salt_count, member_salt_count = (
        f"CASE {key} {cases} ELSE 1L END" for key in keys
    )
    salted_members = project(
        members, "*", _salt=f"explode(sequence(0L, {member_salt_count} - 1))"
    )
    salt_condition = f"_salt = pmod(xxhash64({spread_by}), {row_salt_count})"
    return df.join(salted_members, expr(f"{match} AND {salt_condition}"), how).drop(
        "_salt"
    )


def _skew_join_condition(
    df: DataFrame, key: str, member_key: str, null_fallback: str
) -> str:
    """Build ``key = member_key`` as an equality of expressions, shuffling null keys by ``null_fallback``."""
    key_type = dict(df.dtypes)[key]
    keys_equal = f"coalesce({key}, CAST({null_fallback} AS {key_type})) = coalesce({member_key}, CAST(0 AS {key_type}))"
    return f"{keys_equal} AND {key} IS NOT NULL AND {member_key} IS NOT NULL"


def header_join(
    children: DataFrame,
    parents: DataFrame,
    key: str,
    spread_by: str | None = None,
    hot: KeyFrequencies | None = None,
) -> DataFrame:
    """Inner join child rows to their parents, dropping orphans. ``spread_by`` defaults to the first column."""
    renamed_df = parents.withColumnRenamed(key, "_parent")
    condition = _skew_join_condition(children, key, "_parent", "0")
    joined_df = _salted_join(
        children,
        renamed_df,
        (key, "_parent"),
        condition,
        "inner",
        spread_by or children.columns[0],
        hot,
    )
    return joined_df.drop("_parent")


def key_lookup(
    df: DataFrame,
    members: DataFrame,
    key: str,
    member_key: str,
    spread_by: str,
    hot: KeyFrequencies | None = None,
) -> DataFrame:
    """Left join each row to its member by key, preserving the row count. Unmatched rows get nulls."""
    condition = _skew_join_condition(df, key, member_key, f"hash({spread_by})")
    return _salted_join(
        df, members, (key, member_key), condition, "left", spread_by, hot
    )


def _build_bucket_specs(changes: DataFrame) -> DataFrame:
    """Compute the time range and bucket count for each member with a long history."""
    bucket_specs = aggregate(
        changes.toDF("_member", "_at").where("_at IS NOT NULL"),
        ["_member"],
        _slots=f"least(count(*), {MAX_TIME_BUCKETS})",
        _start="min(_at)",
        _span="max(_at) - min(_at)",
    )
    return bucket_specs.where(f"_slots > {LONG_HISTORY}")


def _materialize_bucket_specs_if_large(changes: DataFrame) -> DataFrame:
    """Build the bucket specs, materializing them if Spark would overestimate their size and plan a shuffle join."""
    if can_be_broadcast(changes):
        return _build_bucket_specs(changes)
    bucket_specs, count = materialize_with_count(_build_bucket_specs(changes))
    return bucket_specs if count else bucket_specs.limit(0)


def _time_bucket_expr(moment: str) -> str:
    """Build the SQL expression for the time bucket containing ``moment``. Members without a spec use bucket 0."""
    return (
        f"coalesce(width_bucket({moment} - _start, _start - _start, _span, _slots), 0)"
    )


def point_in_time_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    member_key: str,
    at: str,
    spread_by: str,
    hot: KeyFrequencies | None = None,
    period: tuple[str, str] = ("valid_from", "valid_to"),
    changes: DataFrame | None = None,
) -> DataFrame:
    """Left join each row to the member version where ``valid_from <= at < valid_to``.

    A null ``valid_to`` is open-ended. A member's versions must not overlap, so that the row count is preserved.

    Joining on the key alone would compare each row with every version of its member. To avoid this,
    long histories are split into time buckets, each version is exploded into the buckets it overlaps,
    and each row is compared only with the versions in its own bucket.

    ``changes`` holds a member key and a timestamp per change, and only affects the bucket boundaries.
    Pass a cheap approximation when ``versions`` is expensive to compute.
    """
    valid_from = period[0]
    valid_to = f"coalesce({period[1]}, {literal(END_OF_TIME)})"
    bucket_specs = _materialize_bucket_specs_if_large(
        project(versions, member_key, period[1]) if changes is None else changes
    )

    def assign_buckets(df_with_specs: DataFrame, **bucket_exprs: str) -> DataFrame:
        return project(
            df_with_specs, "* EXCEPT (_member, _slots, _start, _span)", **bucket_exprs
        )

    bucketed_events = assign_buckets(
        key_lookup(df, bucket_specs, key, "_member", spread_by, hot),
        _row_slot=f"if({key} IS NULL OR {at} IS NULL, xxhash64({spread_by}), {_time_bucket_expr(at)})",
    )
    bucketed_versions = assign_buckets(
        key_lookup(versions, bucket_specs, member_key, "_member", valid_from),
        _version_slot=f"explode(sequence({_time_bucket_expr(valid_from)}, {_time_bucket_expr(valid_to)}))",
    )
    condition = f"{key} = {member_key} AND _row_slot = _version_slot AND {valid_from} <= {at} AND {at} < {valid_to}"
    joined_df = _salted_join(
        bucketed_events,
        bucketed_versions,
        (key, member_key),
        condition,
        "left",
        spread_by,
        hot,
    )
    return joined_df.drop("_row_slot", "_version_slot")


def drill_across(aggregates: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine aggregates from different tables, each with one row per ``keys``.

    Equivalent to null-safe full outer joins, but requires only one shuffle.
    """
    if len(aggregates) == 1:
        return aggregates[0]
    union_df = union_all(aggregates)
    return aggregate(
        union_df,
        keys,
        **{name: f"max({name})" for name in union_df.columns if name not in keys},
    )


def join_coarser_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join a coarser-grained aggregate to each row of ``df``.

    Without ``keys``, the aggregate must be a single row and is attached as a scalar subquery.
    """
    if keys:
        return null_safe_join(df, aggregate_df, keys, "left")
    return project(
        df.withColumn("_total", project(aggregate_df, "struct(*)").scalar()),
        *df.columns,
        "_total.*",
    )
