"""Test the generic operators against brute-force Python implementations."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_last
from pyspark.sql.types import StructType

from tests.helpers import assert_same_rows, make_df, settings
from tillstar.operators import joins
from tillstar.operators.changes import (
    apply_changes,
    diff_rows,
    get_upsert_changes,
    to_signed_rows,
)
from tillstar.operators.cleanse import conform_types, dedup_latest, normalize_columns
from tillstar.operators.hierarchy import hierarchy_flatten, hierarchy_rollup
from tillstar.operators.joins import (
    drill_across,
    header_join,
    key_lookup,
    point_in_time_join,
    join_coarser_aggregate,
)
from tillstar.operators.ranking import number_rows, top_k

MANY_SMALL_PARTITIONS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("partitions", [1, 5])
def test_dedup_breaks_ties_by_greatest_values_for_any_partitioning(spark, partitions):
    rows = [
        (1, "z", 9, 1),
        (1, "Z", 9, 2),
        (1, "é", None, 2),
        (1, "é", 0, 2),
        (1, None, 9, 2),
        (2, None, None, 1),
    ] * 2
    raw_df = make_df(
        spark, "id bigint, text string, number bigint, load bigint", rows
    ).repartition(partitions)
    assert_same_rows(
        dedup_latest(raw_df, ["id"], "load"), [(1, "é", 0, 2), (2, None, None, 1)]
    )


def test_normalize_columns_lowercases_names_and_rejects_collisions(spark):
    assert normalize_columns(spark.range(1).toDF("Order_ID")).columns == ["order_id"]
    with pytest.raises(ValueError, match="differ only in case"):
        normalize_columns(spark.range(1).selectExpr("id", "id AS ID"))


def test_conform_types_casts_to_schema_and_rejects_invalid_values(spark):
    schema = StructType.fromDDL("quantity bigint, id bigint")
    raw_df = make_df(
        spark, "id string, quantity double", [("1", 2.5), ("2", float("nan"))]
    )
    assert_same_rows(conform_types(raw_df, schema), [(3, 1), (None, 2)])
    with pytest.raises(Exception, match="does not fit bigint: x"):
        conform_types(
            make_df(spark, "id string, quantity double", [("x", 1.0)]), schema
        ).collect()


def test_null_join_keys_never_match_even_on_placeholder_collision(spark):
    fact_df = make_df(spark, "n bigint, id bigint", [(1, 0), (2, None), (3, 9)])
    placeholder_key = fact_df.where("id IS NULL").select(F.hash("n")).first()[0]
    dim_df = make_df(
        spark,
        "id bigint, name string",
        [(0, "zero"), (None, "none"), (placeholder_key, "lookalike")],
    )
    assert_same_rows(header_join(fact_df, dim_df, "id"), [(1, 0, "zero")])
    joined_df = key_lookup(
        fact_df, dim_df.toDF("member", "name"), "id", "member", spread_by="n"
    )
    assert_same_rows(joined_df.select("n", "name"), [(1, "zero"), (2, None), (3, None)])


@pytest.mark.parametrize("long_history", [1, 100, 1000])
@pytest.mark.parametrize("cuts", ["own", "unrelated", "one instant"])
def test_point_in_time_join_is_independent_of_bucket_boundaries(
    spark, monkeypatch, long_history, cuts
):
    monkeypatch.setattr(joins, "LONG_HISTORY", long_history)
    rng = random.Random(3)
    start = datetime(2024, 1, 1)
    versions = []
    for member, num_changes in {1: 300, 2: 40, 3: 2, 4: 0}.items():
        change_times = sorted(
            start + timedelta(seconds=second)
            for second in rng.sample(range(10**7), num_changes)
        )
        periods = zip([datetime(1900, 1, 1), *change_times], [*change_times, None])
        versions += [
            (member, *period) for period in periods if member != 2 or rng.random() < 0.8
        ]
    timestamps = [
        None,
        datetime(1899, 1, 1),
        datetime(2030, 1, 1),
        datetime(9999, 12, 31),
    ]
    timestamps += [
        valid_from + timedelta(microseconds=offset)
        for _, valid_from, _ in versions
        for offset in (-1, 0, 1)
    ]
    events = [(member, ts) for ts in timestamps for member in (1, 2, 3, 4, 5, None)]

    def find_valid_from(member, ts):
        periods = [
            (valid_from, valid_to or joins.END_OF_TIME)
            for key, valid_from, valid_to in versions
            if key == member
        ]
        return next(
            (
                valid_from
                for valid_from, valid_to in periods
                if ts and valid_from <= ts < valid_to
            ),
            None,
        )

    bucket_hints = [
        (member, start + timedelta(days=day * (cuts == "unrelated")))
        for member in (1, 4)
        for day in range(50)
    ]
    joined_df = point_in_time_join(
        make_df(spark, "id bigint, at timestamp_ntz", events),
        make_df(
            spark,
            "member bigint, valid_from timestamp_ntz, valid_to timestamp_ntz",
            versions,
        ),
        "id",
        "member",
        "at",
        spread_by="at",
        changes=(
            None
            if cuts == "own"
            else make_df(spark, "id bigint, at timestamp_ntz", bucket_hints)
        ),
    )
    assert_same_rows(
        joined_df.select("id", "at", "valid_from"),
        [(*event, find_valid_from(*event)) for event in events],
    )


def test_aggregate_joins_are_null_safe(spark):
    sales_df = make_df(spark, "shelf string, sold bigint", [("a", 1), (None, 2)])
    returns_df = make_df(spark, "shelf string, returned bigint", [("b", 3), (None, 4)])
    assert_same_rows(
        drill_across([sales_df, returns_df], ["shelf"]),
        [("a", 1, None), ("b", None, 3), (None, 2, 4)],
    )
    assert_same_rows(
        join_coarser_aggregate(sales_df, returns_df, ["shelf"]),
        [("a", 1, None), (None, 2, 4)],
    )
    assert_same_rows(
        join_coarser_aggregate(
            sales_df, returns_df.agg(F.sum("returned").alias("all"))
        ),
        [("a", 1, 7), (None, 2, 7)],
    )


def test_every_long_history_gets_a_bucket_spec(spark):
    timestamp_expr = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id DIV 25000))"
    changes_df = spark.range(25_000 * (joins.LONG_HISTORY + 1)).selectExpr(
        "id % 25000", timestamp_expr
    )
    assert joins._build_bucket_specs(changes_df).count() == 25_000


def test_applying_diff_reproduces_new_rows(spark):
    old_df = make_df(
        spark,
        "id bigint, value bigint",
        [(1, 10), (2, None), (3, 30), (4, 40), (6, None)],
    )
    new_df = make_df(
        spark,
        "id bigint, value bigint",
        [(1, 10), (2, None), (3, None), (5, None), (6, 7)],
    )
    changes_df = diff_rows(old_df, new_df, ["id"])
    assert_same_rows(
        changes_df.select("id", "_change"),
        [(3, "UPDATE"), (4, "DELETE"), (5, "INSERT"), (6, "UPDATE")],
    )
    assert_same_rows(apply_changes(old_df, changes_df, ["id"]), new_df)
    assert_same_rows(
        to_signed_rows(changes_df, "value").selectExpr(
            "sum(_sign)", "sum(_sign * value)"
        ),
        [(0, 17 - 80)],
    )


def test_upsert_changes_include_only_new_keys_and_newer_records(spark):
    existing_df = make_df(spark, "id bigint, load bigint", [(1, 5), (2, 5), (3, 5)])
    incoming_df = make_df(
        spark, "id bigint, load bigint", [(1, 4), (2, 5), (3, 6), (4, 1)]
    )
    changes_df = get_upsert_changes(existing_df, incoming_df, ["id"], "load")
    assert_same_rows(
        changes_df.select("id", "_change", "_before.load"),
        [(3, "UPDATE", 5), (4, "INSERT", None)],
    )


@pytest.mark.parametrize("within", [[], ["team"]])
def test_number_rows_and_top_k_rank_across_partitions(spark, within):
    rng = random.Random(5)
    rows = [
        (rng.choice([7, 7, None, rng.randrange(60)]), rng.choice([None, 1, 2, 3]), n)
        for n in range(900)
    ]

    def group_key(row):
        return repr(row[0]) if within else ""

    sorted_rows = sorted(rows, key=lambda row: (group_key(row), -(row[1] or 0), row[2]))
    expected = [
        (*row, rank)
        for _, group in groupby(sorted_rows, group_key)
        for rank, row in enumerate(group, start=1)
    ]
    scores_df = make_df(spark, "team bigint, score bigint, n bigint", rows)
    order_by = [desc_nulls_last("score"), asc("n")]
    with settings(spark, MANY_SMALL_PARTITIONS):
        assert_same_rows(number_rows(scores_df, order_by, "place", within), expected)
        for k in 3, 2000:
            assert_same_rows(
                top_k(scores_df, order_by, k, "place", within),
                [row for row in expected if row[3] <= k],
            )


def test_hierarchy_flatten_resolves_only_the_direct_parent(spark):
    rows = [(1, None, "a"), (2, 1, "b"), (3, 2, "c"), (4, 9, "d")]
    nodes_df = make_df(spark, "id bigint, parent bigint, name string", rows)
    flattened_df = hierarchy_flatten(nodes_df, "id", "parent", "name", "above").select(
        "name", "above"
    )
    assert_same_rows(flattened_df, [("a", None), ("b", "a"), ("c", "b"), ("d", None)])


HIERARCHIES = {
    "deep chain": {node: node - 1 for node in range(150)},
    "long ring with a long tail": {
        node: (node + 1) % 37 if node < 37 else node - 1 for node in range(110)
    },
    "rings of one, two and four": {
        1: 1,
        2: 3,
        3: 2,
        4: 5,
        5: 6,
        6: 7,
        7: 4,
        8: 1,
        9: None,
    },
    "random": {
        node: random.Random(node).choice([None, *range(90)]) for node in range(80)
    },
}


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_hierarchy_rollup_matches_brute_force_traversal(spark, shape):
    parents = HIERARCHIES[shape]
    reachable = {}
    for start in parents:
        node, reachable[start] = start, set()
        while node in parents and node not in reachable[start]:
            reachable[start].add(node)
            node = parents[node]
    subtrees = {
        node: [other for other in parents if node in reachable[other]]
        for node in parents
    }
    expected = [
        (node, len(reachable[node]) - 1, len(subtrees[node]) - 1, sum(subtrees[node]))
        for node in parents
    ]

    nodes_df = make_df(spark, "id bigint, parent bigint", parents.items()).withColumn(
        "value", col("id")
    )
    assert_same_rows(
        hierarchy_rollup(nodes_df, "id", "parent", "value").drop("parent", "value"),
        expected,
    )
