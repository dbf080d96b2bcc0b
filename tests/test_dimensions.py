"""Test SCD Type 1 and Type 2 maintenance on a small synthetic shop dimension."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, make_df
from tillstar.functions.casts import literal
from tillstar.functions.text import row_hash
from tillstar.operators.frames import derive
from tillstar.operators.scd import START_OF_TIME, Dimension, assign_surrogate_keys
from tillstar.plans.store import merge_dimension, restate_dimension
from tillstar.run import Run
from tillstar.session import scratch_path
from tillstar.sources.warehouse import Table

SCD1_DIMENSION = Dimension("shop", ("city", "note"), {"city": "Unknown"})
SCD2_DIMENSION = Dimension(
    "shop", ("city", "note"), {"city": "Unknown"}, versioned=True
)


def day(day_offset):
    return datetime(2024, 1, 1) + timedelta(days=day_offset)


def new_table(spark):
    return Table(spark, scratch_path(spark, "shops"))


def merge_rows(table, dimension, day_offset, *rows):
    staged_df = make_df(table.spark, "shop_id bigint, city string, note string", rows)
    merge_dimension(
        table,
        dimension,
        derive(staged_df, row_hash=row_hash("city")),
        Run(f"run{day_offset}", day(day_offset)),
    )
    return table.read()


def restate_rows(table, *rows):
    timestamped_rows = [
        (shop_id, city, None, day(day_offset)) for shop_id, day_offset, city in rows
    ]
    staged_df = make_df(
        table.spark,
        "shop_id bigint, city string, note string, _loaded_at timestamp_ntz",
        timestamped_rows,
    )
    return restate_dimension(
        table,
        SCD2_DIMENSION,
        derive(staged_df, row_hash=row_hash("city")),
        Run.start("test"),
    )


def read_versions(table, *columns):
    return (
        table.read()
        .where("shop_key > 0")
        .select(*columns or ["shop_id", "city", "valid_from", "valid_to"])
    )


def test_surrogate_keys_are_unique_above_last_key_and_independent_of_partitioning(
    spark,
):
    members_df = spark.range(200_000).toDF("shop_id")
    keyed_dfs = [
        assign_surrogate_keys(members_df.repartition(n), SCD1_DIMENSION, last_key=50)
        for n in (1, 7)
    ]
    assert_same_rows(
        keyed_dfs[0].selectExpr("count(DISTINCT shop_key)", "min(shop_key) > 50"),
        [(200_000, True)],
    )
    assert keyed_dfs[0].exceptAll(keyed_dfs[1]).isEmpty()


def test_scd1_upsert_overwrites_with_nulls_and_preserves_keys_and_absent_members(spark):
    table = new_table(spark)
    initial_df = merge_rows(
        table,
        SCD1_DIMENSION,
        1,
        (1, "Aston", "old"),
        (2, "Brook", "kept"),
        (None, "Nowhere", None),
    )
    updated_df = merge_rows(
        table, SCD1_DIMENSION, 2, (1, None, "new"), (3, "Cliff", None)
    )
    assert_same_rows(
        updated_df.select("shop_id", "city", "note", "_dim_run_id"),
        [
            (None, "Unknown", None, "run1"),
            (1, None, "new", "run2"),
            (2, "Brook", "kept", "run1"),
            (3, "Cliff", None, "run2"),
        ],
    )
    keys_before, keys_after = (
        dict(df.select("shop_id", "shop_key").collect())
        for df in (initial_df, updated_df)
    )
    assert (
        keys_before[None] == -1
        and keys_before.items() <= keys_after.items()
        and keys_after[3] > max(keys_before.values())
    )
    assert_same_rows(
        merge_rows(table, SCD1_DIMENSION, 2, (1, None, "new"), (3, "Cliff", None)),
        updated_df,
    )


def test_scd2_reverted_change_creates_three_contiguous_versions(spark):
    table = new_table(spark)
    for day_offset, city in enumerate(["Aston", "Brook", "Aston"], start=1):
        merge_rows(table, SCD2_DIMENSION, day_offset, (1, city, None))
    assert_same_rows(
        read_versions(
            table, "city", "valid_from", "valid_to", "is_current", "_dim_run_id"
        ),
        [
            ("Aston", START_OF_TIME, day(2), False, "run1"),
            ("Brook", day(2), day(3), False, "run2"),
            ("Aston", day(3), None, True, "run3"),
        ],
    )
    assert read_versions(table, "shop_key").distinct().count() == 3


def test_scd2_ignores_untracked_changes_and_absent_members(spark):
    table = new_table(spark)
    initial_df = merge_rows(
        table, SCD2_DIMENSION, 1, (1, None, "old"), (2, "Brook", None)
    )
    assert_same_rows(merge_rows(table, SCD2_DIMENSION, 2, (1, "", "new")), initial_df)


def test_scd2_reopens_expired_member_at_run_timestamp(spark):
    table = new_table(spark)
    current_df = merge_rows(table, SCD2_DIMENSION, 1, (1, "Aston", None)).where(
        "shop_id = 1"
    )
    table.replace(derive(current_df, is_current="false", valid_to=literal(day(2))))
    merge_rows(table, SCD2_DIMENSION, 5, (1, "Aston", None))
    assert_same_rows(
        read_versions(table),
        [(1, "Aston", START_OF_TIME, day(2)), (1, "Aston", day(5), None)],
    )


@pytest.mark.parametrize("number", [4, 5])
def test_scd2_rejects_change_not_later_than_current_version(spark, number):
    table = new_table(spark)
    merge_rows(table, SCD2_DIMENSION, 1, (1, "Aston", None))
    stored_df = merge_rows(table, SCD2_DIMENSION, 5, (1, "Brook", None))
    with pytest.raises(Exception, match="not after the current version of shop_id 1"):
        merge_rows(table, SCD2_DIMENSION, number, (1, "Cliff", None))
    assert_same_rows(table.read(), stored_df)
    assert_same_rows(
        merge_rows(table, SCD2_DIMENSION, number, (1, "Brook", None)), stored_df
    )


def test_late_arriving_row_splits_version_and_preserves_existing_keys(spark):
    table = new_table(spark)
    on_time_rows = [(1, 1, "Aston"), (1, 5, "Aston"), (1, 9, "Cliff")]
    restate_rows(table, *on_time_rows, (2, 1, "Dale"))
    keys_before = set(
        read_versions(table, "shop_id", "valid_from", "shop_key").collect()
    )
    assert restate_rows(table, *on_time_rows, (1, 3, "Brook")) == 3
    assert_same_rows(
        read_versions(table),
        [
            (1, "Aston", START_OF_TIME, day(3)),
            (1, "Brook", day(3), day(5)),
            (1, "Aston", day(5), day(9)),
            (1, "Cliff", day(9), None),
            (2, "Dale", START_OF_TIME, None),
        ],
    )
    assert keys_before < set(
        read_versions(table, "shop_id", "valid_from", "shop_key").collect()
    )
    assert restate_rows(table, *on_time_rows, (1, 3, "Brook")) == 0


def test_surrogate_key_of_deleted_version_is_not_reused(spark):
    table = new_table(spark)
    restate_rows(table, (1, 1, "Aston"), (1, 2, "Brook"))
    deleted_key = table.read().where("city = 'Brook'").first().shop_key
    restate_rows(table, (1, 1, "Aston"), (1, 2, "Aston"))
    assert_same_rows(read_versions(table), [(1, "Aston", START_OF_TIME, None)])
    table.compact()
    restate_rows(table, (1, 1, "Aston"), (1, 3, "Cliff"))
    assert table.read().where("city = 'Cliff'").first().shop_key > deleted_key


def test_restatement_preserves_history_when_earlier_loads_are_absent(spark):
    table = new_table(spark)
    restate_rows(table, (1, 1, "Aston"), (1, 2, "Brook"))
    restate_rows(table, (1, 7, "Brook"), (1, 8, "Cliff"))
    expected = [
        (1, "Aston", START_OF_TIME, day(2)),
        (1, "Brook", day(2), day(8)),
        (1, "Cliff", day(8), None),
    ]
    assert_same_rows(read_versions(table), expected)


CITY_PER_SHOP = st.dictionaries(
    st.integers(0, 15), st.sampled_from(["A", "B", "", None]), min_size=8
)


@examples(max_examples=4, deadline=None, database=None)
@given(st.lists(CITY_PER_SHOP, min_size=4, max_size=4))
def test_incremental_merges_match_full_rebuild(spark, loads):
    merged_table = new_table(spark)
    rebuilt_table = new_table(spark)
    for day_offset, load in enumerate(loads):
        merge_rows(
            merged_table,
            SCD2_DIMENSION,
            day_offset,
            *[(shop_id, city, None) for shop_id, city in load.items()],
        )
    restate_rows(
        rebuilt_table,
        *[
            (shop_id, day_offset, city)
            for day_offset, load in enumerate(loads)
            for shop_id, city in load.items()
        ],
    )
    assert_same_rows(
        read_versions(merged_table, *SCD2_DIMENSION.columns[1:]),
        read_versions(rebuilt_table, *SCD2_DIMENSION.columns[1:]),
    )
    assert (
        merged_table.read().select("shop_key").distinct().count()
        == merged_table.read().count()
    )
