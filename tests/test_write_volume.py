"""Test the shuffle count and output volume of table writes. All records are synthetic."""

import re
from datetime import datetime

import pytest

from tests.helpers import assert_matches_sql, assert_same_rows, make_df, settings
from tests.shop import write_shop
from tillstar.model.star import StoredStar
from tillstar.operators.frames import project
from tillstar.operators.joins import point_in_time_join
from tillstar.plans.incremental import clean_new_loads
from tillstar.plans.store import store_silver
from tillstar.plans.tables import silver_orders
from tillstar.run import Run
from tillstar.sources.landing import Landing
from tillstar.sources.warehouse import Table, Warehouse
from tillstar.sqlspec import build_statement

ORDERS = [{"order_id": order_id, "total_amount": 1.0} for order_id in range(1000)]


@pytest.fixture
def writes(spark, monkeypatch):
    """Capture the physical plan of each table write, with thresholds lowered so small tables behave like large ones."""
    plans, original_write = [], Table._write

    def capture_plan_and_write(table, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(table, df, *args)

    monkeypatch.setattr(Table, "_write", capture_plan_and_write)
    monkeypatch.setattr("tillstar.sources.warehouse.KEYS_PER_RANGE", 128)
    monkeypatch.setattr("tillstar.sources.warehouse.KEYS_PER_SLICE", 32)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.debug.maxToStringFields": "100",
        },
    ):
        yield plans


def shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def assert_silver_orders_match_sql(warehouse: Warehouse, landing_dir: str) -> None:
    actual_df = (
        warehouse.silver("orders")
        .read()
        .select(silver_orders(warehouse.spark, landing_dir).columns)
    )
    assert_matches_sql(actual_df, build_statement("silver_orders"), landing_dir)


@pytest.mark.parametrize(
    "corrections, expected", [(2, 1), (500, 2)], ids=["even keys", "a hot key"]
)
def test_silver_write_adds_second_shuffle_only_for_hot_key(
    spark, tmp_path, writes, corrections, expected
):
    updates = [
        {"order_id": 7, "total_amount": float(total), "at": datetime(2026, 1, 1)}
        for total in range(corrections)
    ]
    landing_dir = write_shop(tmp_path, orders=ORDERS + updates)
    warehouse = Warehouse.at(spark)
    warehouse.bronze("orders").replace(
        Landing(spark, landing_dir).read("orders"), key="order_id"
    )
    store_silver(
        warehouse.silver("orders"), StoredStar(warehouse), "orders", Run.start("silver")
    )
    assert shuffles(writes[-1]) == expected and warehouse.silver("orders").pieces() > 1
    assert_silver_orders_match_sql(warehouse, landing_dir)


@pytest.mark.parametrize(
    "chosen, codec",
    [({}, "zstd"), ({"spark.sql.parquet.compression.codec": "snappy"}, "snappy")],
)
def test_compression_defaults_to_zstd_unless_set_in_session(
    spark, tmp_path, chosen, codec
):
    table = Table(spark, str(tmp_path))
    with settings(spark, chosen):
        table.replace(spark.range(10))
    assert {file.split(".")[-2] for file in table.read().inputFiles()} == {codec}


def test_first_incremental_load_shuffles_and_writes_once(spark, tmp_path, writes):
    landing_dir = write_shop(tmp_path, orders=ORDERS)
    warehouse = Warehouse.at(spark)
    warehouse.bronze("orders").append(Landing(spark, landing_dir).read("orders"))
    clean_new_loads(warehouse, Run.start("silver"), ["orders"])
    silver_plans = writes[1:-1]  # Exclude the bronze and run log writes.
    assert (
        list(map(shuffles, silver_plans)) == [1]
        and warehouse.silver("orders").pieces() > 1
    )
    assert_silver_orders_match_sql(warehouse, landing_dir)


@pytest.mark.parametrize("longest_history", [1, 100])
def test_point_in_time_join_shuffles_events_once(spark, longest_history):
    day_expr = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id))"
    key_expr = f"if(id < {longest_history}, 0, id)"
    validity_exprs = {
        "valid_from": day_expr,
        "valid_to": f"{day_expr} + INTERVAL 1 DAY",
    }
    versions_df = project(
        spark.range(5000), version="id", member=key_expr, **validity_exprs
    )
    events_df = project(spark.range(5000), event="id", owner=key_expr, moment=day_expr)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        joined_df = point_in_time_join(
            events_df, versions_df, "owner", "member", "moment", "event"
        )
        assert shuffles(joined_df._jdf.queryExecution().executedPlan().toString()) == 2
        assert joined_df.where("event = version").count() == joined_df.count() == 5000


def test_upsert_shuffles_existing_rows_once(spark, tmp_path, writes):
    table = Table(spark, str(tmp_path))
    existing_rows = [(key, "old") for key in [*range(1000), 2, 3, None]]
    table.replace(make_df(spark, "id bigint, value string", existing_rows), key="id")
    changes = [
        (1, None, "DELETE"),
        (2, "new", "UPDATE"),
        (None, "new", None),
        (5000, "new", "INSERT"),
    ]
    table.upsert(
        make_df(spark, "id bigint, value string, _change string", changes), ["id"]
    )
    assert shuffles(writes[-1]) == 1 and table.pieces() > 1
    unchanged_rows = [row for row in existing_rows if row[0] not in (1, 2, None)]
    assert_same_rows(
        table.read(), [*unchanged_rows, (2, "new"), (None, "new"), (5000, "new")]
    )
