"""Test that each data quality check detects the defects it targets."""

from datetime import datetime

import pytest

from tests.helpers import assert_same_rows, make_df
from tests.shop import write_shop
from tillstar.measures.catalog import MEASURES
from tillstar.model.star import StoredStar
from tillstar.operators.scd import START_OF_TIME
from tillstar.plans.stages import ingest_bronze
from tillstar.quality.counts import lost_records, reconcile_counts, source_inventory
from tillstar.quality.readability import strict_type_check
from tillstar.quality.star_checks import history_integrity, sales_control_totals
from tillstar.run import Run
from tillstar.sources.landing import Landing
from tillstar.sources.warehouse import Table, Warehouse

MAY = datetime(2025, 5, 1)
JUNE = datetime(2025, 6, 1)


def test_history_integrity_counts_each_violation_once(spark):
    valid = [(1, START_OF_TIME, MAY, False), (1, MAY, None, True)]
    gap = [(2, START_OF_TIME, MAY, False), (2, JUNE, None, True)]
    overlap = [(3, START_OF_TIME, JUNE, False), (3, MAY, None, True)]
    late_start = [(4, MAY, None, True)]
    expired = [(5, START_OF_TIME, MAY, False)]
    unknown_member = [(None, START_OF_TIME, None, True)]

    warehouse = Warehouse.at(spark)
    for name, versions in {
        "customer": valid + gap + overlap + late_start + expired,
        "product": valid + unknown_member,
    }.items():
        schema = f"{name}_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
        warehouse.gold(f"dim_{name}").replace(make_df(spark, schema, versions))
    assert_same_rows(
        history_integrity(spark, StoredStar(warehouse)),
        [
            ("DIM_CUSTOMER", 5, 8, 2, 1, 1, 1, 1, False),
            ("DIM_PRODUCT", 1, 2, 2, 0, 0, 0, 0, True),
        ],
    )


def test_lost_records_are_attributed_to_first_failing_foreign_key(spark, tmp_path):
    order_id_by_item = {1: 1, 2: 2, 3: 9, 4: None}
    landing_dir = write_shop(
        tmp_path,
        orders=[
            {"order_id": 1, "total_amount": 1.0},
            {"order_id": 2, "total_amount": -1.0},
        ],
        order_items=[
            {
                "order_item_id": n,
                "order_id": order_id_by_item[n],
                "quantity": n,
                "unit_price": 10.0,
            }
            for n in order_id_by_item
        ],
        returns=[
            {"return_id": n, "order_item_id": n, "refund_amount": 1.0}
            for n in (1, 2, 7)
        ],
    )
    assert_same_rows(
        lost_records(spark, landing_dir),
        [
            ("FACT_SALES", "order_id has no valid row", 1, 20),
            ("FACT_SALES", "order_id never landed", 1, 30),
            ("FACT_SALES", "order_id is null", 1, 40),
            ("FACT_RETURNS", "order_id has no valid row", 1, 1),
            ("FACT_RETURNS", "order_item_id never landed", 1, 1),
        ],
    )


def test_control_totals_fail_when_a_measure_drifts(spark, messy_dir, monkeypatch):
    monkeypatch.setitem(MEASURES, "total_revenue", MEASURES["gross_revenue"])
    with pytest.raises(Exception, match="do not match the control totals"):
        sales_control_totals(spark, messy_dir).collect()


def test_missing_sources_and_missing_bronze_tables_are_reported(spark, tmp_path):
    landing = Landing(
        spark,
        write_shop(tmp_path, orders=[{"order_id": 1}], returns=[{"return_id": 1}]),
    )
    inventory_df = source_inventory(spark, landing, ["ORDERS", "coupons", "wish_lists"])
    assert_same_rows(
        inventory_df,
        [("orders", True, 1), ("coupons", True, 0), ("wish_lists", False, None)],
    )
    assert_same_rows(
        source_inventory(spark, landing, ["wish_lists"]), [("wish_lists", False, None)]
    )

    warehouse = Warehouse.at(spark)
    ingest_bronze(warehouse, landing, Run.start("bronze"), ["orders"])
    mismatches_df = reconcile_counts(warehouse, landing).where("diff <> 0")
    assert_same_rows(mismatches_df, [("RETURNS", 1, 0, -1, "MISMATCH", False)])


def test_strict_type_check_rejects_entire_load_with_invalid_value(spark, tmp_path):
    # The unparseable quantity is synthetic.
    stock_counts = [(1, "5", MAY), (2, None, MAY), (3, "6", JUNE), (4, "six", JUNE)]
    rows = [
        {"inventory_id": inventory_id, "stock_qty": raw_qty, "at": loaded_at}
        for inventory_id, raw_qty, loaded_at in stock_counts
    ]
    strict_type_check(
        spark, write_shop(tmp_path / "landing", inventory=rows), str(tmp_path / "typed")
    )
    stored_df = Table(spark, str(tmp_path / "typed")).read()
    assert_same_rows(stored_df.select("inventory_id", "stock_qty"), [(1, 5), (2, None)])
