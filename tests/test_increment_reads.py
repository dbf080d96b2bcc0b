"""Test which files an incremental load skips and when it must reread earlier loads. All records are synthetic."""

from datetime import datetime

import pytest

from tests.helpers import assert_same_rows, unreadable
from tests.shop import write_shop
from tillstar.model.facts import SALES
from tillstar.model.star import StoredStar
from tillstar.plans.incremental import apply_new_loads
from tillstar.sources.landing import Landing
from tillstar.sources.warehouse import Warehouse
from tillstar.sqlspec import build_statement

MOVED = datetime(2025, 6, 1, 2)
RENAMED = datetime(2025, 8, 1, 2)
# Orders dated before the new SCD2 versions take effect, after they do, and beyond the date dimension's range.
ORDER_DATES = {
    1: datetime(2024, 3, 5),
    2: datetime(2025, 6, 2),
    3: datetime(2031, 1, 1),
}


@pytest.fixture
def landing(spark, tmp_path):
    product = {"product_id": 1, "category_id": 1, "unit_price": 10.0}
    order_item = {"product_id": 1, "quantity": 1, "unit_price": 10.0}
    landing_dir = write_shop(
        tmp_path,
        categories=[
            {"category_id": 1, "category_name": "Toys"},
            {"category_id": 1, "category_name": "Games", "at": RENAMED},
        ],
        products=[product | {"cost": 4.0}, product | {"cost": 6.0, "at": MOVED}],
        customers=[
            {"customer_id": 1, "city": "Oldtown"},
            {"customer_id": 1, "city": "Newtown", "at": MOVED},
        ],
        orders=[
            {
                "order_id": order_id,
                "customer_id": 1,
                "order_date": order_date,
                "total_amount": 10.0,
            }
            for order_id, order_date in ORDER_DATES.items()
        ],
        order_items=[
            order_item | {"order_item_id": order_id, "order_id": order_id}
            for order_id in ORDER_DATES
        ],
    )
    return Landing(spark, landing_dir)


def test_skips_earlier_loads_and_partitions_until_a_category_changes(
    spark, landing, monkeypatch
):
    monkeypatch.setattr("tillstar.sources.warehouse.KEYS_PER_RANGE", 1)
    warehouse = Warehouse.at(spark)
    apply_new_loads(warehouse, landing.loads(before=MOVED), [SALES])
    old_partition_files = [
        file
        for file in warehouse.gold(SALES.table).read().inputFiles()
        if "=202403/" in file
    ]
    old_bronze_files = [
        file
        for name in ("customers", "products")
        for file in warehouse.bronze(name).read().inputFiles()
    ]
    assert old_partition_files and old_bronze_files

    with unreadable(old_partition_files + old_bronze_files):
        apply_new_loads(warehouse, landing.loads(before=RENAMED), [SALES])
    sales_df = StoredStar(warehouse).rows(
        SALES, "order_id", "cost_amt", "customer.city"
    )
    assert_same_rows(
        sales_df, [(1, 4, "Oldtown"), (2, 6, "Newtown"), (3, 6, "Newtown")]
    )

    apply_new_loads(warehouse, landing, [SALES])
    sales_df = StoredStar(warehouse).rows(SALES, "cost_amt", "product.category_name")
    assert_same_rows(sales_df, [(4, "Games"), (6, "Games"), (6, "Games")])
