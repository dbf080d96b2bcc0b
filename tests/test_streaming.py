"""Test that streaming results match batch results for the same rows, regardless of arrival order or batching."""

import random
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows
from tests.shop import landed
from tillstar.sources import warehouse
from tillstar.sources.landing import Landing
from tillstar.sqlspec import build_statement
from tillstar.streaming.tables import CustomerHistoryStream
from tillstar.streaming.totals import DailyRevenueStream, SessionTrafficStream

MONDAY, TUESDAY, WEDNESDAY = (datetime(2025, 3, day, 10, 30) for day in (3, 4, 5))


class StreamHarness:
    """Write landing files one at a time. Each ``catch_up`` call restarts the stream from its checkpoint."""

    def __init__(self, spark, folder, stream_cls, *names):
        self.folder, self.files = folder, 0
        self.job = lambda: stream_cls(
            Landing(spark, str(folder)), str(folder / "state"), files_per_batch=1
        )
        for name in names:
            (folder / f"raw_{name}.parquet").mkdir()

    def deliver(self, **records_by_source):
        for name, records in records_by_source.items():
            self.files += 1
            pq.write_table(
                landed(name, records),
                self.folder / f"raw_{name}.parquet" / f"{self.files}.parquet",
            )

    def catch_up(self, **records_by_source):
        self.deliver(**records_by_source)
        self.job().catch_up()
        return self.job().result()


def test_daily_revenue_handles_late_orders_and_corrections(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, DailyRevenueStream, "orders", "order_items"
    )
    order_item = {
        "order_item_id": 1,
        "order_id": 1,
        "quantity": 2,
        "unit_price": 5.0,
        "discount": 1.0,
    }
    order = {"order_id": 1, "total_amount": 9.0}
    expected_totals = (1, 1, 2, Decimal("9.00"))

    assert harness.catch_up(order_items=[order_item]).isEmpty()
    assert_same_rows(
        harness.catch_up(orders=[order | {"order_date": MONDAY}]),
        [(20250303, *expected_totals)],
    )
    assert_same_rows(
        harness.catch_up(orders=[order | {"order_date": TUESDAY, "at": WEDNESDAY}]),
        [(20250304, *expected_totals)],
    )
    assert_same_rows(
        harness.catch_up(orders=[order | {"order_date": None, "at": TUESDAY}]),
        [(20250304, *expected_totals)],
    )
    assert harness.catch_up(
        order_items=[order_item | {"order_id": 2, "at": WEDNESDAY}]
    ).isEmpty()


def test_session_end_record_replaces_open_session(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, SessionTrafficStream, "web_sessions")
    open_session = {"session_id": 1, "session_start": MONDAY, "source": " Mail "}
    hour = MONDAY.replace(minute=0)
    assert_same_rows(
        harness.catch_up(web_sessions=[open_session]), [(hour, "mail", 1, 1, None)]
    )
    closed_session = open_session | {"session_end": MONDAY, "at": TUESDAY}
    assert_same_rows(
        harness.catch_up(web_sessions=[closed_session]), [(hour, "mail", 1, 0, 0)]
    )


def test_scd2_surrogate_keys_are_stable_across_batches(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CustomerHistoryStream, "customers")
    updates = [
        {"customer_id": 1, "city": city, "at": ts}
        for city, ts in zip("ABC", [MONDAY, TUESDAY, WEDNESDAY])
    ]
    keys_before = dict(
        harness.catch_up(customers=updates[::2])
        .select("city", "customer_key")
        .collect()
    )
    keys_after = dict(
        harness.catch_up(customers=updates[1:]).select("city", "customer_key").collect()
    )
    assert keys_before.items() < keys_after.items() and keys_after["B"] > max(
        keys_before.values()
    )
