"""Incremental aggregates that handle corrections by retracting the old row and adding its replacement."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillstar.functions.dates import start_of_hour
from tillstar.functions.numbers import as_amount, sum_amounts, sum_totals
from tillstar.model.calendar import date_key
from tillstar.model.silver import NET_REVENUE
from tillstar.operators.changes import SIGN, to_signed_rows
from tillstar.operators.frames import aggregate, derive, union_tagged
from tillstar.session import run_concurrently
from tillstar.streaming.job import StreamJob


class SessionTrafficStream(StreamJob):
    """Aggregates sessions by hour and traffic source. When a session ends, its closed record replaces the open one."""

    COLUMNS = ("session_start", "session_end", "session_duration_sec", "source")

    def stream(self) -> DataFrame:
        return self.arrivals.read("web_sessions")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = self.upsert_cleaned("web_sessions", batch_df, batch_id, self.COLUMNS)
        deltas = aggregate(
            to_signed_rows(changes, *self.COLUMNS),
            [f"{start_of_hour('session_start')} AS hour_start", "source"],
            total_sessions=f"sum({SIGN})",
            open_sessions=f"sum(if(session_end IS NULL, {SIGN}, 0))",
            total_seconds=f"sum({SIGN} * session_duration_sec)",
        )
        self.add_to_totals(
            "hourly_traffic",
            deltas,
            ["hour_start", "source"],
            "total_sessions = 0",
            batch_id,
        )

    def result(self) -> DataFrame:
        closed_duration_expr = "if(open_sessions < total_sessions, total_seconds, NULL)"
        return derive(
            self.table("hourly_traffic").read(), total_seconds=closed_duration_expr
        )


class DailyRevenueStream(StreamJob):
    """Aggregates daily sales from order headers and order lines, regardless of which arrives first.

    Both tables feed one query, so a single writer processes them in sync. Their changes update the
    per-order totals, whose changes in turn update the daily totals. An order has at most one header,
    so the signed sum of its header date keys equals its current date key.
    """

    COLUMNS = {
        "orders": ("order_date",),
        "order_items": ("order_id", "quantity", "unit_price", "discount"),
    }

    def stream(self) -> DataFrame:
        return union_tagged(
            {name: self.arrivals.read(name) for name in self.COLUMNS}, "_table"
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = self._update_orders(batch_df, batch_id)
        signed_orders = to_signed_rows(
            changes, "headers", "date_key", "order_lines", "units", "revenue"
        )
        deltas = aggregate(
            signed_orders.where("headers > 0 AND order_lines > 0"),
            ["date_key"],
            order_lines=f"sum({SIGN} * order_lines)",
            total_orders=f"sum({SIGN})",
            total_quantity=f"sum({SIGN} * units)",
            net_revenue=sum_totals(f"{SIGN} * revenue"),
        )
        self.add_to_totals(
            "daily_revenue", deltas, ["date_key"], "order_lines = 0", batch_id
        )

    def result(self) -> DataFrame:
        return self.table("daily_revenue").read()

    def _update_orders(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the batch's order headers and lines, update the per-order totals, and return their change set."""

        def upsert_source(name: str, columns: tuple[str, ...]) -> DataFrame:
            changes = self.upsert_cleaned(
                name, batch_df.where(f"_table = '{name}'"), batch_id, columns
            )
            return to_signed_rows(changes, *dict.fromkeys(["order_id", *columns]))

        headers, lines = run_concurrently(
            self.spark, [partial(upsert_source, *spec) for spec in self.COLUMNS.items()]
        )
        deltas = aggregate(
            union_tagged(
                {True: derive(headers, day=date_key("order_date")), False: lines},
                "is_header",
            ),
            ["order_id"],
            headers=f"sum(if(is_header, {SIGN}, 0))",
            date_key=f"sum({SIGN} * day)",
            order_lines=f"sum(if(is_header, 0, {SIGN}))",
            units=f"sum({SIGN} * quantity)",
            revenue=sum_amounts(as_amount(f"{SIGN} * {NET_REVENUE}")),
        )
        return self.add_to_totals(
            "order_totals",
            deltas,
            ["order_id"],
            "headers = 0 AND order_lines = 0",
            batch_id,
        )
