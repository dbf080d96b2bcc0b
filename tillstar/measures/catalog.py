"""Definitions of all measures.

Measures, including counts, are null where their fact has no rows. Names ending in ``_pct`` are fractions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from tillstar.functions.numbers import exact_mean, growth, ratio, sum_amounts
from tillstar.model.calendar import DATE
from tillstar.model.dimensions import CAMPAIGN, COUPON, CUSTOMER
from tillstar.model.facts import (
    PAYMENTS,
    RETURNS,
    REVIEWS,
    SALES,
    SHIPMENTS,
    WEB_SESSIONS,
    Fact,
)
from tillstar.operators.scd import Dimension


@dataclass(frozen=True)
class Aggregate:
    """An aggregate over one fact column, or the fact's row count if no column is given.

    For a distinct count, ``belongs_to`` lists the dimensions in which each counted value maps to exactly one
    member. For example, an order has one date.
    """

    fact: Fact
    function: Callable[[str], str] | None = None
    column: str | None = None
    belongs_to: tuple[Dimension, ...] = ()

    @property
    def is_distinct_count(self) -> bool:
        return self.function is _count_distinct

    def adds_up_over(self, owner: Dimension | Fact) -> bool:
        """Return whether the measure is additive across the attributes of ``owner``."""
        return self.function in (None, _sum, sum_amounts) or owner in self.belongs_to

    def expression(self) -> str:
        """Return the SQL aggregate expression. It expects the input column to be prefixed with an underscore."""
        agg_expr = self.function(f"_{self.column}") if self.function else "count(*)"
        return f"CASE WHEN count(*) > 0 THEN {agg_expr} END"


@dataclass(frozen=True)
class Formula:
    """A measure derived from other measures after aggregation."""

    function: Callable[..., str]
    inputs: tuple[str, ...]


@dataclass(frozen=True)
class TimeMeasure:
    """A time-intelligence measure that uses revenue from outside a row's own period; see ``periods``."""

    follows_period: bool = True


def _sum(column: str) -> str:
    return f"sum({column})"


def _count_distinct(column: str) -> str:
    return f"count(DISTINCT {column})"


def _average_minutes(seconds: str, count: str) -> str:
    return f"({ratio(seconds, count)} / 60)"


MEASURES: dict[str, Aggregate | Formula | TimeMeasure] = {
    "total_revenue": Aggregate(SALES, sum_amounts, "net_revenue"),
    "gross_revenue": Aggregate(SALES, sum_amounts, "gross_revenue"),
    "total_discount": Aggregate(SALES, sum_amounts, "discount_amt"),
    "total_tax": Aggregate(SALES, sum_amounts, "tax_amt"),
    "total_cost": Aggregate(SALES, sum_amounts, "cost_amt"),
    "gross_margin": Aggregate(SALES, sum_amounts, "gross_margin"),
    "gross_margin_pct": Formula(ratio, ("gross_margin", "total_revenue")),
    "total_quantity": Aggregate(SALES, _sum, "quantity"),
    "total_orders": Aggregate(
        SALES,
        _count_distinct,
        "order_id",
        belongs_to=(DATE, CUSTOMER, CAMPAIGN, COUPON),
    ),
    "order_lines": Aggregate(SALES),
    "avg_order_value": Formula(ratio, ("total_revenue", "total_orders")),
    "avg_items_per_order": Formula(ratio, ("total_quantity", "total_orders")),
    # Counts each SCD2 customer version, and the unknown member, once. The SCD2-safe variant counts distinct customers.
    "active_customers": Aggregate(
        SALES, _count_distinct, "customer_key", belongs_to=(CUSTOMER,)
    ),
    "revenue_per_customer": Formula(ratio, ("total_revenue", "active_customers")),
    "active_customers_scd2_safe": Aggregate(SALES, _count_distinct, "customer_id"),
    "total_returns": Aggregate(RETURNS),
    "total_refunds": Aggregate(RETURNS, sum_amounts, "refund_amount"),
    "return_rate_pct": Formula(ratio, ("total_returns", "order_lines")),
    "refund_ratio_pct": Formula(ratio, ("total_refunds", "total_revenue")),
    "avg_rating": Aggregate(REVIEWS, exact_mean, "rating"),
    "total_reviews": Aggregate(REVIEWS),
    "total_sessions": Aggregate(WEB_SESSIONS),
    "total_session_seconds": Aggregate(WEB_SESSIONS, _sum, "session_duration_sec"),
    # Open sessions have no duration but are included in the denominator.
    "avg_session_minutes": Formula(
        _average_minutes, ("total_session_seconds", "total_sessions")
    ),
    # Sessions and orders share no join key, so this is a ratio of two totals and may exceed 1.
    "conversion_rate_pct": Formula(ratio, ("total_orders", "total_sessions")),
    "payment_count": Aggregate(PAYMENTS),
    "total_payments": Aggregate(PAYMENTS, sum_amounts, "amount"),
    "total_shipments": Aggregate(SHIPMENTS),
    "avg_shipping_cost": Aggregate(SHIPMENTS, exact_mean, "shipping_cost"),
    "avg_days_to_deliver": Aggregate(SHIPMENTS, exact_mean, "days_to_deliver"),
    "revenue_py": TimeMeasure(),
    "revenue_yoy_pct": Formula(growth, ("total_revenue", "revenue_py")),
    "revenue_ytd": TimeMeasure(),
    "revenue_prior_month": TimeMeasure(),
    "revenue_mom_pct": Formula(growth, ("total_revenue", "revenue_prior_month")),
    "revenue_running_total": TimeMeasure(),
    "latest_sales_year": TimeMeasure(follows_period=False),
    "revenue_yoy_latest_year": TimeMeasure(follows_period=False),
}


def resolve_base_measures(names: Iterable[str]) -> dict[str, Aggregate | TimeMeasure]:
    """Recursively resolve ``names`` to the base measures that must be computed from fact rows."""
    resolved = {}
    for name in names:
        if name not in MEASURES:
            raise ValueError(f"Unknown measure {name!r}; see {', '.join(MEASURES)}")
        measure = MEASURES[name]
        resolved |= (
            resolve_base_measures(measure.inputs)
            if isinstance(measure, Formula)
            else {name: measure}
        )
    return resolved


def measure_value(name: str) -> str:
    """Return the SQL expression that computes a measure from its base measure columns."""
    measure = MEASURES[name]
    return (
        measure.function(*map(measure_value, measure.inputs))
        if isinstance(measure, Formula)
        else name
    )
