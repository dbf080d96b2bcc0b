"""Definitions of the six fact tables: their grain, dimensions and value columns.

A fact's event time determines both its date key and the customer and product versions it references,
so a sale keeps the address and cost that were in effect at the time of the sale.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from tillstar.functions.numbers import as_amount
from tillstar.model.calendar import DATE
from tillstar.model.dimensions import CAMPAIGN, COUPON, CUSTOMER, PRODUCT
from tillstar.model.silver import NET_REVENUE
from tillstar.operators.scd import Dimension


def joined_name(dimension: Dimension, column: str) -> str:
    """Return the alias of a dimension column after it is joined to a fact."""
    return f"{dimension.name}__{column}"


@dataclass(frozen=True, eq=False)
class Fact:
    """A fact table definition: its ``ids`` (grain key first), referenced ``dimensions`` and ``values``.

    ``reads`` maps silver tables to the columns read from them: first the table that defines the grain,
    then its parents. ``formulas`` holds the SQL expressions for derived or renamed value columns.
    """

    name: str
    reads: Mapping[str, tuple[str, ...]]
    event_time: str
    ids: tuple[str, ...]
    dimensions: tuple[Dimension, ...]
    values: tuple[str, ...]
    control_column: str
    formulas: Mapping[str, str] = field(default_factory=dict)

    @property
    def table(self) -> str:
        return f"fact_{self.name}"

    @property
    def grain(self) -> str:
        return self.ids[0]

    @property
    def links(self) -> dict[str, tuple[Dimension, str]]:
        """Map each fact column that identifies a dimension member to its dimension and source column."""
        links = {}
        for dimension in self.dimensions:
            links[dimension.key] = dimension, dimension.key
            if dimension is not DATE:
                links[dimension.id] = dimension, dimension.id
            if dimension.versioned:
                links[f"{dimension.name}_valid_from"] = dimension, "valid_from"
        return links

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.ids, *self.links, *self.values)

    @property
    def raw_columns(self) -> tuple[str, ...]:
        """Return the pass-through columns and the input columns referenced by formulas."""
        formula_tokens = {
            token
            for formula in self.formulas.values()
            for token in re.findall(r"\w+", formula)
        }
        passthrough = [column for column in self.columns if column not in self.formulas]
        formula_inputs = [
            column
            for columns in (*self.reads.values(), [UNIT_COST])
            for column in columns
            if column in formula_tokens
        ]
        return tuple(dict.fromkeys(passthrough + formula_inputs))


# Facts that select the same columns from a table share a single scan when they are computed together.
_ORDER_COLUMNS = ("customer_id", "order_date")
_ORDER_ITEM_COLUMNS = (
    "order_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount",
    "tax",
)

UNIT_COST = joined_name(PRODUCT, "cost")
_COST_EXPR = f"quantity * coalesce({UNIT_COST}, 0.00)"

SALES = Fact(
    "sales",
    reads={
        "order_items": _ORDER_ITEM_COLUMNS,
        "orders": (*_ORDER_COLUMNS, "coupon_id", "campaign_id"),
    },
    event_time="order_date",
    ids=("order_item_id", "order_id"),
    dimensions=(DATE, CUSTOMER, PRODUCT, CAMPAIGN, COUPON),
    values=(
        "quantity",
        "unit_price",
        "gross_revenue",
        "discount_amt",
        "tax_amt",
        "net_revenue",
        "cost_amt",
        "gross_margin",
        "order_date",
    ),
    control_column="net_revenue",
    formulas={
        "gross_revenue": as_amount("quantity * unit_price"),
        "discount_amt": "discount",
        "tax_amt": "tax",
        "net_revenue": as_amount(NET_REVENUE),
        "cost_amt": as_amount(_COST_EXPR),
        "gross_margin": as_amount(f"{NET_REVENUE} - {_COST_EXPR}"),
    },
)
PAYMENTS = Fact(
    "payments",
    reads={
        "payments": (
            "order_id",
            "transaction_id",
            "amount",
            "payment_status",
            "method",
            "payment_date",
        ),
        "orders": _ORDER_COLUMNS,
    },
    event_time="payment_date",
    ids=("payment_id", "order_id", "transaction_id"),
    dimensions=(DATE, CUSTOMER),
    values=("amount", "payment_status", "payment_method", "payment_date"),
    control_column="amount",
    formulas={"payment_method": "method"},
)
_SHIPMENT_COLUMNS = (
    "shipping_status",
    "carrier",
    "shipping_cost",
    "days_to_deliver",
    "shipped_date",
    "delivery_date",
)
SHIPMENTS = Fact(
    "shipments",
    reads={"shipments": ("order_id", *_SHIPMENT_COLUMNS), "orders": _ORDER_COLUMNS},
    event_time="shipped_date",
    ids=("shipment_id", "order_id"),
    dimensions=(DATE, CUSTOMER),
    values=_SHIPMENT_COLUMNS,
    control_column="shipping_cost",
)
_RETURN_COLUMNS = ("reason", "refund_amount", "return_date")
RETURNS = Fact(
    "returns",
    reads={
        "returns": ("order_item_id", *_RETURN_COLUMNS),
        "order_items": _ORDER_ITEM_COLUMNS,
        "orders": _ORDER_COLUMNS,
    },
    event_time="return_date",
    ids=("return_id", "order_item_id", "order_id"),
    dimensions=(DATE, CUSTOMER, PRODUCT),
    values=_RETURN_COLUMNS,
    control_column="refund_amount",
)
REVIEWS = Fact(
    "reviews",
    reads={
        "reviews": ("order_id", "product_id", "customer_id", "rating", "review_date")
    },
    event_time="review_date",
    ids=("review_id", "order_id"),
    dimensions=(DATE, CUSTOMER, PRODUCT),
    values=("rating", "review_date"),
    control_column="rating",
)
_SESSION_COLUMNS = (
    "source",
    "medium",
    "device",
    "session_duration_sec",
    "session_start",
)
WEB_SESSIONS = Fact(
    "web_sessions",
    reads={"web_sessions": ("customer_id", "campaign_id", *_SESSION_COLUMNS)},
    event_time="session_start",
    ids=("session_id",),
    dimensions=(DATE, CUSTOMER, CAMPAIGN),
    values=_SESSION_COLUMNS,
    control_column="session_duration_sec",
)

FACTS = {
    fact.name: fact
    for fact in (SALES, PAYMENTS, SHIPMENTS, RETURNS, REVIEWS, WEB_SESSIONS)
}
