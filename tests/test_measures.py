"""Test the star schema and its measures on a synthetic dataset small enough to verify by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.helpers import assert_same_rows
from tests.shop import write_shop
from tillstar.measures.evaluate import evaluate, evaluate_slices
from tillstar.model.facts import SALES, SHIPMENTS
from tillstar.model.star import open_star
from tillstar.model.views import customer_360
from tillstar.reports.customers import customer_timeline
from tillstar.reports.products import refunds_by_category
from tillstar.reports.sales import (
    revenue_by_country,
    revenue_running_total,
    revenue_trend,
)

JANUARY = datetime(2025, 1, 15)
MOVE = datetime(2025, 3, 1, 2)
JUST_BEFORE_MOVE = MOVE - timedelta(microseconds=1)


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    """Build a star schema in which a customer's country and a product's cost change in the same load."""
    product = {"product_id": 1, "category_id": 1, "unit_price": 10.0, "cost": 4.0}
    order = {"customer_id": 1, "total_amount": 10.0}
    order_item = {"product_id": 1, "quantity": 1, "unit_price": 100.0}
    landing_dir = write_shop(
        tmp_path_factory.mktemp("by-hand"),
        categories=[{"category_id": 1, "category_name": "toys"}],
        products=[
            product,
            product | {"cost": 6.0, "at": MOVE},
            product | {"product_id": 2, "unit_price": 0.0},
        ],
        customers=[
            {"customer_id": 1, "country": "north"},
            {"customer_id": 1, "country": "south", "at": MOVE},
        ],
        orders=[
            order | {"order_id": 1, "order_date": JANUARY},
            order | {"order_id": 1, "total_amount": -1.0, "at": MOVE},
            order | {"order_id": 2, "order_date": JUST_BEFORE_MOVE},
            order | {"order_id": 3, "order_date": MOVE},
            order | {"order_id": 4, "order_date": MOVE, "total_amount": float("nan")},
        ],
        order_items=[
            order_item
            | {
                "order_item_id": 1,
                "order_id": 1,
                "quantity": 3,
                "unit_price": 10.0,
                "discount": 2.5,
                "tax": 1.2,
            },
            order_item | {"order_item_id": 2, "order_id": 2},
            order_item | {"order_item_id": 3, "order_id": 3},
            order_item | {"order_item_id": 4, "order_id": 3, "product_id": 2},
            order_item | {"order_item_id": 5, "order_id": 4},
        ],
        returns=[
            {
                "return_id": n,
                "order_item_id": 3,
                "return_date": MOVE,
                "refund_amount": 5.0,
            }
            for n in (1, 2)
        ],
        reviews=[
            {"review_id": n, "rating": rating}
            for n, rating in enumerate([None, 0, 5, 7])
        ],
        shipments=[
            {"shipment_id": 1, "order_id": 1},
            {"shipment_id": 2, "order_id": 1, "delivery_date": MOVE},
        ],
        web_sessions=[
            {
                "session_id": 1,
                "session_start": JANUARY,
                "session_end": JANUARY + timedelta(seconds=120),
            },
            {"session_id": 2, "session_start": JANUARY},
        ],
    )
    return open_star(spark, landing_dir)


def test_sales_use_point_in_time_cost_and_country(star):
    amount_columns = ["gross_revenue", "net_revenue", "cost_amt", "gross_margin"]
    assert_same_rows(
        star.rows(SALES, "order_item_id", "customer.country", *amount_columns),
        [
            (
                1,
                "North",
                Decimal("30.00"),
                Decimal("27.50"),
                Decimal("12.00"),
                Decimal("15.50"),
            ),
            (2, "North", 100, 100, 4, 96),
            (3, "South", 100, 100, 6, 94),
            (4, "South", 100, 100, 0, 100),
        ],
    )


def test_shipment_without_ship_date_gets_unknown_date_and_customer_keys(star):
    assert_same_rows(
        star.rows(SHIPMENTS, "shipment_id", "date_key", "customer_key"), [(1, -1, -1)]
    )


def test_only_scd2_safe_measure_and_customer_360_deduplicate_customer_versions(
    spark, star
):
    assert_same_rows(
        evaluate(star, ["active_customers", "active_customers_scd2_safe"]), [(2, 1)]
    )
    assert_same_rows(
        customer_360(spark, star).select("country", "total_orders", "total_returns"),
        [("South", 3, 2)],
    )


def test_out_of_range_ratings_and_open_sessions_are_counted_but_not_summed(star):
    assert_same_rows(
        evaluate(star, ["total_reviews", "avg_rating", "avg_session_minutes"]),
        [(3, 5.0, 1.0)],
    )


def test_multiple_returns_fan_out_revenue_only_in_refunds_report(spark, star):
    assert_same_rows(
        refunds_by_category(spark, star),
        [("Toys", Decimal("327.50"), 10), ("Unknown", 100, 0)],
    )
    totals_df = evaluate(
        star, ["total_revenue", "total_refunds"], ["product.category_name"]
    )
    assert_same_rows(
        totals_df, [("Toys", Decimal("227.50"), 10), ("Unknown", 100, None)]
    )


def test_revenue_trend_includes_months_without_sales(spark, star):
    trend_df = revenue_trend(spark, star).where("year_month IN ('2025-02', '2025-03')")
    assert_same_rows(
        trend_df.select(
            "year_month",
            "total_revenue",
            "revenue_prior_month",
            "revenue_mom_pct",
            "revenue_ytd",
        ),
        [
            ("2025-02", None, Decimal("27.50"), -1.0, Decimal("27.50")),
            ("2025-03", 300, None, None, Decimal("327.50")),
        ],
    )


def test_attributes_filter_and_group_only_related_facts(star):
    toys_filter = {"product.category_name": "Toys"}
    assert_same_rows(
        evaluate(star, ["order_lines", "total_sessions"], where=toys_filter), [(3, 2)]
    )
    assert_same_rows(
        evaluate(star, ["total_sessions"], ["product.category_name"]),
        [("Toys", 2), ("Unknown", 2)],
    )
    assert_same_rows(
        evaluate(
            star, ["total_reviews", "order_lines"], where={"reviews.rating": [None, 4]}
        ),
        [(2, 4)],
    )
    assert_same_rows(
        evaluate(star, ["order_lines", "avg_order_value"], where={"date.year": 2022}),
        [(None, None)],
    )


def test_reports_respect_star_filters(spark, star):
    march_star = star.where({"date.month_num": 3})
    assert_same_rows(
        revenue_by_country(spark, march_star), [("North", 1, 100), ("South", 1, 200)]
    )
    events_df = customer_timeline(
        spark, star.where({"customer.customer_id": 1})
    ).orderBy("event_number")
    assert [row.event_type for row in events_df.collect()] == ["order"] * 3 + [
        "return"
    ] * 2


def test_ambiguous_attribute_names_get_table_prefix(star):
    prices_df = evaluate(
        star, ["order_lines"], ["sales.unit_price", "product.unit_price"]
    )
    assert prices_df.columns == [
        "sales_unit_price",
        "product_unit_price",
        "order_lines",
    ]
    margins_df = evaluate(star, ["gross_margin_pct"], ["sales.gross_margin"]).where(
        "sales_gross_margin = 96"
    )
    assert_same_rows(margins_df, [(96, 0.96)])


@pytest.mark.parametrize(
    "measures, by, complaint",
    [
        (["profit"], [], "Unknown measure"),
        (["order_lines"], ["customer.shoe_size"], "Unknown attribute"),
    ],
)
def test_rejects_unknown_measures_and_attributes(star, measures, by, complaint):
    with pytest.raises(ValueError, match=complaint):
        evaluate(star, measures, by)


def test_facts_keep_their_own_grain_when_grouped_by_unrelated_attributes(star):
    returns_df = evaluate(
        star, ["total_returns"], ["returns.order_id", "campaign.channel"]
    )
    assert_same_rows(returns_df, [(3, None, 2)])
    assert dict(returns_df.dtypes)["channel"] == "string"
    measures = ["total_returns", "total_shipments", "total_sessions"]
    group_by = ["returns.reason", "shipments.shipment_id"]
    assert_same_rows(
        evaluate(star, measures, group_by),
        [(None, None, 2, None, 2), (None, 1, None, 1, 2)],
    )


def test_product_without_current_sales_keeps_prior_year_revenue(spark, tmp_path):
    year_by_id = {1: 2024, 2: 2025}
    order_item = {"quantity": 1, "unit_price": 10.0}
    landing_dir = write_shop(
        tmp_path,
        categories=[
            {"category_id": 1, "category_name": "old"},
            {"category_id": 2, "category_name": "new"},
        ],
        products=[
            {"product_id": n, "category_id": n, "unit_price": 10.0, "cost": 4.0}
            for n in year_by_id
        ],
        orders=[
            {
                "order_id": n,
                "order_date": datetime(year_by_id[n], 5, 1),
                "total_amount": 10.0,
            }
            for n in year_by_id
        ],
        order_items=[
            order_item | {"order_item_id": n, "order_id": n, "product_id": n}
            for n in year_by_id
        ],
    )
    measures = ["total_revenue", "revenue_py", "revenue_yoy_pct"]
    by_product_df = evaluate(
        open_star(spark, landing_dir),
        measures,
        ["product.product_id"],
        {"date.year": 2025},
    )
    assert_same_rows(by_product_df, [(1, None, 10, -1.0), (2, 10, None, None)])
    assert_same_rows(
        revenue_running_total(spark, landing_dir).groupBy("category_name").count(),
        [("New", 12)],
    )


def test_grouped_time_measures_sum_to_ungrouped_totals(spark, sample_dir):
    measures = ["revenue_py", "revenue_ytd", "revenue_prior_month", "order_lines"]
    may_star = open_star(spark, sample_dir).where({"date.year_month": "2025-05"})
    by_customer_df = evaluate(
        may_star, [*measures, "total_sessions"], ["customer.customer_id"]
    )
    assert_same_rows(
        by_customer_df.groupBy().sum(*measures), evaluate(may_star, measures)
    )


@pytest.mark.parametrize(
    "one, other",
    [("date.year", "campaign.channel"), ("product.brand", "sales.quantity")],
    ids=["orders", "lines"],
)
def test_slices_match_separately_evaluated_groupings(spark, messy_dir, one, other):
    messy_star = open_star(spark, messy_dir)
    slices = {"all": [], "one": [one], "other": [other]}
    for measures in ["total_orders", "avg_order_value"], [
        "total_orders",
        "active_customers_scd2_safe",
    ]:
        sliced_df = evaluate_slices(messy_star, measures, slices, "slice")
        for name, group_by in slices.items():
            expected_df = evaluate(messy_star, measures, group_by)
            assert_same_rows(
                sliced_df.where(f"slice = '{name}'").select(expected_df.columns),
                expected_df,
            )


def months_earlier(day, months):
    """Return the dates corresponding to ``day`` shifted back by ``months``, clamped to the target month's end.

    A month-end date also maps to all remaining days of the target month.
    """
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    month_dates = [
        date(year, month + 1, 1) + timedelta(days=offset) for offset in range(31)
    ]
    month_dates = [
        candidate for candidate in month_dates if candidate.month == month + 1
    ]
    remaining_dates = month_dates[min(day.day, len(month_dates)) - 1 :]
    return (
        remaining_dates if (day + timedelta(days=1)).day == 1 else remaining_dates[:1]
    )
