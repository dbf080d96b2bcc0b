"""Customer reports on demographics, geography and behavior over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, desc, desc_nulls_last

from tillstar.functions.numbers import ratio, sum_amounts, sum_totals
from tillstar.measures.evaluate import (
    evaluate_breakdowns,
    evaluate,
    evaluate_slices,
    version_history,
)
from tillstar.model.dimensions import CUSTOMER
from tillstar.model.facts import RETURNS, REVIEWS, SALES
from tillstar.model.star import Star, open_star
from tillstar.model.views import customer_360
from tillstar.operators.frames import aggregate, derive, project, union_tagged
from tillstar.operators.ranking import number_rows, top_k
from tillstar.operators.scd import UNKNOWN_KEY


def customer_kpis(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return customer KPIs overall, by country, by age band and by both."""
    country = "customer.country"
    age_band = "customer.age_band"
    slices = {
        "all": [],
        "country": [country],
        "age_band": [age_band],
        "country_age_band": [country, age_band],
    }
    measures = [
        "active_customers",
        "revenue_per_customer",
        "avg_order_value",
        "avg_items_per_order",
    ]
    return evaluate_slices(open_star(spark, source), measures, slices, "slice")


def revenue_by_demographics(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return revenue by age band and, separately, by gender, both as of the time of sale."""
    return evaluate_breakdowns(
        open_star(spark, source),
        ["total_revenue"],
        ["customer.age_band", "customer.gender"],
        "segment",
    )


def customers_by_geography(spark: SparkSession, source: str | Star) -> DataFrame:
    """Count active customers by state and, separately, by city. Those who moved count wherever they ordered from."""
    measures = ["active_customers", "active_customers_scd2_safe"]
    return evaluate_breakdowns(
        open_star(spark, source), measures, ["customer.state", "customer.city"], "place"
    )


def top_customers_lifetime(
    spark: SparkSession, source: str | Star, k: int = 10
) -> DataFrame:
    """Return the top ``k`` customers by lifetime revenue."""
    measures = ["total_orders", "total_revenue", "total_returns", "avg_rating"]
    order_by = [desc("total_revenue"), asc("customer_id")]
    top_df = top_k(customer_360(spark, source, measures), order_by, k, "revenue_rank")
    return project(
        top_df, "revenue_rank", "customer_id", "full_name", "country", *measures
    )


def customer_leaderboard(spark: SparkSession, source: str | Star) -> DataFrame:
    """Group customers with an order or rating by name and country, and rank them by revenue."""
    measures = ["total_orders", "total_revenue", "revenue_per_customer", "avg_rating"]
    customers_df = evaluate(
        open_star(spark, source), measures, ["customer.full_name", "customer.country"]
    )
    order_by = [
        desc_nulls_last("total_revenue"),
        asc_nulls_last("full_name"),
        asc_nulls_last("country"),
    ]
    ranked_df = number_rows(
        customers_df.dropna("all", subset=measures), order_by, "revenue_rank"
    )
    return project(ranked_df, "revenue_rank", *customers_df.columns)


def customer_timeline(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return each customer's orders, returns and reviews, numbered chronologically.

    To drill through to one customer, pass ``star.where({"customer.customer_id": ...})``.
    """
    star = open_star(spark, source)
    id_cols = ["customer_id", "order_id"]
    lines_df = star.rows(
        SALES, *id_cols, "net_revenue", event_id="order_id", event_time="order_date"
    )
    orders_df = aggregate(
        lines_df,
        [*id_cols, "event_id", "event_time"],
        amount=sum_amounts("net_revenue"),
    )
    returns_df = star.rows(
        RETURNS,
        *id_cols,
        event_id="return_id",
        event_time="return_date",
        amount="refund_amount",
    )
    reviews_df = star.rows(
        REVIEWS, *id_cols, "rating", event_id="review_id", event_time="review_date"
    )
    events_df = union_tagged(
        {"order": orders_df, "return": returns_df, "review": reviews_df}, "event_type"
    )

    order_by = [asc("event_time"), asc("event_type"), asc("event_id")]
    numbered_df = number_rows(
        events_df.where("customer_id IS NOT NULL"),
        order_by,
        "event_number",
        within=["customer_id"],
    )
    output_cols = [
        "event_number",
        "event_type",
        "event_id",
        "event_time",
        "order_id",
        "amount",
        "rating",
    ]
    return project(numbered_df, "customer_id", *output_cols)


def customer_version_history(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return each customer's SCD2 versions in order, with the sales attributed to each version."""
    return version_history(
        open_star(spark, source), CUSTOMER, ["city"], ["total_orders", "total_revenue"]
    )


def cohort_retention(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return monthly retention and revenue per cohort, defined by the month of a customer's first dated order."""
    sales_df = open_star(spark, source).rows(
        SALES, "customer_id", "date_key", "order_date", "net_revenue"
    )
    customer_months_df = aggregate(
        sales_df.where(f"customer_id IS NOT NULL AND date_key <> {UNKNOWN_KEY}"),
        ["customer_id", "trunc(order_date, 'month') AS month"],
        revenue=sum_amounts("net_revenue"),
    )
    cohort_months_df = aggregate(
        derive(
            customer_months_df, first_month="min(month) OVER (PARTITION BY customer_id)"
        ),
        ["first_month", "month"],
        customers="count(*)",
        revenue=sum_totals("revenue"),
    )
    # Every customer is active in their cohort's first month, so the maximum monthly count is the cohort size.
    cohort_size = "max(customers) OVER (PARTITION BY first_month)"
    return project(
        cohort_months_df,
        cohort_month="date_format(first_month, 'yyyy-MM')",
        months_since="bigint(months_between(month, first_month))",
        cohort_size=cohort_size,
        retained_customers="customers",
        retention_pct=ratio("customers", cohort_size),
        total_revenue="revenue",
    )
