"""Sales reports on revenue and margin KPIs and trends."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, isnotnull

from tillstar.functions.numbers import growth, or_zero
from tillstar.measures.evaluate import evaluate, evaluate_slices
from tillstar.model.calendar import DATE
from tillstar.model.star import Star, open_star
from tillstar.operators.frames import derive, project

SALES_MEASURES = (
    "total_revenue",
    "gross_revenue",
    "total_discount",
    "total_tax",
    "total_cost",
    "gross_margin",
    "gross_margin_pct",
    "total_quantity",
    "total_orders",
    "order_lines",
    "avg_order_value",
    "avg_items_per_order",
    "active_customers",
    "revenue_per_customer",
    "active_customers_scd2_safe",
)
KNOWN_DATE_FILTER = {"date.full_date": isnotnull}


def monthly_revenue_margin(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return net revenue and gross margin per month, using product costs as of each order date."""
    group_by = ["date.year", "date.month_num", "date.month_name"]
    monthly_df = evaluate(
        open_star(spark, source), ["total_revenue", "gross_margin"], group_by
    )
    order_by = asc_nulls_last("year"), "month_num"
    return monthly_df.withColumnRenamed("total_revenue", "net_revenue").orderBy(
        *order_by
    )


def daily_sales(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return zero-filled sales for every calendar day. Sales with no matching date map to the unknown member."""
    star = open_star(spark, source)
    measures = ["total_orders", "total_quantity", "total_revenue"]
    daily_df = star.selected(DATE).join(
        evaluate(star, measures, ["sales.date_key"]), "date_key", "left"
    )
    return project(
        daily_df, *DATE.columns, **{name: or_zero(name) for name in measures}
    )


def sales_measures(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return all sales and customer measures by month and category."""
    return evaluate(
        open_star(spark, source),
        SALES_MEASURES,
        ["date.year_month", "product.category_name"],
    )


def revenue_by_country(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return orders and revenue by the customer's country at the time of sale."""
    countries_df = evaluate(
        open_star(spark, source),
        ["total_orders", "total_revenue"],
        ["customer.country"],
    )
    return countries_df.withColumnRenamed("total_revenue", "revenue")


def revenue_trend(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return revenue for every calendar month with year-over-year, month-over-month and year-to-date measures."""
    comparisons = [
        "revenue_py",
        "revenue_yoy_pct",
        "revenue_prior_month",
        "revenue_mom_pct",
        "revenue_ytd",
    ]
    return evaluate(
        open_star(spark, source),
        ["total_revenue", *comparisons],
        ["date.year_month"],
        KNOWN_DATE_FILTER,
    )


def revenue_running_total(
    spark: SparkSession,
    source: str | Star,
    first: date = date(2024, 7, 1),
    last: date = date(2025, 6, 30),
) -> DataFrame:
    """Return cumulative revenue per category with sales in the date range. YTD and prior month can extend outside it."""
    measures = [
        "total_revenue",
        "revenue_running_total",
        "revenue_ytd",
        "revenue_prior_month",
    ]
    filters = {"date.full_date": lambda date_col: date_col.between(first, last)}
    monthly_df = evaluate(
        open_star(spark, source),
        measures,
        ["product.category_name", "date.year_month"],
        filters,
    )
    has_sales = "count(total_revenue) OVER (PARTITION BY category_name) > 0"
    return derive(monthly_df, _has_sold=has_sales).where("_has_sold").drop("_has_sold")


def revenue_yoy_by_year(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return YoY revenue growth per calendar year and for the latest year with sales. Partial years are not adjusted."""
    measures = ["total_revenue", "revenue_py", "revenue_yoy_pct"]
    yearly_df = evaluate(
        open_star(spark, source), measures, ["date.year"], KNOWN_DATE_FILTER
    )
    sales_year = "if(total_revenue IS NULL, NULL, year)"
    return derive(
        yearly_df,
        is_latest_year=f"year <=> max({sales_year}) OVER ()",
        revenue_yoy_latest_year=f"max_by(revenue_yoy_pct, {sales_year}) OVER ()",
    )


def executive_kpis(spark: SparkSession, source: str | Star) -> DataFrame:
    """Precompute KPIs overall, by year, by category and by both, so dashboards only need row lookups.

    Slices not grouped by year include undated sales and report the growth of the latest year with sales.
    """
    year = "date.year"
    category = "product.category_name"
    slices = {
        "all": [],
        "year": [year],
        "category": [category],
        "year_category": [year, category],
    }
    measures = [
        "total_revenue",
        "gross_margin_pct",
        "total_orders",
        "avg_order_value",
        "active_customers",
    ]
    slices_df = evaluate_slices(open_star(spark, source), measures, slices, "slice")
    kpis_df = slices_df.where("year IS NOT NULL OR slice IN ('all', 'category')")

    partition_by = "PARTITION BY endswith(slice, 'category'), category_name"
    prior_year_revenue = f"max(total_revenue) OVER ({partition_by} ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    growth_df = derive(kpis_df, _growth=growth("total_revenue", prior_year_revenue))
    yoy_expr = f"if(year IS NULL, max_by(_growth, year) OVER ({partition_by}), _growth)"
    return project(growth_df, *kpis_df.columns, revenue_yoy_pct=yoy_expr)


def cross_filtered_report(
    spark: SparkSession, source: str | Star, filters: Mapping[str, object] | None = None
) -> DataFrame:
    """Return measures from five facts by category with shared filters, defaulting to social campaigns in 2025.

    The channel filter affects only sales and sessions. Sessions and payments have no category, so their totals repeat.
    """
    measures = [
        "total_revenue",
        "total_orders",
        "total_returns",
        "return_rate_pct",
        "avg_rating",
        "total_sessions",
        "total_payments",
        "conversion_rate_pct",
    ]
    filters = (
        {"date.year": 2025, "campaign.channel": "Social"}
        if filters is None
        else filters
    )
    return evaluate(
        open_star(spark, source), measures, ["product.category_name"], filters
    )
