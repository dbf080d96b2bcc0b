"""Product, category and inventory reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from tillstar.functions.numbers import as_total, or_zero, ratio, sum_amounts, sum_totals
from tillstar.measures.evaluate import evaluate, evaluate_slices, version_history
from tillstar.model.dimensions import PRODUCT
from tillstar.model.facts import RETURNS, SALES
from tillstar.model.star import Star, open_star
from tillstar.operators.cleanse import LOADED_AT
from tillstar.operators.frames import aggregate, derive, project
from tillstar.operators.hierarchy import hierarchy_rollup
from tillstar.operators.joins import join_coarser_aggregate
from tillstar.operators.ranking import top_k
from tillstar.operators.scd import filter_current_members


def top_products(spark: SparkSession, source: str | Star, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by revenue, grouped by name and category and by name alone rather than by ID."""
    name = "product.product_name"
    category = "product.category_name"
    slices = {"name_category": [name, category], "name": [name]}
    sales_df = evaluate_slices(
        open_star(spark, source), ["total_revenue", "total_quantity"], slices, "ranking"
    )
    order_by = [
        desc("total_revenue"),
        asc_nulls_last("product_name"),
        asc_nulls_last("category_name"),
    ]
    top_df = top_k(sales_df, order_by, k, "revenue_rank", within=["ranking"])
    output_cols = ["ranking", "revenue_rank", "product_name", "category_name"]
    return project(
        top_df, *output_cols, revenue="total_revenue", units="total_quantity"
    )


def category_scorecard(spark: SparkSession, source: str | Star) -> DataFrame:
    """Aggregate revenue, returns and ratings by category, using the product version in effect at each event time."""
    measures = [
        "total_revenue",
        "order_lines",
        "total_returns",
        "total_refunds",
        "return_rate_pct",
        "refund_ratio_pct",
        "total_reviews",
        "avg_rating",
    ]
    return evaluate(open_star(spark, source), measures, ["product.category_name"])


def refunds_by_category(spark: SparkSession, source: str | Star) -> DataFrame:
    """Sum revenue and refunds by category over sales left-joined to returns on order and product version.

    The join fan-out is intentional: a line with two returns counts twice, as does a return that matches
    two lines. See ``category_scorecard`` for totals without fan-out. The row-level join is never
    materialized; each side's sum is multiplied by the other side's row count.
    """
    star = open_star(spark, source)
    join_keys = ["order_id", "product_key"]
    sales_df = star.rows(SALES, *join_keys, "product.category_name", "net_revenue")
    returns_df = star.rows(RETURNS, *join_keys, "refund_amount")
    sales_agg_df = aggregate(
        sales_df,
        [*join_keys, "category_name"],
        line_count="count(*)",
        revenue=sum_amounts("net_revenue"),
    )
    returns_agg_df = aggregate(
        returns_df,
        join_keys,
        return_count="count(*)",
        refunded=sum_amounts("refund_amount"),
    )
    return aggregate(
        sales_agg_df.join(returns_agg_df, join_keys, "left"),
        ["category_name"],
        sales_revenue=sum_totals("revenue * coalesce(return_count, 1)"),
        refunds=or_zero(sum_totals("refunded * line_count")),
    )


def product_version_history(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return each product's SCD2 versions in order, with the sales at each list price and cost."""
    attributes = ["product_name", "unit_price", "cost"]
    measures = ["total_quantity", "total_revenue", "gross_margin"]
    return version_history(open_star(spark, source), PRODUCT, attributes, measures)


def margin_restatement(spark: SparkSession, source: str | Star) -> DataFrame:
    """Compare each sold product's margin at historical cost with its margin restated at current cost."""
    star = open_star(spark, source)
    sales_df = evaluate(
        star, ["total_quantity", "total_revenue", "gross_margin"], ["sales.product_id"]
    )
    current_products_df = filter_current_members(star.dimension(PRODUCT), PRODUCT)
    restated_margin = "total_revenue - total_quantity * cost"
    return project(
        sales_df.join(current_products_df, "product_id"),
        "product_id",
        "product_name",
        current_cost="cost",
        units="total_quantity",
        net_revenue="total_revenue",
        historical_margin="gross_margin",
        restated_margin=as_total(restated_margin),
        margin_diff=as_total(f"{restated_margin} - gross_margin"),
    )


def category_tree_revenue(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return each category's direct revenue and subtree rollup. Handles arbitrary depth and cycles."""
    star = open_star(spark, source)
    categories_df = star.silver(
        "categories", "category_id", "category_name", "parent_category_id"
    )
    sales_df = evaluate(star, ["total_revenue"], ["product.category_id"])
    revenue_df = derive(
        categories_df.join(sales_df, "category_id", "left"),
        own_revenue=or_zero("total_revenue"),
    )
    rollup_df = hierarchy_rollup(
        revenue_df, "category_id", "parent_category_id", "own_revenue"
    )
    output_cols = [
        "category_id",
        "category_name",
        "ancestor_count",
        "descendant_count",
        "own_revenue",
    ]
    return project(rollup_df, *output_cols, tree_revenue=as_total("tree_total"))


def stock_cover(spark: SparkSession, source: str | Star, days: int = 90) -> DataFrame:
    """Return each product's stock on hand, its value at current cost, and days of cover at the recent sales rate.

    The lookback window is the ``days`` full days before the latest orders load. Days of cover is null
    for products with no sales in that window.
    """
    star = open_star(spark, source)
    as_of_date_df = aggregate(
        star.landed("orders"), [], today=f"date(max({LOADED_AT}))"
    )
    sales_df = join_coarser_aggregate(
        star.rows(SALES, "product_id", "quantity", "order_date"), as_of_date_df
    )
    recent_sales_df = sales_df.where(
        f"datediff(today, order_date) BETWEEN 1 AND {days:d}"
    )
    units_sold_df = aggregate(recent_sales_df, ["product_id"], sold="sum(quantity)")
    stock_df = aggregate(
        star.silver("inventory", "product_id", "stock_qty"),
        ["product_id"],
        held="sum(stock_qty)",
    )

    products_df = filter_current_members(star.selected(PRODUCT), PRODUCT)
    return project(
        products_df.join(stock_df, "product_id", "left").join(
            units_sold_df, "product_id", "left"
        ),
        "product_id",
        "product_name",
        units_on_hand=or_zero("held"),
        stock_value=f"{or_zero('held')} * cost",
        recent_units=or_zero("sold"),
        days_of_cover=ratio(or_zero("held"), f"sold / {days:d}"),
    )
