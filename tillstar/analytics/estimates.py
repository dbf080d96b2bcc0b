"""Approximate distinct counts and quantiles using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.numbers import sum_amounts
from tillstar.model.facts import SALES
from tillstar.model.star import Star, open_star
from tillstar.operators.frames import aggregate, derive
from tillstar.session import scratch_path
from tillstar.sources.warehouse import Table

# 2^14 HyperLogLog registers: 16 KB per sketch, for a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_monthly_sketches(star: Star) -> DataFrame:
    """Return each month's order line count and mergeable HyperLogLog sketches of its customers and orders."""
    return aggregate(
        star.rows(
            SALES, "date.year", "date.year_month", "customer_id", "order_id"
        ).where("year IS NOT NULL"),
        ["year", "year_month"],
        order_lines="count(*)",
        customers=f"hll_sketch_agg(customer_id, {SKETCH_BITS})",
        orders=f"hll_sketch_agg(order_id, {SKETCH_BITS})",
    )


def estimate_period_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per month, per year and overall using only the monthly sketches."""
    return aggregate(
        derive(sketches_df, period="explode(array(year_month, string(year), 'all'))"),
        ["period"],
        order_lines="sum(order_lines)",
        approx_customers="hll_sketch_estimate(hll_union_agg(customers))",
        approx_orders="hll_sketch_estimate(hll_union_agg(orders))",
    )


def approx_active_customers(
    spark: SparkSession, source: str | Star, target: str | None = None
) -> DataFrame:
    """Write monthly sketches to ``target`` and estimate distinct customers and orders from them."""
    sketch_table = Table(spark, target or scratch_path(spark, "monthly-sketches"))
    sketch_table.replace(build_monthly_sketches(open_star(spark, source)))
    return estimate_period_counts(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, source: str | Star) -> DataFrame:
    """Estimate monthly order value quantiles to show the median and upper tail, which the mean does not capture."""
    sales_df = open_star(spark, source).rows(
        SALES, "date.year_month", "order_id", "net_revenue"
    )
    orders_df = aggregate(
        sales_df, ["year_month", "order_id"], value=sum_amounts("net_revenue")
    )
    quantile_array_expr = f"percentile_approx(value, array{tuple(QUANTILES.values())}, {QUANTILE_ACCURACY})"
    quantile_exprs = {
        name: f"{quantile_array_expr}[{index}]" for index, name in enumerate(QUANTILES)
    }
    return aggregate(
        orders_df, ["year_month"], total_orders="count(*)", **quantile_exprs
    )
