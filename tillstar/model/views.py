"""Views on the model: the dimension staging views and the three reporting views published to Spark SQL.

``source`` is a warehouse root, a landing directory or a ``Star``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.numbers import exact_mean, or_zero, sum_amounts
from tillstar.model.dimensions import CUSTOMER, DIMENSIONS, PRODUCT
from tillstar.model.facts import FACTS, RETURNS, REVIEWS, SALES, Fact
from tillstar.model.star import Star, StoredStar, open_star
from tillstar.operators.frames import aggregate, derive, project
from tillstar.operators.scd import filter_current_members
from tillstar.sources.warehouse import Warehouse

LAYER_BY_LOG_NAME = {
    "ingestion_log": "BRONZE",
    "silver_run_log": "SILVER",
    "gold_run_log": "GOLD",
}
_LAYER_CASES = " ".join(
    f"WHEN '{name}' THEN '{layer}'" for name, layer in LAYER_BY_LOG_NAME.items()
)
LOG_COLUMNS = (
    f"CASE log_name {_LAYER_CASES} END AS layer",
    "run_id",
    "object_name",
    "started_at",
    "ended_at",
    "if(log_name = 'ingestion_log', rows_loaded, row_count) AS row_count",
    "status",
    "error_message",
)

SALE_ATTRIBUTES = {
    "date": [
        "full_date",
        "year",
        "quarter",
        "month_num",
        "month_name",
        "year_month",
        "is_weekend",
    ],
    "customer": [
        "customer_id",
        "full_name",
        "city",
        "state",
        "country",
        "age_band",
        "gender",
    ],
    "product": [
        "product_id",
        "product_name",
        "category_name",
        "brand",
        "supplier_name",
    ],
    "campaign": ["campaign_name", "channel"],
    "coupon": ["code", "discount_type"],
}
SALE_AMOUNTS = (
    "quantity",
    "gross_revenue",
    "discount_amt",
    "tax_amt",
    "net_revenue",
    "cost_amt",
    "gross_margin",
)
COLUMN_ALIASES = {"full_name": "customer_name", "code": "coupon_code"}

CUSTOMER_ATTRIBUTES = (
    "customer_id",
    "full_name",
    "email",
    "city",
    "state",
    "country",
    "age_band",
    "gender",
    "signup_date",
)
# Customer lifetime metrics, each defined as (fact, column, aggregate function).
LIFETIME_METRICS = {
    "total_orders": (SALES, "order_id", "count(DISTINCT {})".format),
    "total_revenue": (SALES, "net_revenue", sum_amounts),
    "total_margin": (SALES, "gross_margin", sum_amounts),
    "first_order_date": (SALES, "order_date", "min({})".format),
    "last_order_date": (SALES, "order_date", "max({})".format),
    "total_returns": (RETURNS, "customer_id", "count({})".format),
    "total_refunds": (RETURNS, "refund_amount", sum_amounts),
    "total_reviews": (REVIEWS, "customer_id", "count({})".format),
    "avg_rating": (REVIEWS, "rating", exact_mean),
}


def stg_dim_customer(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return the customers staged for the next merge, with full name, age band and row hash."""
    return open_star(spark, source).stage(CUSTOMER).select(*CUSTOMER.staged_columns)


def stg_dim_product(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return the products staged for the next merge, with category, supplier and row hash."""
    return open_star(spark, source).stage(PRODUCT).select(*PRODUCT.staged_columns)


def sales_detail(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return one denormalized row per sale, with dimension attributes as of the order date."""
    attributes = [
        f"{dimension}.{column}"
        for dimension, columns in SALE_ATTRIBUTES.items()
        for column in columns
    ]
    return (
        open_star(spark, source)
        .rows(SALES, *SALES.ids, *attributes, *SALE_AMOUNTS)
        .withColumnsRenamed(COLUMN_ALIASES)
    )


def get_fact_aggregations(fact: Fact, metrics: Collection[str]) -> dict[str, str]:
    """Return the aggregate expressions for the lifetime ``metrics`` that are computed from ``fact``."""
    definitions = {
        name: definition
        for name, definition in LIFETIME_METRICS.items()
        if name in metrics
    }
    return {
        name: agg_func(column)
        for name, (source_fact, column, agg_func) in definitions.items()
        if source_fact is fact
    }


def customer_360(
    spark: SparkSession,
    source: str | Star,
    metrics: Collection[str] = tuple(LIFETIME_METRICS),
) -> DataFrame:
    """Return one row per customer, with current attributes and lifetime metrics across all SCD2 versions.

    Each fact is aggregated by customer before the join to avoid fan-out. Only the data needed for the
    requested ``metrics`` is read.
    """
    star = open_star(spark, source)
    profiles_df = project(
        filter_current_members(star.selected(CUSTOMER), CUSTOMER), *CUSTOMER_ATTRIBUTES
    )
    for fact in FACTS.values():
        if aggregations := get_fact_aggregations(fact, metrics):
            fact_df = star.rows(
                fact,
                "customer_id",
                *(LIFETIME_METRICS[name][1] for name in aggregations),
            )
            metrics_df = aggregate(
                fact_df.where("customer_id IS NOT NULL"),
                ["customer_id"],
                **aggregations,
            )
            profiles_df = profiles_df.join(metrics_df, "customer_id", "left")
    return derive(
        profiles_df,
        **{
            name: or_zero(name)
            for name in profiles_df.columns
            if name.startswith("total_")
        },
    )


def build_run_history(log_df: DataFrame) -> DataFrame:
    """Return run log rows with their layer and a single row count, which for bronze is ``rows_loaded``."""
    return project(log_df, *LOG_COLUMNS)


def run_history(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return the combined run history of all three layers, including failed and unfinished runs."""
    return build_run_history(open_star(spark, source).run_log())


def publish_views(star: Star, log_df: DataFrame | None = None) -> None:
    """Register the reporting views as temporary views, stopping at the first failure.

    They are not materialized and reflect the tables as of this call. ``log_df`` overrides the star's run log.
    """
    build_run_history(
        star.run_log() if log_df is None else log_df
    ).createOrReplaceTempView("vw_run_history")
    sales_detail(star.spark, star).createOrReplaceTempView("vw_sales_detail")
    customer_360(star.spark, star).createOrReplaceTempView("vw_customer_360")


def publish_gold(warehouse: Warehouse) -> None:
    """Register the stored dimensions and facts, and the reporting views, as temporary views."""
    for model in [*DIMENSIONS.values(), *FACTS.values()]:
        warehouse.gold(model.table).read().createOrReplaceTempView(model.table)
    publish_views(StoredStar(warehouse))
