"""Jobs that rebuild a single table, write it and return the stored rows.

``source`` is a landing folder or a warehouse root, and ``target`` is the output table's folder.
Without a target, a warehouse source has its own table overwritten, while a table built from a
landing folder is written to shared scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.model.dimensions import CUSTOMER, PRODUCT
from tillstar.model.facts import (
    PAYMENTS,
    RETURNS,
    REVIEWS,
    SALES,
    SHIPMENTS,
    WEB_SESSIONS,
    Fact,
)
from tillstar.model.silver import silver_columns
from tillstar.model.star import Star, StoredStar, open_star
from tillstar.operators.frames import project
from tillstar.operators.scd import Dimension
from tillstar.plans.stages import Stage
from tillstar.plans.store import restate_dimension, store_fact, store_silver
from tillstar.run import Run
from tillstar.sources.warehouse import Table, Warehouse


def _get_target_table(star: Star, layer: str, name: str, target: str | None) -> Table:
    if target:
        return Table(star.spark, target)
    warehouse = (
        star.warehouse if isinstance(star, StoredStar) else Warehouse.at(star.spark)
    )
    return warehouse.table(layer, name)


def _build_silver(
    spark: SparkSession, source: str, target: str | None, name: str
) -> DataFrame:
    star = open_star(spark, source)
    table = _get_target_table(star, "silver", name, target)
    store_silver(table, star, name, Run.start(Stage.SILVER.value))
    return project(table.read(), *silver_columns(name)).drop("_source_system")


def _build_scd2_dimension(
    spark: SparkSession, source: str, target: str | None, dimension: Dimension
) -> DataFrame:
    star = open_star(spark, source)
    table = _get_target_table(star, "gold", dimension.table, target)
    run = Run.start(Stage.DIMENSIONS.value)
    restate_dimension(
        table, dimension, star.observations(dimension), run, applied=star.progress()
    )
    return project(table.read(), *dimension.columns)


def _build_fact(
    spark: SparkSession, source: str, target: str | None, fact: Fact
) -> DataFrame:
    star = open_star(spark, source)
    table = _get_target_table(star, "gold", fact.table, target)
    store_fact(
        table,
        star,
        fact,
        Run.start(Stage.FACTS.value),
        star.progress(),
        by_month=isinstance(star, StoredStar),
    )
    return project(table.read(), *fact.columns)


def silver_categories(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Keep the latest record per category."""
    return _build_silver(spark, source, target, "categories")


def silver_suppliers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Keep the latest record per supplier and clamp negative lead times to 0."""
    return _build_silver(spark, source, target, "suppliers")


def silver_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Keep the latest record per product with a positive price and non-negative cost, and add the unit margin."""
    return _build_silver(spark, source, target, "products")


def silver_inventory(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Keep the latest record per stock count, cast types (null if unparseable) and clamp negative stock to 0."""
    return _build_silver(spark, source, target, "inventory")


def silver_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Keep the latest record per customer and set ages outside 13 to 120 to null."""
    return _build_silver(spark, source, target, "customers")


def silver_marketing_campaigns(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Keep the latest record per campaign that does not end before it starts, and add the duration."""
    return _build_silver(spark, source, target, "marketing_campaigns")


def silver_coupons(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Keep the latest record per coupon with a positive discount."""
    return _build_silver(spark, source, target, "coupons")


def silver_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Keep the latest record per order with a non-negative total."""
    return _build_silver(spark, source, target, "orders")


def silver_order_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Keep the latest record per order line with a positive quantity and non-negative price, and add the line total."""
    return _build_silver(spark, source, target, "order_items")


def silver_payments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Keep the latest record per payment with a non-negative amount."""
    return _build_silver(spark, source, target, "payments")


def silver_shipments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Keep the latest record per shipment not delivered before it was shipped, and add the days in transit."""
    return _build_silver(spark, source, target, "shipments")


def silver_returns(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Keep the latest record per return and clamp negative refunds to 0."""
    return _build_silver(spark, source, target, "returns")


def silver_reviews(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Keep the latest rated record per review and set ratings outside 1 to 5 to null."""
    return _build_silver(spark, source, target, "reviews")


def silver_web_sessions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Keep the latest record per session that does not end before it starts, and add the duration."""
    return _build_silver(spark, source, target, "web_sessions")


def dim_customer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the SCD2 customer dimension, with each change effective from its load timestamp."""
    return _build_scd2_dimension(spark, source, target, CUSTOMER)


def dim_product(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the SCD2 product dimension, with the latest category and supplier names."""
    return _build_scd2_dimension(spark, source, target, PRODUCT)


def fact_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build one row per order line, with revenue, margin, and the customer, product and cost as of order time."""
    return _build_fact(spark, source, target, SALES)


def fact_payments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build one row per payment that matches an order, with the customer as of payment time."""
    return _build_fact(spark, source, target, PAYMENTS)


def fact_shipments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build one row per shipment that matches an order, with the customer as of shipping time."""
    return _build_fact(spark, source, target, SHIPMENTS)


def fact_returns(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build one row per return that matches an order line, with the customer and product as of return time."""
    return _build_fact(spark, source, target, RETURNS)


def fact_reviews(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build one row per review, with the customer and product as of review time."""
    return _build_fact(spark, source, target, REVIEWS)


def fact_web_sessions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build one row per session, with its campaign and the customer as of session start.

    Guest sessions map to the unknown customer.
    """
    return _build_fact(spark, source, target, WEB_SESSIONS)
