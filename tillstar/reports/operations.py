"""Operations reports on returns, delivery, ratings and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.measures.evaluate import evaluate
from tillstar.model.star import Star, open_star


def operations_kpis(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return a single row of KPIs for returns, delivery and ratings."""
    measures = [
        "return_rate_pct",
        "total_refunds",
        "avg_days_to_deliver",
        "avg_rating",
        "avg_shipping_cost",
    ]
    return evaluate(open_star(spark, source), measures)


def returns_by_reason(spark: SparkSession, source: str | Star) -> DataFrame:
    """Aggregate returns and refunds by return reason."""
    return evaluate(
        open_star(spark, source), ["total_returns", "total_refunds"], ["returns.reason"]
    )


def delivery_trend(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return shipment count and average delivery time (delivered shipments only) by ship month."""
    return evaluate(
        open_star(spark, source),
        ["total_shipments", "avg_days_to_deliver"],
        ["date.year_month"],
    )


def carrier_performance(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return shipment count, average delivery time and average shipping cost per carrier."""
    measures = ["total_shipments", "avg_days_to_deliver", "avg_shipping_cost"]
    return evaluate(open_star(spark, source), measures, ["shipments.carrier"])


def rating_distribution(spark: SparkSession, source: str | Star) -> DataFrame:
    """Count reviews per star rating. Ratings outside 1 to 5 are grouped under null."""
    return evaluate(open_star(spark, source), ["total_reviews"], ["reviews.rating"])


def payments_by_status(spark: SparkSession, source: str | Star) -> DataFrame:
    """Aggregate payment attempts and amounts by month, method and status."""
    group_by = ["date.year_month", "payments.payment_method", "payments.payment_status"]
    return evaluate(
        open_star(spark, source), ["payment_count", "total_payments"], group_by
    )
