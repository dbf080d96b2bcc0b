"""Marketing reports on traffic, conversion, campaigns and coupons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.numbers import ratio
from tillstar.measures.evaluate import evaluate_breakdowns, evaluate
from tillstar.model.star import Star, open_star
from tillstar.operators.frames import derive


def marketing_kpis(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return a single row of traffic and conversion KPIs."""
    measures = [
        "total_sessions",
        "conversion_rate_pct",
        "avg_session_minutes",
        "total_orders",
    ]
    return evaluate(open_star(spark, source), measures)


def sessions_by_traffic(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return session count and average duration separately by traffic source, medium and device."""
    attributes = ["web_sessions.source", "web_sessions.medium", "web_sessions.device"]
    return evaluate_breakdowns(
        open_star(spark, source),
        ["total_sessions", "avg_session_minutes"],
        attributes,
        "segment",
    )


def campaign_performance(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return sessions, revenue and revenue-to-budget ratio, combining campaigns that share name, channel and budget."""
    group_by = ["campaign.campaign_name", "campaign.channel", "campaign.budget"]
    campaigns_df = evaluate(
        open_star(spark, source), ["total_sessions", "total_revenue"], group_by
    )
    return derive(campaigns_df, revenue_per_budget=ratio("total_revenue", "budget"))


def revenue_by_channel(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return revenue per marketing channel. Orders without a known campaign are grouped under ``Unknown``."""
    return evaluate(open_star(spark, source), ["total_revenue"], ["campaign.channel"])


def coupon_performance(spark: SparkSession, source: str | Star) -> DataFrame:
    """Return sales and discount measures per coupon. Orders without a known coupon are grouped under ``Unknown``."""
    group_by = [
        "coupon.coupon_id",
        "coupon.code",
        "coupon.discount_type",
        "coupon.discount_value",
    ]
    measures = [
        "total_orders",
        "total_discount",
        "total_revenue",
        "avg_order_value",
        "gross_margin_pct",
    ]
    return evaluate(open_star(spark, source), measures, group_by)
