"""Every report, check and model that can be run by name, given a session and a source."""

from __future__ import annotations

from tillstar.analytics import estimates, return_risk, segments
from tillstar.measures.evaluate import evaluate_measures
from tillstar.model import views
from tillstar.quality import counts, readability, star_checks
from tillstar.reports import customers, marketing, operations, products, runs, sales

STAR_REPORTS = (
    views.stg_dim_customer,
    views.stg_dim_product,
    views.sales_detail,
    views.customer_360,
    evaluate_measures,
    sales.monthly_revenue_margin,
    sales.daily_sales,
    sales.sales_measures,
    sales.revenue_by_country,
    sales.revenue_trend,
    sales.revenue_running_total,
    sales.revenue_yoy_by_year,
    sales.executive_kpis,
    sales.cross_filtered_report,
    products.top_products,
    products.category_scorecard,
    products.refunds_by_category,
    products.margin_restatement,
    products.product_version_history,
    products.category_tree_revenue,
    products.stock_cover,
    customers.customer_kpis,
    customers.revenue_by_demographics,
    customers.customers_by_geography,
    customers.top_customers_lifetime,
    customers.customer_leaderboard,
    customers.customer_timeline,
    customers.customer_version_history,
    customers.cohort_retention,
    operations.operations_kpis,
    operations.returns_by_reason,
    operations.delivery_trend,
    operations.carrier_performance,
    operations.rating_distribution,
    operations.payments_by_status,
    marketing.marketing_kpis,
    marketing.sessions_by_traffic,
    marketing.campaign_performance,
    marketing.revenue_by_channel,
    marketing.coupon_performance,
)
RUN_REPORTS = (views.run_history, runs.run_summary, runs.layer_summary)
CHECKS = (
    counts.retention_report,
    counts.lost_records,
    counts.lineage_rollup,
    counts.table_preview,
    readability.uncastable_rows,
    readability.strict_type_check,
    star_checks.dimension_summary,
    star_checks.history_integrity,
    star_checks.orphan_rates,
    star_checks.date_coverage,
    star_checks.sales_control_totals,
    star_checks.order_reconciliation,
)
ESTIMATES = (
    estimates.approx_active_customers,
    estimates.approx_order_value_quantiles,
    segments.customer_segments,
    return_risk.return_risk_scores,
)

REPORTS = {
    report.__name__: report
    for report in (*STAR_REPORTS, *RUN_REPORTS, *CHECKS, *ESTIMATES)
}
