"""Data quality checks for dimensions, facts and views."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.casts import literal
from tillstar.functions.numbers import (
    as_total,
    or_zero,
    percent,
    sum_amounts,
    sum_totals,
)
from tillstar.measures.catalog import resolve_base_measures
from tillstar.measures.evaluate import get_aggregate_inputs
from tillstar.model.calendar import DATE
from tillstar.model.dimensions import CAMPAIGN, COUPON, CUSTOMER, DIMENSIONS, PRODUCT
from tillstar.model.facts import FACTS, SALES
from tillstar.model.star import Star, open_star
from tillstar.operators.frames import (
    aggregate,
    derive,
    project,
    union_all,
    union_tagged,
)
from tillstar.operators.joins import join_coarser_aggregate
from tillstar.operators.scd import (
    START_OF_TIME,
    UNKNOWN_KEY,
    filter_current_members,
    filter_known_members,
)


def dimension_summary(spark: SparkSession, source: str | Star) -> DataFrame:
    """Report each dimension's row count, whether it has an unknown member, and SCD2 statistics if versioned.

    A valid SCD2 history starts in 1900 and has one current row per business key, plus the unknown member.
    """
    star, member_dfs = open_star(spark, source), {}
    for dimension in DIMENSIONS.values():
        scd_cols = (
            [f"{dimension.id} AS id", "valid_from", "is_current"]
            if dimension.versioned
            else []
        )
        is_unknown = f"{dimension.key} = {UNKNOWN_KEY}"
        member_dfs[dimension.table.upper()] = project(
            star.dimension(dimension), *scd_cols, is_unknown=is_unknown
        )

    def null_if_unversioned(agg_expr: str) -> str:
        return f"CASE WHEN count(is_current) > 0 THEN {agg_expr} END"

    return aggregate(
        union_tagged(member_dfs, "object_name"),
        ["object_name"],
        total_rows="count(*)",
        has_unknown_member="bool_or(is_unknown)",
        current_rows=null_if_unversioned("count_if(is_current)"),
        historical_rows=null_if_unversioned("count_if(NOT is_current)"),
        distinct_business_keys=null_if_unversioned("count(DISTINCT id)"),
        earliest_valid_from="min(if(is_unknown, NULL, valid_from))",
    )


def history_integrity(spark: SparkSession, source: str | Star) -> DataFrame:
    """Summarize the customer and product SCD2 histories and count the members violating each integrity rule.

    An overlap would duplicate fact rows in a point-in-time join; a gap or a late start would orphan them.
    """
    star, history_dfs = open_star(spark, source), {}
    for dimension in CUSTOMER, PRODUCT:
        versions_df = filter_known_members(star.dimension(dimension), dimension)
        history_dfs[dimension.table.upper()] = project(
            versions_df, "valid_from", "valid_to", "is_current", id=dimension.id
        )

    next_start = "lead(valid_from) OVER (PARTITION BY object_name, id ORDER BY valid_from, valid_to NULLS LAST)"
    members_df = aggregate(
        derive(union_tagged(history_dfs, "object_name"), next_start=next_start),
        ["object_name", "id"],
        versions="count(*)",
        has_gap="bool_or(valid_to < next_start)",
        has_overlap="bool_or(next_start IS NOT NULL AND (valid_to IS NULL OR valid_to > next_start))",
        starts_late=f"min(valid_from) > {literal(START_OF_TIME)}",
        one_current="count_if(is_current) = 1 AND every(is_current = (valid_to IS NULL))",
    )
    violations = {
        "with_gaps": "count_if(has_gap)",
        "with_overlaps": "count_if(has_overlap)",
        "with_late_start": "count_if(starts_late)",
        "without_one_current": "count_if(NOT one_current)",
    }
    stats = {
        "members": "count(*)",
        "versions": "sum(versions)",
        "longest_history": "max(versions)",
    }
    return derive(
        aggregate(members_df, ["object_name"], **stats, **violations),
        sound=f"{' + '.join(violations)} = 0",
    )


def orphan_rates(
    spark: SparkSession,
    source: str | Star,
    optional_keys: Collection[str] = (CAMPAIGN.key, COUPON.key),
) -> DataFrame:
    """Report how often each fact foreign key maps to the unknown member. This is expected for ``optional_keys``."""
    star, count_dfs = open_star(spark, source), {}
    for fact in FACTS.values():
        # Only the unknown member has a null business key, so finding orphans needs no SCD2 history lookup.
        business_keys_df = star.rows(
            fact, *[f"{dimension.name}.{dimension.id}" for dimension in fact.dimensions]
        )
        key_structs = ", ".join(
            f"struct('{dimension.key.upper()}' AS key_name, count_if({dimension.id} IS NULL) AS orphans, "
            f"{dimension.key in optional_keys} AS optional)"
            for dimension in fact.dimensions
        )
        count_dfs[fact.table.upper()] = aggregate(
            business_keys_df, [], total_rows="count(*)", per_key=f"array({key_structs})"
        )

    per_key_df = project(
        union_tagged(count_dfs, "fact_name"),
        "fact_name",
        "total_rows",
        "inline(per_key)",
    )
    output_cols = ["fact_name", "key_name", "total_rows", "orphans"]
    return project(
        per_key_df,
        *output_cols,
        orphan_pct=percent("orphans", "total_rows"),
        expected="optional AND orphans > 0",
    )


def date_coverage(spark: SparkSession, source: str | Star) -> DataFrame:
    """Report the order date range and count the orders that are undated or outside the date dimension."""
    star = open_star(spark, source)
    bounds_df = aggregate(
        star.dimension(DATE), [], first_day="min(full_date)", last_day="max(full_date)"
    )
    coverage_df = aggregate(
        join_coarser_aggregate(star.silver("orders", "order_date"), bounds_df),
        [],
        first_order_date="min(order_date)",
        last_order_date="max(order_date)",
        total_orders="count(*)",
        before_calendar="count_if(date(order_date) < first_day)",
        after_calendar="count_if(date(order_date) > last_day)",
        undated="count_if(order_date IS NULL)",
    )
    return derive(coverage_df, covered="before_calendar + after_calendar = 0")


def sales_control_totals(spark: SparkSession, source: str | Star) -> DataFrame:
    """Compute four control totals directly from the sales fact. The query fails if the same-named measures differ."""
    control_aggs = {
        "total_revenue": "sum(_net_revenue)",
        "gross_margin": "sum(_gross_margin)",
        "total_orders": "count(DISTINCT _order_id)",
        "total_quantity": "sum(_quantity)",
    }
    measures = resolve_base_measures(control_aggs)
    measures_struct = f"struct({', '.join(f'{measure.expression()} AS {name}' for name, measure in measures.items())})"
    input_cols = {
        f"_{column}": column
        for column in ("net_revenue", "gross_margin", "order_id", "quantity")
    }
    sales_df = open_star(spark, source).rows(
        SALES, **input_cols | get_aggregate_inputs(measures)
    )
    totals_df = aggregate(sales_df, [], **control_aggs, measured=measures_struct)
    totals_match = " AND ".join(
        f"{or_zero(name)} = {or_zero(f'measured.{name}')}" for name in control_aggs
    )
    mismatch_error = "raise_error('The measures do not match the control totals: ' || to_json(measured))"
    return totals_df.where(f"if({totals_match}, true, {mismatch_error})").drop(
        "measured"
    )


def fact_control_totals(star: Star) -> DataFrame:
    """Sum the control column of each non-empty fact table."""
    value_dfs = {
        fact.table.upper(): project(
            star.rows(fact, value=fact.control_column),
            value="CAST(value AS decimal(14,2))",
        )
        for fact in FACTS.values()
    }
    return aggregate(
        union_tagged(value_dfs, "object_name"),
        ["object_name"],
        control_total=sum_amounts("value"),
    )


def view_cardinality(star: Star, log_df: DataFrame | None = None) -> DataFrame:
    """Compare the row count of each published view, queried by name, with the table that defines its grain."""
    grain_dfs = {
        "vw_run_history": star.run_log() if log_df is None else log_df,
        "vw_sales_detail": star.rows(SALES, SALES.grain),
        "vw_customer_360": filter_current_members(star.selected(CUSTOMER), CUSTOMER),
    }
    count_dfs = {
        view: join_coarser_aggregate(
            star.spark.sql(f"SELECT count(*) AS view_rows FROM {view}"),
            aggregate(df, [], expected_rows="count(*)"),
        )
        for view, df in grain_dfs.items()
    }
    return derive(
        union_tagged(count_dfs, "view_name"), matches="view_rows = expected_rows"
    )


def order_reconciliation(spark: SparkSession, source: str | Star) -> DataFrame:
    """Reconcile each order's header total with its line items, successful payments and refunds.

    The four amount types are unioned and aggregated per order. This avoids join fan-out and lets
    orders with very many lines be partially aggregated before the shuffle.
    """
    star = open_star(spark, source)
    returns_df = star.silver("returns", "order_item_id", "refund_amount")
    refunds_df = aggregate(
        returns_df, ["order_item_id"], refunded=sum_amounts("refund_amount")
    )
    lines_df = star.silver(
        "order_items", "order_item_id", "order_id", "line_total"
    ).join(refunds_df, "order_item_id", "left")
    payments_df = star.silver("payments", "order_id", "amount", "payment_status").where(
        "payment_status = 'PAID'"
    )
    totals_df = aggregate(
        union_all(
            [star.silver("orders", "order_id", "total_amount"), lines_df, payments_df]
        ),
        ["order_id"],
        total_amount="max(total_amount)",
        lines_total=or_zero(sum_amounts("line_total")),
        paid_amount=or_zero(sum_amounts("amount")),
        refunded_amount=or_zero(sum_totals("refunded")),
    )
    return derive(
        totals_df.where("total_amount IS NOT NULL"),
        lines_diff=as_total("lines_total - total_amount"),
        paid_diff=as_total("paid_amount - total_amount"),
        balanced="lines_total = total_amount AND paid_amount = total_amount",
    )
