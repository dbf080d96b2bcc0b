"""Period-over-period and cumulative revenue measures.

A period is the set of selected days that share the grouped date attributes, and is keyed by its last
day. Each time measure sums revenue over a different set of days:

- ``revenue_py`` and ``revenue_prior_month``: the period's days a year or a month earlier;
- ``revenue_ytd``: 1 January through the period's last day;
- ``revenue_running_total``: all selected days through the period's last day.

Only the running total is restricted to the date filter. The day-to-period mapping is derived from the
date dimension, so months without sales do not misalign periods and sales are scanned only once.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillstar.functions.dates import to_yyyymmdd
from tillstar.functions.numbers import as_total, growth, sum_amounts, sum_totals
from tillstar.model.calendar import DATE
from tillstar.model.star import Star
from tillstar.operators.frames import aggregate, derive, project, union_tagged
from tillstar.operators.joins import join_coarser_aggregate
from tillstar.operators.scd import UNKNOWN_KEY

MONTHS_BACK = {"revenue_py": 12, "revenue_prior_month": 1}
# Window partition keys that determine when each cumulative measure resets.
CUMULATIVE_PARTITION_KEYS = {
    "revenue_ytd": ["_period DIV 10000"],
    "revenue_running_total": [],
}


def daily_revenue(sales_df: DataFrame, group_keys: Collection[str]) -> DataFrame:
    """Aggregate revenue by group and day, as the input to all time measures.

    ``sales_df`` must cover all dates and include ``_day`` and ``_net_revenue``.
    """
    return aggregate(
        sales_df, [*group_keys, "_day"], _revenue=sum_amounts("_net_revenue")
    )


def _map_periods_to_days(
    measure: str, star: Star, days_df: DataFrame, period_list_df: DataFrame
) -> DataFrame:
    """Return (period, day) pairs for the days whose revenue counts towards ``measure`` in each period.

    For cumulative measures, a day maps only to the first period that ends on or after it.
    """
    if measure == "total_revenue":
        return project(days_df, "_period", _day="date_key")
    if measure in MONTHS_BACK:
        # A month end also maps to the earlier month's remaining days, so full months are compared with full months.
        start_date = f"add_months(full_date, -{MONTHS_BACK[measure]})"
        end_date = f"if(is_month_end, last_day({start_date}), {start_date})"
        shifted_days = (
            f"explode(sequence({to_yyyymmdd(start_date)}, {to_yyyymmdd(end_date)}))"
        )
        return project(days_df, "_period", _day=shifted_days).distinct()

    dates_df = star.dimension(DATE) if measure == "revenue_ytd" else days_df
    joined_df = join_coarser_aggregate(
        project(dates_df.where(f"date_key <> {UNKNOWN_KEY}"), _day="date_key"),
        period_list_df,
    )
    pairs_df = project(
        joined_df,
        "_day",
        _period="array_min(filter(_periods._period, last_day -> last_day >= _day))",
    )
    return pairs_df.where(
        "_period DIV 10000 = _day DIV 10000"
        if measure == "revenue_ytd"
        else "_period IS NOT NULL"
    )


def _densify_periods(
    sparse_df: DataFrame, group_keys: Collection[str], period_list_df: DataFrame
) -> DataFrame:
    """Fill in missing periods for each group. Collects at most one entry per calendar day for a group."""
    grouped_df = aggregate(
        sparse_df,
        group_keys,
        _by_period="map_from_entries(collect_list((_period, _sums)))",
    )
    joined_df = join_coarser_aggregate(grouped_df, period_list_df)
    dense_df = derive(
        project(joined_df, *group_keys, "_by_period", "inline(_periods)"),
        _sums="_by_period[_period]",
    )
    filtered_df = dense_df.where(
        f"_period <> {UNKNOWN_KEY} OR _sums.total_revenue IS NOT NULL"
    )
    return project(filtered_df, "* EXCEPT (_by_period, _sums)", "_sums.*")


def revenue_over_time(
    star: Star,
    daily_df: DataFrame,
    measures: Collection[str],
    group_keys: Collection[str],
    date_columns: Sequence[str],
) -> DataFrame:
    """Compute ``total_revenue`` and the given time measures for each group and selected period.

    ``group_keys`` are the non-date grouping columns. A group is included if any of these measures has a value for
    it, so a group with no current sales still shows its earlier revenue.
    """
    measures = ["total_revenue", *measures]
    periods_df = aggregate(
        star.selected(DATE).coalesce(1),
        date_columns,
        _period="max(date_key)",
        _days="collect_list((date_key, full_date, is_month_end))",
    )
    period_list_df = aggregate(
        periods_df.drop("_days"), [], _periods="collect_list(struct(*))"
    )
    days_df = project(periods_df, "_period", "inline(_days)")
    bridge_df = union_tagged(
        {
            name: _map_periods_to_days(name, star, days_df, period_list_df)
            for name in measures
        },
        "_measure",
    )

    sum_exprs = [
        sum_totals(f"if(_measure = '{name}', _revenue, NULL)") + f" AS {name}"
        for name in measures
    ]
    joined_df = daily_df.join(broadcast(bridge_df), "_day")
    sparse_df = aggregate(
        joined_df, [*group_keys, "_period"], _sums=f"struct({', '.join(sum_exprs)})"
    )

    cumulative_exprs = {}
    for name in CUMULATIVE_PARTITION_KEYS.keys() & measures:
        keys = ", ".join([*group_keys, *CUMULATIVE_PARTITION_KEYS[name]])
        cumulative_exprs[name] = as_total(
            f"sum({name}) OVER ({keys and f'PARTITION BY {keys}'} ORDER BY _period)"
        )
    return derive(
        _densify_periods(sparse_df, group_keys, period_list_df), **cumulative_exprs
    ).drop("_period")


def latest_year_growth(daily_df: DataFrame, group_keys: Collection[str]) -> DataFrame:
    """Return each group's latest year with sales and its year-over-year growth, ignoring the date filter."""
    known_dates_df = daily_df.where(f"_day <> {UNKNOWN_KEY}")
    yearly_df = aggregate(
        known_dates_df,
        [*group_keys, "_day DIV 10000 AS _year"],
        _revenue=sum_totals("_revenue"),
    )
    year_map_expr = "map_from_entries(collect_list((_year, _revenue)))"
    grouped_df = aggregate(
        yearly_df, group_keys, latest_sales_year="max(_year)", _by_year=year_map_expr
    )
    yoy_expr = growth("_by_year[latest_sales_year]", "_by_year[latest_sales_year - 1]")
    return project(
        grouped_df, *group_keys, "latest_sales_year", revenue_yoy_latest_year=yoy_expr
    )
