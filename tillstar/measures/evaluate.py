"""Evaluate measures, grouped and filtered by attributes.

Facts are never joined at row level. Each is aggregated by the attributes that apply to it, the
aggregates are joined (drill-across), and ratios are computed last. An attribute that does not apply to
a fact neither filters nor groups it, so that fact's value repeats.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tillstar.functions.casts import literal
from tillstar.functions.numbers import or_zero
from tillstar.measures.catalog import (
    MEASURES,
    Aggregate,
    TimeMeasure,
    resolve_base_measures,
    measure_value,
)
from tillstar.measures.periods import (
    daily_revenue,
    latest_year_growth,
    revenue_over_time,
)
from tillstar.model.calendar import DATE
from tillstar.model.facts import FACTS, SALES, Fact
from tillstar.model.star import Attribute, Star, open_star
from tillstar.operators.frames import aggregate, derive, project, union_all
from tillstar.operators.joins import drill_across, join_coarser_aggregate
from tillstar.operators.scd import Dimension, filter_known_members
from tillstar.session import materialize

ORDERS = "total_orders"

Grouping = dict[str, str]
# A grain, and a DataFrame with a subset of the base measures at that grain.
PartialResult = tuple[Grouping, DataFrame]


def _resolve_grouping(by: Sequence[str]) -> Grouping:
    """Map output column names to attributes: ``country``, or ``coupon_end_date`` if the short name is ambiguous."""
    columns = {name: Attribute.named(name).column for name in by}
    name_counts = Counter([*columns.values(), *MEASURES])
    return {
        column if name_counts[column] == 1 else name.replace(".", "_"): name
        for name, column in columns.items()
    }


def _grouping_for_fact(grouping: Grouping, fact: Fact) -> Grouping:
    return {
        column: name
        for column, name in grouping.items()
        if Attribute.named(name).reaches(fact)
    }


def get_aggregate_inputs(aggregates: Mapping[str, Aggregate]) -> dict[str, str]:
    """Return the fact columns that ``aggregates`` read, keyed by their underscore-prefixed aliases."""
    return {
        f"_{measure.column}": measure.column
        for measure in aggregates.values()
        if measure.column
    }


def _sum_exprs(df: DataFrame, names: Collection[str]) -> dict[str, str]:
    return {
        name: f"CAST(sum({name}) AS {dtype})"
        for name, dtype in df.dtypes
        if name in names
    }


def _aggregate_measures(
    df: DataFrame, by: Collection[str], aggregates: Mapping[str, Aggregate]
) -> DataFrame:
    """Compute ``aggregates`` grouped by the ``by`` columns.

    Spark would expand every row once per distinct count. An order has one customer, so the input is pre-aggregated to
    one row per group and customer version, and only those rows are expanded.
    """
    agg_exprs = {name: measure.expression() for name, measure in aggregates.items()}
    distinct_aggs = {
        name: measure
        for name, measure in aggregates.items()
        if measure.is_distinct_count
    }
    if len(distinct_aggs) > 1:
        distinct_aggs.pop(ORDERS, None)
        pre_agg_exprs = {
            name: expr for name, expr in agg_exprs.items() if name not in distinct_aggs
        }
        df = aggregate(df, [*by, *get_aggregate_inputs(distinct_aggs)], **pre_agg_exprs)
        agg_exprs |= _sum_exprs(df, pre_agg_exprs)
    return aggregate(df, by, **agg_exprs)


def _aggregate_measures_separately(
    df: DataFrame, by: Collection[str], aggregates: Mapping[str, Aggregate]
) -> DataFrame:
    """Compute ``aggregates``, running multiple distinct counts as separate passes over the materialised input.

    Use this instead of ``_aggregate_measures`` when a customer's rows may span groups, so pre-aggregation gains
    little. No task has to hold all the sums for every customer and group.
    """
    distinct_aggs = [
        {name: measure}
        for name, measure in aggregates.items()
        if measure.is_distinct_count
    ]
    if len(distinct_aggs) < 2 or not by:
        return _aggregate_measures(df, by, aggregates)
    input_df = materialize(df)
    other_aggs = {
        name: agg for name, agg in aggregates.items() if not agg.is_distinct_count
    }
    return drill_across(
        [
            _aggregate_measures(input_df, by, aggs)
            for aggs in [other_aggs, *distinct_aggs]
            if aggs
        ],
        list(by),
    )


def _sales_with_time_measures(
    star: Star,
    time_measures: Mapping[str, TimeMeasure],
    aggregates: Mapping[str, Aggregate],
    grouping: Grouping,
) -> Iterator[PartialResult]:
    """Yield all partial results for the sales fact, building the fact only once."""
    non_date_grain = {
        column: name
        for column, name in grouping.items()
        if Attribute.named(name).owner is not DATE
    }
    date_columns = [column for column in grouping if column not in non_date_grain]
    period_measures = [
        name for name, measure in time_measures.items() if measure.follows_period
    ]
    aggregates = {
        name: agg
        for name, agg in aggregates.items()
        if name != "total_revenue" or not period_measures
    }

    inputs = get_aggregate_inputs(aggregates) | {
        "_day": DATE.key,
        "_net_revenue": "net_revenue",
    }
    sales_df = star.ignoring(DATE).rows(SALES, **non_date_grain, **inputs)
    if aggregates:
        sales_df = materialize(sales_df)
        days_df = project(star.selected(DATE), *date_columns, _day=DATE.key)
        yield grouping, _aggregate_measures_separately(
            sales_df.join(broadcast(days_df), "_day"), grouping, aggregates
        )
    daily_df = daily_revenue(sales_df, non_date_grain)
    if len(period_measures) < len(time_measures):
        daily_df = materialize(daily_df) if period_measures else daily_df
        yield non_date_grain, latest_year_growth(daily_df, non_date_grain)
    if period_measures:
        yield grouping, revenue_over_time(
            star, daily_df, period_measures, non_date_grain, date_columns
        )


def _build_partial_results(
    star: Star, measures: Sequence[str], grouping: Grouping
) -> Iterator[PartialResult]:
    """Yield partial results that together cover all required base measures."""
    base_measures = resolve_base_measures(measures)
    time_measures = {
        name: measure
        for name, measure in base_measures.items()
        if isinstance(measure, TimeMeasure)
    }
    for fact in FACTS.values():
        aggs = {
            name: agg
            for name, agg in base_measures.items()
            if name not in time_measures and agg.fact is fact
        }
        grain = _grouping_for_fact(grouping, fact)
        if fact is SALES and time_measures:
            yield from _sales_with_time_measures(star, time_measures, aggs, grain)
        elif aggs:
            yield grain, _aggregate_measures_separately(
                star.rows(fact, **grain, **get_aggregate_inputs(aggs)), grain, aggs
            )


def _align_partial_results(
    partials: Sequence[PartialResult],
    grouping: Grouping,
    groups_df: DataFrame | None = None,
) -> DataFrame:
    """Drill across the partial results at this grain (or use ``groups_df`` if given), then join the coarser ones."""
    if groups_df is None:
        groups_df = drill_across(
            [df for grain, df in partials if grain == grouping], list(grouping)
        )
    for grain, df in partials:
        if grain.keys() < grouping.keys():
            groups_df = join_coarser_aggregate(groups_df, df, list(grain))
    return groups_df


def _combine_partial_results(
    star: Star, partials: Sequence[PartialResult], grouping: Grouping
) -> DataFrame:
    grains = list({tuple(grain): grain for grain, _ in partials}.values())
    if grouping in grains:
        return _align_partial_results(partials, grouping)
    for fact in FACTS.values():
        if _grouping_for_fact(grouping, fact) == grouping:
            return _align_partial_results(
                partials, grouping, star.rows(fact, **grouping).distinct()
            )
    finest_grains = [
        grain
        for grain in grains
        if not any(grain.keys() < other.keys() for other in grains)
    ]
    schema_dfs = [
        star.rows(fact, **grain).limit(0)
        for fact in FACTS.values()
        if (grain := _grouping_for_fact(grouping, fact))
    ]
    return union_all(
        [
            *(_align_partial_results(partials, grain) for grain in finest_grains),
            *schema_dfs,
        ]
    )


def evaluate(
    star: Star,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Mapping[str, object] | None = None,
) -> DataFrame:
    """Evaluate ``measures`` for each combination of the ``by`` attributes that occurs in the measured facts.

    If no measured fact has all the attributes, the combinations come from the first fact that does. If there is no
    such fact, each measured fact is returned at its own grain, with null for the attributes it lacks.

    >>> evaluate(star, ["total_revenue", "return_rate_pct"], by=["product.brand"], where={"date.year": 2025})
    """
    star = star.where(where)
    grouping = _resolve_grouping(by)
    result_df = _combine_partial_results(
        star, list(_build_partial_results(star, measures, grouping)), grouping
    )
    return project(
        result_df, *grouping, **{name: measure_value(name) for name in measures}
    )


def _grouping_set_case_expr(
    grouping_sets: Mapping[str, Sequence[str]],
    columns: Collection[str],
    exprs: Mapping[str, str],
) -> str:
    """Build a CASE expression that selects the entry of ``exprs`` for each row's grouping set."""
    cases = []
    for name, set_columns in grouping_sets.items():
        condition = " AND ".join(
            f"grouping({column}) = {int(column not in set_columns)}"
            for column in columns
        )
        cases.append(f"WHEN {condition or True} THEN {exprs[name]}")
    return f"CASE {' '.join(cases)} END"


def _deduplicate_order_counts(
    df: DataFrame,
    grouping_sets: Mapping[str, Sequence[str]],
    split_columns: Sequence[str],
    sum_columns: Collection[str],
) -> tuple[DataFrame, dict[str, str]]:
    """Roll up rows at (group, order) grain, returning the result and an order count expression per grouping set.

    ``split_columns``, such as category, spread an order over several rows. Grouping sets without those columns
    count only the order's first row.
    """
    keys_by_set = {
        name: tuple(column for column in split_columns if column in keys)
        for name, keys in grouping_sets.items()
    }
    count_columns = {
        keys: f"_orders{index}"
        for index, keys in enumerate(dict.fromkeys(keys_by_set.values()))
    }
    flag_exprs = {}
    for keys, alias in count_columns.items():
        window = f"PARTITION BY {', '.join(['_order_id', *keys])} ORDER BY {', '.join(split_columns)}"
        flag_exprs[alias] = (
            "1L"
            if len(keys) == len(split_columns)
            else f"if(row_number() OVER ({window}) = 1, 1L, 0L)"
        )
    flagged_df = derive(df, **flag_exprs)
    group_keys = [
        column for column in df.columns if column not in ("_order_id", *sum_columns)
    ]
    rollup_df = aggregate(
        flagged_df, group_keys, **_sum_exprs(flagged_df, [*sum_columns, *flag_exprs])
    )
    return rollup_df, {
        name: f"sum({count_columns[keys]})" for name, keys in keys_by_set.items()
    }


def evaluate_slices(
    star: Star, measures: Sequence[str], slices: Mapping[str, Sequence[str]], label: str
) -> DataFrame:
    """Evaluate measures of one fact for several grouping sets in a single pass.

    The ``label`` column identifies each row's grouping set; attributes outside that set are null. Sums and counts are
    pre-aggregated to the finest grain, or to one row per customer at that grain. Only those rows are expanded per set.
    """
    base_measures = resolve_base_measures(measures)
    facts = {
        measure.fact if isinstance(measure, Aggregate) else None
        for measure in base_measures.values()
    }
    if len(facts) != 1 or None in facts:
        raise ValueError("Slices take measures of a single fact, and no time measures")

    grouping = _resolve_grouping([name for by in slices.values() for name in by])
    grouping_sets = {
        name: [column for column in grouping if grouping[column] in by]
        for name, by in slices.items()
    }
    owners = {column: Attribute.named(name).owner for column, name in grouping.items()}
    additive = {
        name: agg
        for name, agg in base_measures.items()
        if all(map(agg.adds_up_over, owners.values()))
    }
    non_additive = {
        name: agg for name, agg in base_measures.items() if name not in additive
    }

    df = star.rows(facts.pop(), **grouping, **get_aggregate_inputs(base_measures))
    agg_exprs = {name: agg.expression() for name, agg in base_measures.items()}
    if all(agg.is_distinct_count for agg in non_additive.values()):
        df = _aggregate_measures(
            df, [*grouping, *get_aggregate_inputs(non_additive)], additive
        )
        agg_exprs |= _sum_exprs(df, additive)
        if ORDERS in non_additive:
            split_columns = [
                column
                for column, owner in owners.items()
                if not non_additive[ORDERS].adds_up_over(owner)
            ]
            df, order_count_exprs = _deduplicate_order_counts(
                df, grouping_sets, split_columns, additive
            )
            agg_exprs[ORDERS] = _grouping_set_case_expr(
                grouping_sets, grouping, order_count_exprs
            )

    outputs = {
        label: _grouping_set_case_expr(
            grouping_sets, grouping, {name: literal(name) for name in grouping_sets}
        ),
        **agg_exprs,
    }
    totals_df = df.groupingSets(list(grouping_sets.values()), *grouping).agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in outputs.items()]
    )
    return project(
        totals_df, label, *grouping, **{name: measure_value(name) for name in measures}
    )


def evaluate_breakdowns(
    star: Star, measures: Sequence[str], attributes: Sequence[str], value_column: str
) -> DataFrame:
    """Evaluate measures by each string attribute, with its name in ``breakdown`` and its value in ``value_column``."""
    grouping = _resolve_grouping(attributes)
    slices_df = evaluate_slices(
        star,
        measures,
        {column: [name] for column, name in grouping.items()},
        "breakdown",
    )
    return project(
        slices_df,
        "breakdown",
        f"coalesce({', '.join(grouping)}) AS {value_column}",
        *measures,
    )


def version_history(
    star: Star, dimension: Dimension, attributes: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return each member's numbered SCD2 versions with ``attributes`` and sales ``measures`` (0 if no sales)."""
    version_expr = (
        f"bigint(row_number() OVER (PARTITION BY {dimension.id} ORDER BY valid_from))"
    )
    versions_df = derive(
        filter_known_members(star.selected(dimension), dimension),
        version_number=version_expr,
    )
    joined_df = versions_df.join(
        evaluate(star, measures, [f"sales.{dimension.key}"]), dimension.key, "left"
    )
    version_columns = [
        dimension.id,
        "version_number",
        *attributes,
        "valid_from",
        "valid_to",
        "is_current",
    ]
    return project(
        joined_df, *version_columns, **{name: or_zero(name) for name in measures}
    )


def evaluate_measures(
    spark: SparkSession,
    source: str | Star,
    measures: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = ("date.year_month", "customer.age_band"),
    where: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run ``evaluate`` on a warehouse or landing directory. Defaults to all measures by month and age band."""
    return evaluate(open_star(spark, source), measures, by, where)
