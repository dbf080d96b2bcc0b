"""Test the query plan properties that let jobs scale to large, skewed data."""

import re
from datetime import datetime

import pytest

from tests.helpers import settings
from tillstar.measures.evaluate import evaluate
from tillstar.model.assembly import build_fact
from tillstar.model.facts import FACTS, SALES
from tillstar.model.star import StoredStar, open_star
from tillstar.model.views import publish_views
from tillstar.operators.cleanse import dedup_latest
from tillstar.operators.frames import aggregate, project
from tillstar.operators.joins import header_join, key_lookup, point_in_time_join
from tillstar.operators.skew import hot_keys
from tillstar.plans.refresh import refresh
from tillstar.quality.star_checks import sales_control_totals
from tillstar.reports.customers import (
    customer_kpis,
    customers_by_geography,
    top_customers_lifetime,
)
from tillstar.reports.marketing import revenue_by_channel
from tillstar.reports.sales import (
    executive_kpis,
    monthly_revenue_margin,
    sales_measures,
)
from tillstar.session import materialize
from tillstar.sources.landing import Landing
from tillstar.sources.warehouse import Table, Warehouse

ROW_COUNT = 300_000
# Lower Spark's size thresholds so that it plans the test data as it would plan terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: one third have join key 7 and another third have a null key."""
    return project(
        spark.range(0, ROW_COUNT, numPartitions=16),
        event="xxhash64(id)",
        owner="CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END",
        moment="TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, 0, id)",
    )


def join_events(events_df, how, salted):
    ids_df = events_df.sparkSession.range(10_000)
    dim_df = dedup_latest(
        project(ids_df, member="id % 5000", load="id"), ["member"], "load"
    )
    hot_key_shares = hot_keys(events_df, {"owner": ids_df})["owner"] if salted else None
    if how == "header":
        return header_join(
            events_df,
            dim_df.withColumnRenamed("member", "owner"),
            "owner",
            "event",
            hot_key_shares,
        )
    if how == "lookup":
        return key_lookup(events_df, dim_df, "owner", "member", "event", hot_key_shares)
    versions_df = project(
        dim_df,
        "*",
        valid_from="TIMESTAMP_NTZ '1900-01-01'",
        valid_to="CAST(NULL AS timestamp_ntz)",
    )
    return point_in_time_join(
        events_df, versions_df, "owner", "member", "moment", "event", hot_key_shares
    )


@pytest.mark.parametrize("how", ["header", "lookup", "point in time"])
@pytest.mark.parametrize(
    "salted", [True, False], ids=["by salting alone", "by adaptive execution alone"]
)
def test_joins_distribute_hot_and_null_keys_across_partitions(
    spark, events, how, salted
):
    with settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.adaptive.enabled": str(not salted)}
    ):
        joined_df = materialize(
            project(join_events(events, how, salted), "*", task="spark_partition_id()")
        )
    assert joined_df.where("load IS NOT NULL").count() == ROW_COUNT * 2 // 3
    partition_sizes = [
        row.size for row in aggregate(joined_df, ["task"], size="count(*)").collect()
    ]
    assert sum(partition_sizes) == (
        ROW_COUNT * 2 // 3 if how == "header" else ROW_COUNT
    )
    assert max(partition_sizes) < ROW_COUNT / 10


def test_hot_key_detection_skips_broadcastable_joins(spark, events):
    small_df = spark.range(10)
    large_df = spark.range(10**9)
    one_third = pytest.approx(1 / 3, abs=0.03)
    assert hot_keys(events, {"owner": small_df, "event": small_df}) == {
        "owner": {},
        "event": {},
    }
    assert hot_keys(events, {"owner": large_df, "event": large_df}) == {
        "owner": {7: one_third},
        "event": {},
    }
    assert hot_keys(events.where("event = 0"), {"owner": large_df}) == {"owner": {}}


@pytest.mark.parametrize("fact", FACTS.values(), ids=FACTS)
def test_fact_plans_use_equi_joins_and_no_python_udfs(spark, sample_dir, capsys, fact):
    plan = get_query_plan(build_fact(fact, open_star(spark, sample_dir)), capsys)
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
    assert "partial_max(struct(" in plan


def test_reports_read_only_required_tables_and_columns(spark, sample_dir, capsys):
    plan = get_query_plan(monthly_revenue_margin(spark, sample_dir), capsys)
    columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan)))
    )
    assert {"order_date", "cost", "discount"} <= columns
    assert not columns & {
        "status",
        "email",
        "category_name",
        "supplier_id",
        "_ingestion_id",
    }
    assert "GreaterThan(quantity,0)" in plan
    assert "raw_products" not in get_query_plan(
        revenue_by_channel(spark, sample_dir), capsys
    )


def test_load_time_filter_is_pushed_down_to_scan(spark, sample_dir, capsys):
    recent_df = (
        Landing(spark, sample_dir).loads(since=datetime(2026, 1, 1)).read("orders")
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(_loaded_at",
        get_query_plan(recent_df, capsys),
    )


def test_reading_an_upserted_table_is_a_plain_scan(spark, tmp_path, capsys):
    table = Table(spark, str(tmp_path))
    for start in range(3):
        table.upsert(
            spark.range(start, 10).selectExpr("id", f"{start} AS value"), ["id"]
        )
    with settings(spark, LARGE_SCALE_CONF):
        assert not re.search(
            "Join|Exchange|Union", get_query_plan(table.read(), capsys)
        )


@pytest.mark.parametrize(
    "report", [executive_kpis, customers_by_geography, customer_kpis, sales_measures]
)
def test_order_lines_are_aggregated_before_expand(spark, sample_dir, report):
    plan = report(spark, sample_dir)._jdf.queryExecution().optimizedPlan().toString()
    plan_nodes = re.findall(r"- (Expand|Aggregate|Join)\b(.*)", plan)
    for (node, columns), (child, _) in zip(plan_nodes, plan_nodes[1:]):
        assert node != "Expand" or (child == "Aggregate" and "_order_id" not in columns)


def test_sales_measures_avoids_per_customer_aggregation(spark, sample_dir):
    plan = (
        sales_measures(spark, sample_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert "count(distinct _customer_key" in plan and not re.search(
        r"Expand|Aggregate \[[^]]*_customer_", plan
    )


def test_sales_fact_is_built_once_without_unused_lookups(spark, sample_dir, capsys):
    assert "raw_products" not in get_query_plan(
        top_customers_lifetime(spark, sample_dir), capsys
    )
    assert (
        get_query_plan(sales_control_totals(spark, sample_dir), capsys).count(
            "raw_order_items"
        )
        == 1
    )
    measures = ["total_orders", "revenue_py", "revenue_yoy_latest_year"]
    assert "raw_order_items" not in get_query_plan(
        evaluate(open_star(spark, sample_dir), measures, ["date.year"]), capsys
    )


@pytest.fixture(scope="module")
def without_broadcasts(spark, messy_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse = Warehouse.at(session)
    refresh(warehouse, Landing(session, messy_dir))
    return warehouse


def test_date_filter_uses_dynamic_partition_pruning(without_broadcasts, capsys):
    sales_df = (
        StoredStar(without_broadcasts)
        .where({"date.year": 2025})
        .rows(SALES, "net_revenue")
    )
    assert re.search(
        r"PartitionFilters: .*dynamicpruningexpression\(_month",
        get_query_plan(sales_df, capsys),
    )


def test_views_are_salted_by_the_stored_hot_keys_without_running_a_job(
    without_broadcasts, capsys
):
    session = without_broadcasts.spark
    get_job_count = session.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    with settings(
        session, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"}
    ):
        initial_job_count = get_job_count()
        publish_views(StoredStar(without_broadcasts))
    assert get_job_count() == initial_job_count
    assert "_salt" in get_query_plan(session.table("vw_sales_detail"), capsys)
