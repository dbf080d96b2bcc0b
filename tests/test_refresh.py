"""End-to-end refresh tests: reruns, failures, restarts and incremental loads."""

import re
from datetime import datetime
from functools import partial
from threading import Barrier

import pytest

from tests.helpers import assert_matches_sql, assert_same_rows, failing_writes
from tests.shop import write_shop
from tillstar.model.dimensions import DIMENSIONS
from tillstar.model.facts import FACTS
from tillstar.model.star import StoredStar
from tillstar.model.views import build_run_history
from tillstar.operators.frames import derive
from tillstar.plans import jobs, stages, tables
from tillstar.plans.incremental import ingest_new_loads
from tillstar.plans.refresh import RefreshFailed, refresh
from tillstar.plans.stages import (
    Stage,
    StageFailed,
    load_facts,
    read_run_logs,
    refresh_silver,
    run_table_writes,
)
from tillstar.run import Run
from tillstar.sources.catalog import SOURCES
from tillstar.sources.landing import Landing
from tillstar.sources.warehouse import Warehouse
from tillstar.sqlspec import build_statement


@pytest.fixture
def warehouse(spark):
    return Warehouse.at(spark)


@pytest.fixture
def landing(spark, messy_dir):
    return Landing(spark, messy_dir)


def collect_surrogate_keys(warehouse):
    """Return each dimension's surrogate keys with their natural keys and, if versioned, ``valid_from``."""
    key_mappings = set()
    for dimension in DIMENSIONS.values():
        if warehouse.gold(dimension.table).exists():
            key_columns = [
                dimension.key,
                dimension.id,
                *(["valid_from"] if dimension.versioned else []),
            ]
            rows = (
                StoredStar(warehouse).dimension(dimension).select(key_columns).collect()
            )
            assert len({row[0] for row in rows if row[0] > 0}) == len(rows) - 1
            key_mappings |= {(dimension.name, *row) for row in rows}
    return key_mappings


def assert_facts_match_sql(warehouse, landing, facts=FACTS.values()):
    star = StoredStar(warehouse)
    for fact in facts:
        assert_matches_sql(
            star.rows(fact, *fact.columns), build_statement(fact.table), landing.folder
        )
        joined_df = star.rows(fact, *[dimension.key for dimension in fact.dimensions])
        for dimension in fact.dimensions:
            link_exprs = [
                f"{column} AS {name}"
                for name, (linked_dim, column) in fact.links.items()
                if linked_dim is dimension
            ]
            dim_df = star.dimension(dimension)
            if dimension.versioned:
                dim_df = derive(
                    dim_df, valid_from=f"if({dimension.key} = -1, NULL, valid_from)"
                )
            joined_df = joined_df.join(dim_df.selectExpr(*link_exprs), dimension.key)
        assert_same_rows(joined_df.select(*fact.links), star.rows(fact, *fact.links))


def get_failed_tables(warehouse, runs):
    return {
        row.object_name
        for row in read_run_logs(warehouse, *runs).where("status = 'FAILED'").collect()
    }


def test_every_layer_has_audit_columns(warehouse, landing):
    _, silver_run, dim_run, fact_run, _ = refresh(warehouse, landing)
    for name in SOURCES:
        assert_same_rows(warehouse.bronze(name).read(), landing.read(name))
        audit_df = (
            warehouse.silver(name)
            .read()
            .select("_source_system", "_silver_run_id", "_processed_at")
        )
        assert_same_rows(audit_df.distinct(), [("test", silver_run.id, silver_run.at)])
    for name in "dim_campaign", "dim_coupon", "dim_customer", "dim_product":
        assert_same_rows(
            warehouse.gold(name).read().select("_dim_run_id").distinct(),
            [(dim_run.id,)],
        )
    for fact in FACTS.values():
        audit_df = (
            warehouse.gold(fact.table).read().select("_fact_run_id", "_fact_loaded_at")
        )
        assert_same_rows(audit_df.distinct(), [(fact_run.id, fact_run.at)])


def test_decimal_overflow_fails_table_and_downstream_tables(spark, warehouse, tmp_path):
    overflow_landing = Landing(
        spark, write_shop(tmp_path, payments=[{"payment_id": 1, "amount": 1e12}])
    )
    with pytest.raises(RefreshFailed) as exc_info:
        refresh(warehouse, overflow_landing, fail_fast=False)
    assert list(exc_info.value.errors) == [Stage.SILVER, Stage.FACTS]
    assert get_failed_tables(warehouse, exc_info.value.runs) == {
        "PAYMENTS",
        "FACT_PAYMENTS",
    }
    assert (
        warehouse.run_log.read()
        .where("error_message LIKE '%does not fit decimal(12,2)%'")
        .count()
        == 1
    )


def test_load_facts_fails_when_input_tables_are_missing(warehouse):
    with pytest.raises(StageFailed, match="No table is stored") as exc_info:
        load_facts(warehouse, Run.start("goldfact"))
    assert len(exc_info.value.errors) == 6


def test_stage_without_tables_fails(warehouse):
    with pytest.raises(ValueError, match="no table"):
        refresh_silver(warehouse, Run.start("silver"), names=[])


def test_run_log_truncates_long_error_messages(warehouse):
    with pytest.raises(StageFailed):
        run_table_writes(
            warehouse,
            Stage.SILVER,
            Run.start("silver"),
            {"wordy": lambda: {}["x" * 5000], "fine": lambda: 3},
        )
    log_df = warehouse.run_log.read().selectExpr(
        "object_name", "row_count", "length(error_message)"
    )
    assert_same_rows(log_df, [("WORDY", 0, 1000), ("FINE", 3, None)])


def test_run_log_is_compacted_periodically(warehouse, monkeypatch):
    monkeypatch.setattr(stages, "MAX_LOG_PIECES", 3)
    for row_count in range(4):
        run_table_writes(
            warehouse,
            Stage.SILVER,
            Run.start("silver"),
            {"table": partial(int, row_count)},
        )
    assert warehouse.run_log.pieces() == 2
    assert_same_rows(
        warehouse.run_log.read().select("row_count"), [(0,), (1,), (2,), (3,)]
    )


def test_concurrent_stages_both_write_to_run_log(
    spark, warehouse, landing, monkeypatch
):
    barrier = Barrier(2, timeout=300)
    original_literal_frame = stages.literal_frame

    def synchronized_literal_frame(session, entries, schema):
        if not entries[0]["run_id"].startswith(Stage.FACTS.value):
            barrier.wait()
        return original_literal_frame(session, entries, schema)

    monkeypatch.setattr(stages, "literal_frame", synchronized_literal_frame)
    assert (
        jobs.gold_facts_load(spark, landing.folder, warehouse.root)
        .where("status = 'SUCCESS'")
        .count()
        == 6
    )
    stage_counts_df = (
        warehouse.run_log.read()
        .selectExpr("substring_index(run_id, '_', 1) AS stage")
        .groupBy("stage")
        .count()
    )
    assert_same_rows(stage_counts_df, [("silver", 7), ("golddim", 5), ("goldfact", 6)])


def test_single_tables_are_rebuilt_in_place(spark, warehouse, landing):
    refresh(warehouse, landing.loads(before=datetime(2025, 1, 1)))
    refresh(warehouse, landing, [Stage.BRONZE])
    for job in (
        tables.silver_orders,
        tables.silver_payments,
        tables.dim_customer,
        tables.fact_payments,
    ):
        job(spark, warehouse.root)
    assert_facts_match_sql(warehouse, landing, [FACTS["payments"]])


def test_retrying_interrupted_ingest_appends_no_duplicates(warehouse, landing):
    ingest_new_loads(
        warehouse,
        landing.loads(before=datetime(2025, 1, 1)),
        Run.start("bronze"),
        ["order_items"],
    )
    for failing_table in "order_items", "run_log":
        with failing_writes(failing_table), pytest.raises((StageFailed, OSError)):
            ingest_new_loads(warehouse, landing, Run.start("bronze"), ["order_items"])
    assert ingest_new_loads(
        warehouse, landing, Run.start("bronze"), ["order_items"]
    ) == {"order_items": 0}
    assert_same_rows(
        warehouse.bronze("order_items").read(), landing.read("order_items")
    )
