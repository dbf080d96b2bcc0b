"""Test approximations against exact results, and models against holdout data and simple baselines."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, every

from tests.helpers import assert_same_rows, make_df
from tests.shop import write_shop
from tillstar.analytics.estimates import (
    approx_active_customers,
    approx_order_value_quantiles,
)
from tillstar.analytics.return_risk import (
    ReturnRiskModel,
    build_labelled_lines,
    return_risk_scores,
)
from tillstar.analytics.segments import assign_segments, customer_segments, fit_segments
from tillstar.model.star import open_star
from tillstar.sources.warehouse import Table
from tillstar.sqlspec import build_statement


def test_few_distinct_feature_vectors_yield_fewer_segments(spark):
    rows = [(1, -5.0, 0.0), (1, 0.0, 0.0), (1, 90.0, 0.0)] * 4
    customers_df = make_df(
        spark, "total_orders bigint, total_revenue double, total_refunds double", rows
    )
    segmented_df = assign_segments(customers_df, fit_segments(customers_df))
    assert_same_rows(
        segmented_df.select("total_revenue", "segment").distinct(),
        [(-5.0, 1), (0.0, 1), (90.0, 2)],
    )


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_saved_model_reproduces_scores_without_labels(spark, messy_dir, tmp_path):
    scores_df = return_risk_scores(spark, messy_dir, str(tmp_path)).select(
        "order_item_id", "return_probability"
    )
    holdout_df = (
        build_labelled_lines(open_star(spark, messy_dir))
        .where("order_date >= '2025-07-01'")
        .drop("was_returned")
    )
    assert_same_rows(
        ReturnRiskModel(spark, str(tmp_path))
        .score(holdout_df)
        .select(scores_df.columns),
        scores_df,
    )
    assert scores_df.agg(
        every(col("return_probability").between(0, 1).eqNullSafe(True))
    ).first()[0]


def test_scores_order_lines_with_empty_training_set(spark, tmp_path):
    landing_dir = write_shop(
        tmp_path,
        orders=[
            {"order_id": 1, "order_date": datetime(2026, 1, 1), "total_amount": 0.0}
        ],
        order_items=[
            {"order_item_id": 1, "order_id": 1, "quantity": 1, "unit_price": 0.0}
        ],
    )
    assert_same_rows(return_risk_scores(spark, landing_dir), [(1, False, 0.5)])


@pytest.mark.parametrize(
    "job",
    [
        approx_active_customers,
        approx_order_value_quantiles,
        customer_segments,
        return_risk_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_shop(tmp_path)).collect() == []
