"""Reports on the nightly pipeline runs, built from the run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillstar.model.star import Star
from tillstar.model.views import run_history
from tillstar.operators.frames import aggregate, project
from tillstar.operators.ranking import top_k

STATUS_COUNTS = {
    "successes": "count_if(status = 'SUCCESS')",
    "failures": "count_if(status = 'FAILED')",
}


def run_summary(
    spark: SparkSession, source: str | Star, max_runs: int = 5
) -> DataFrame:
    """Summarize table and row counts, timings and statuses of each layer's latest runs. Retries are separate runs."""
    runs_df = aggregate(
        run_history(spark, source),
        ["layer", "run_id"],
        tables_processed="count(*)",
        total_rows="sum(row_count)",
        run_start="min(started_at)",
        run_end="max(ended_at)",
        **STATUS_COUNTS,
    )
    ranked_df = top_k(
        runs_df,
        [desc("run_start"), desc("run_id")],
        max_runs,
        "run_rank",
        within=["layer"],
    )
    return project(ranked_df, "layer", "run_id", "run_rank", *runs_df.columns[2:])


def layer_summary(spark: SparkSession, source: str | Star) -> DataFrame:
    """Aggregate the run history by layer across all runs."""
    agg_exprs = {
        "objects": "count(*)",
        "total_rows": "sum(row_count)",
        **STATUS_COUNTS,
        "last_run": "max(ended_at)",
    }
    return aggregate(run_history(spark, source), ["layer"], **agg_exprs)
