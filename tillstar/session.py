"""Spark session defaults, materialization to shared scratch storage, and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A refresh generates several hundred classes. Omit stage IDs from their names so identical ones compile once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Listing a fact table's monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("tillstar").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@cache
def _local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillstar-", ignore_cleanup_errors=True)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name an unused folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out. It gets a temporary folder that lasts as long
    as the process.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_scratch_dir().name
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it is computed once and survives executor loss."""
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, object]]:
    """Materialize ``df`` and evaluate the aggregate expressions in ``metrics`` in the same pass."""
    observation = Observation()
    result_df = materialize(
        df.observe(
            observation, *(F.expr(expr).alias(name) for name, expr in metrics.items())
        )
    )
    return result_df, observation.get


def materialize_with_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows matching ``condition`` in the same pass."""
    result_df, metrics = materialize_with_metrics(df, found=f"count_if({condition})")
    return result_df, metrics["found"]


def memoize_thread_safe(func: Callable[..., T]) -> Callable[..., T]:
    """Memoize ``func`` so it runs once per set of arguments, even when called concurrently."""
    cached_func, locks = cache(func), {}

    def wrapper(*args: Hashable) -> T:
        with locks.setdefault(args, Lock()):
            return cached_func(*args)

    return wrapper


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs in a thread pool, so that small tables do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
