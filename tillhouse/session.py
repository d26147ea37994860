"""Spark session setup and concurrent execution of independent jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# These settings only affect performance. Every job returns the same results without them.
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SMALL_SPLIT_BYTES = 24 << 20
MAX_OPEN_FILES = 48


def start_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for warehouse jobs. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Return a session with the same config, but input splits small enough for a task to sort without spilling.

    Purchase lines are many times larger in memory than on disk. The original session is never modified. It is
    returned as is if its splits are already small enough, or if one of its settings cannot be copied to a new session.
    """
    if _has_small_splits(spark):
        return spark
    new_session = spark.newSession()
    try:
        for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
            new_session.conf.set(key, value)
    except AnalysisException:
        return spark
    new_session.conf.set(_MAX_PARTITION_BYTES_KEY, SMALL_SPLIT_BYTES)
    return new_session


def _has_small_splits(spark: SparkSession) -> bool:
    size, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(_MAX_PARTITION_BYTES_KEY).lower()
    ).groups()
    return int(size) * 1024 ** "bkmgtp".index(unit) <= SMALL_SPLIT_BYTES


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output writers, so partitioned writes avoid a sort that can spill every row.

    Open files are buffered in memory, so sessions with large splits keep the sort. A task that reaches
    `MAX_OPEN_FILES` falls back to sorting its remaining rows.
    """
    if _has_small_splits(spark):
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before adaptive coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for CPU-bound work on a file-backed DataFrame: one per split, at least one per core."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, so that small jobs can use the cores a large one leaves idle.

    Returns results in submission order. If a job fails, its exception is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
