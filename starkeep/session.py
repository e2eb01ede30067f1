"""Spark session configuration and concurrent execution of job steps."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Runtime settings that can be changed on an active session.
JOB_DEFAULTS = {
    # AQE sizes shuffle partitions, broadcasts small join sides and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Order lines and facts shuffle at under 10 bytes per row, so this is about two million rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    # Rows that share a key compress very well, so partition size in bytes understates skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Prefer shuffled hash join to sort-merge join when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Omit the stage ID from class names so identical stages reuse compiled code across jobs.
    "spark.sql.codegen.useIdInClassName": "false",
    # Each task writes few partitions, so keep a writer open per partition to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Listing a few years of partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Sketches take a few kilobytes each, so a task can hold many before falling back to sorting.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}
# Static settings that cannot be changed after the session starts.
STARTUP_SETTINGS = {
    # Successive loads and micro-batches reuse far more than the default 100 generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Sorting or grouping order lines takes over ten times their compressed shuffle size in memory.
PARTITION_ROWS = 500_000
PARTITION_SIZE = "16m"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the job defaults. Size it via `settings` or spark-submit."""
    builder = SparkSession.builder.appName("starkeep")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_config_defaults(spark, JOB_DEFAULTS)
    return spark


@contextmanager
def job_settings(
    spark: SparkSession, more: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply `JOB_DEFAULTS` and `more`, without overriding keys that are already set."""
    applied_keys = _apply_config_defaults(spark, {**JOB_DEFAULTS, **(more or {})})
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Apply `job_settings` with shuffle partitions sized for a row count of `rows`.

    Unlike a fixed `repartition`, this lets AQE coalesce small partitions and split skewed ones.
    """
    partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), rows // PARTITION_ROWS
    )
    shuffle_settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": PARTITION_SIZE,
    }
    with job_settings(spark, shuffle_settings):
        yield


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks do not leave executors idle.

    Results are returned in input order. Exceptions are raised only after all steps have finished.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def _apply_config_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
