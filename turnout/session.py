"""Spark session setup for the CLI, and helpers for concurrent job submission."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative training checkpoints often, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Training submits hundreds of short jobs; these three settings reduce per-job overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def start_session() -> SparkSession:
    """Return the active session or create one. ``SETTINGS`` does not affect job results."""
    active_session = SparkSession.getActiveSession()
    return (
        active_session
        or SparkSession.builder.appName("turnout").config(map=SETTINGS).getOrCreate()
    )


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int = 8
) -> list:
    """Apply ``func`` to each item on up to ``max_workers`` threads so that Spark stages overlap."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
