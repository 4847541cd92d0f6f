"""Utilities for creating a Spark session and running independent Spark jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Bars compress to a few bytes in a shuffle, but decimal arithmetic is CPU-intensive. With the
    # default 1 MB minimum, AQE would coalesce a daily load into a single partition.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A daily run compiles more than the default 100 classes, and would evict those it needs again.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_spark(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to that of the submitting environment."""
    builder = SparkSession.builder.appName("candlewick")
    builder = builder.config(map=DEFAULT_SETTINGS | (settings or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order.

    All steps finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
