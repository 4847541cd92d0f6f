"""Fault injection helpers for testing job recovery."""

from unittest.mock import patch

from pyspark.sql import SparkSession


class SimulatedOutage(Exception):
    """Raised to simulate the loss of the machine running a job."""


def fail_after(target, name: str):
    """Return a patch that makes ``target``'s function ``name`` run, then raise ``SimulatedOutage``."""
    original = getattr(target, name)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise SimulatedOutage(f"stopped after {name}")

    return patch.object(target, name, call_then_fail)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle outputs and cached blocks stored on executors."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
