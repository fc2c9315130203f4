"""Spark session setup and concurrent execution of actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect results; jobs can also run in an externally created session.
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column costs more than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Fact tables have one partition per month, too few to justify a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``settings`` or ``spark-submit``."""
    return (
        SparkSession.builder.appName("wardflow")
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
