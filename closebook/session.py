"""Session defaults and parallel execution of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12


def build_session(
    app_name: str = "closebook", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a UTC session with adaptive execution. Master and resources come from spark-submit."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Accounting rows are narrow, so even a partition under 1 MB is worth running on an otherwise idle core.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # A run has 100+ jobs: cache their generated code, and skip call-site capture when building their plans.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Listing ten years of monthly partitions on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "120",
        "spark.ui.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def run_in_parallel(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently and return their results in submission order.

    This lets small jobs use the cores that large ones leave idle. All jobs finish before
    the first failure is raised, so no background writes continue after the call.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
