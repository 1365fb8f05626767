"""Helpers that improve cluster utilisation for small jobs and inputs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 10


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    heap_per_action: int = 1,
) -> list[Result]:
    """Run the actions concurrently in the caller's job group and return their results in order.

    Concurrency is capped so that actions using ``heap_per_action`` bytes each fit in half of the driver's JVM heap.
    """
    max_heap = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    with ThreadPoolExecutor(
        min(MAX_CONCURRENT_JOBS, max(1, max_heap // (2 * heap_per_action)))
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core for CPU-heavy work, if at least half the cores would otherwise be idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )
