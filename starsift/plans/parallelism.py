"""Improve cluster utilization by repartitioning small scans and running jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits to use all cores. Large scans are left unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def choose_job_concurrency(df: DataFrame) -> int:
    """Return how many jobs to run concurrently on a scan: several if it is small, one if large."""
    max_tasks = MAX_CONCURRENT_JOBS * df.sparkSession.sparkContext.defaultParallelism
    return max(
        1, min(MAX_CONCURRENT_JOBS, max_tasks // max(1, df.rdd.getNumPartitions()))
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group.

    Results are returned in input order.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
