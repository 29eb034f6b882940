"""Repartitioning and concurrency helpers for inputs with few splits and jobs with few tasks."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

Batches = Iterator[pa.RecordBatch]

_MIN_SPLITS_PER_CORE = 3

# A task needs enough work to amortize its startup cost, but at most one input split of data.
_MIN_TASK_MULTIPLICATIONS = 20_000_000
_MAX_TASK_VALUES = 16_000_000


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def repartition_if_skewed(scan_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by the unique ``keys`` unless the scan is balanced or has enough splits.

    Splits can be empty, e.g. in a file with a single row group, so rows are counted per partition
    when the split count alone is inconclusive.
    """
    parallelism = get_parallelism(scan_df.sparkSession)
    if (
        parallelism
        <= scan_df.rdd.getNumPartitions()
        < _MIN_SPLITS_PER_CORE * parallelism
    ):
        row_counts = [
            count
            for _, count in scan_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        if max(row_counts, default=0) <= 1.5 * sum(row_counts) / parallelism:
            return scan_df
    return repartition_if_few_splits(scan_df, scan_df, *keys)


def repartition_if_few_splits(
    df: DataFrame, scan_df: DataFrame, *keys: str
) -> DataFrame:
    """Repartition ``df`` across all cores if its source ``scan_df`` has too few splits.

    Large inputs always have enough splits, so they are not shuffled.
    """
    parallelism = get_parallelism(scan_df.sparkSession)
    n_splits = scan_df.rdd.getNumPartitions()
    if n_splits >= _MIN_SPLITS_PER_CORE * parallelism:
        return df
    return df.repartition(max(parallelism, n_splits), *keys)


def choose_task_count(n_values: int, n_multiplications: int, parallelism: int) -> int:
    """Choose the task count for an iterative pass from its data size, cost and ``parallelism``."""
    max_useful_tasks = math.ceil(n_multiplications / _MIN_TASK_MULTIPLICATIONS)
    return max(min(max_useful_tasks, parallelism), n_values // _MAX_TASK_VALUES)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 3,
) -> list[Result]:
    """Run independent Spark jobs in a thread pool and return results in the order of ``items``.

    This lets one model fit use the cores that another leaves idle between iterations.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
