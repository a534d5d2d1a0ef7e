"""Helpers that increase parallelism where Spark would otherwise leave cores idle."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

_SMALL_INPUT_BYTES = 32 << 20
# Smallest task worth scheduling on an idle core, as a fraction of the target task size.
_MIN_TASK_FRACTION = 1 / 32


def run_concurrently(*actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that stragglers do not leave cores idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    inherit_job_group = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def source_bytes(df: DataFrame) -> int:
    """Return the estimated total size in bytes of the source tables of ``df``."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )


def repartition_small_input(
    df: DataFrame, *keys: str, bytes_per_task: int = 256 << 10
) -> DataFrame:
    """Repartition a small input across cores before an expensive per-row operation.

    A micro-batch or small dataset is often a single Parquet row group, which one task would have
    to parse or tokenize. Large inputs are returned unchanged.
    """
    size = source_bytes(df)
    n_tasks = min(
        size // bytes_per_task, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(n_tasks, *keys)
        if n_tasks > 2 and size < _SMALL_INPUT_BYTES
        else df
    )


def task_count(spark: SparkSession, total_size: int, size_per_task: int) -> int:
    """Return a task count that caps the work per task at ``size_per_task`` and uses idle cores."""
    required_tasks = total_size / size_per_task
    usable_cores = min(
        required_tasks / _MIN_TASK_FRACTION, spark.sparkContext.defaultParallelism
    )
    return math.ceil(max(required_tasks, usable_cores, 1))
