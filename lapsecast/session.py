"""SparkSession helpers for the CLI and tests. The library also works with any other session."""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Exports written by pandas store timestamps in nanoseconds.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Number of narrow rows a task can aggregate in memory, even if every key is distinct.
GROUPED_ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("lapsecast").config(
        map={**DEFAULT_SPARK_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def aggregation_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions needed to aggregate `row_count` rows without spilling."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / GROUPED_ROWS_PER_TASK),
    )


def trigger_context_cleanup(spark: SparkSession) -> None:
    """Run garbage collection so Spark can clean up unreferenced task binaries, shuffles and checkpoints.

    The ContextCleaner only detects them after both Python and JVM garbage collection, and Spark itself
    triggers a GC only every 30 minutes. This also lets the JVM release heap allocated for earlier steps.
    """
    gc.collect()
    spark._jvm.System.gc()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]], max_workers: int = 4
) -> Iterator[T]:
    """Run independent Spark actions concurrently to keep the cluster busy, and yield their results in order."""
    if len(actions) == 1:
        yield actions[0]()
        return
    pool = ThreadPoolExecutor(max_workers)
    try:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)
