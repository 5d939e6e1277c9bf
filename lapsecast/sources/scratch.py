"""Persist intermediate results to the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lapsecast.sources import files
from lapsecast.sources.tables import overwrite_table


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only a local session may leave it unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lapsecast-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_work_dir(spark: SparkSession, work_dir: str | None, prefix: str) -> str:
    """Return `work_dir` if set, otherwise a unique path under the checkpoint directory."""
    return work_dir or f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` so it is computed once and later actions all see the same result."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def staged(spark: SparkSession, df: DataFrame) -> Iterator[DataFrame]:
    """Stage `df` in a temporary directory that is deleted when the context exits.

    Long-running jobs use this instead of `materialize` to avoid accumulating checkpoint files.
    """
    staging_dir = resolve_work_dir(spark, None, "staged")
    try:
        yield overwrite_table(df, staging_dir, spark=spark)
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, staging_dir)
        fs.delete(hadoop_path, True)
