"""Helpers for small JSON documents and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

# Transferring bytes between Python and the JVM takes about 15x their size in memory, so send them in chunks.
_READ_CHUNK_BYTES = 128 << 10


def _hadoop_fs_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and fully qualified Path for `path`."""
    hadoop_path = _hadoop_fs_class(spark, "Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"Missing input: {path}")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(
            b"".join(iter(lambda: stream.readNBytes(_READ_CHUNK_BYTES), b""))
        )
    finally:
        stream.close()


def write_json_atomic(
    spark: SparkSession, path: str, document: dict, overwrite: bool = True
) -> None:
    """Write JSON to a hidden temporary file and rename it, so readers never see a partial write.

    If `overwrite` is false, the call fails when the file already exists, which detects concurrent writers.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = _hadoop_fs_class(spark, "Path")(
        hadoop_path.getParent(), f".{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(temp_path, False)
    try:
        content = json.dumps(document).encode()
        for offset in range(0, len(content), _READ_CHUNK_BYTES):
            stream.write(content[offset : offset + _READ_CHUNK_BYTES])
    finally:
        stream.close()
    rename_enum = _hadoop_fs_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE if overwrite else rename_enum.NONE
    file_context = _hadoop_fs_class(spark, "FileContext").getFileContext(
        hadoop_path.toUri(), fs.getConf()
    )
    file_context.rename(temp_path, hadoop_path, options)
