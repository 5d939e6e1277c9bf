"""Direct binary file I/O from tasks, on any file system that PyArrow supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from lapsecast.sources import files


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark resolves for it."""
    return files.resolve_hadoop_path(spark, path)[1].toString()


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified URI. Raises rather than overwriting a non-empty directory."""
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, path)
    if filesystem.exists(hadoop_path) and len(filesystem.listStatus(hadoop_path)):
        raise FileExistsError(f"The output folder is not empty: {path}")
    filesystem.mkdirs(hadoop_path)
    return hadoop_path.toString()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it, so a failed or duplicate task attempt never leaves partial output."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)
