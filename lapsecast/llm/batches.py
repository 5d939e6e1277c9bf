"""Helpers for processing text in size-bounded Arrow batches and materializing the results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsecast.llm.arrays import sizes_to_offsets, run_bounds, run_start_mask
from lapsecast.sources.scratch import staged, resolve_work_dir
from lapsecast.sources.tables import overwrite_table

# Intermediate arrays use roughly 30 times as much memory as the input text.
MAX_BATCH_BYTES = 1 << 20

_ROW_OVERHEAD_BYTES = 64

Materializer = Callable[[DataFrame], DataFrame]


def _byte_offsets(texts: pa.Array) -> np.ndarray:
    return sizes_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    )[:-1]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that `column` holds at most `max_bytes` plus one value. Values are never split."""
    for batch in batches:
        for start, end in run_bounds(_byte_offsets(batch[column]) // max_bytes):
            yield batch[start:end]
        # Workers are reused across tasks, and Arrow's pool would otherwise retain memory that later stages need.
        pa.default_memory_pool().release_unused()


def split_batches_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    column: str,
    max_bytes: int = MAX_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Like `split_batches`, but never splits a group. Rows must be sorted by numeric `keys`; callers must bound group size."""
    buffered: list[pa.RecordBatch] = []
    for chunk in split_batches(batches, column, max_bytes):
        last_group_start = np.flatnonzero(
            run_start_mask(*(chunk[key].to_numpy() for key in keys))
        )[-1]
        if last_group_start or (
            buffered and any(buffered[-1][key][-1] != chunk[key][0] for key in keys)
        ):
            yield pa.concat_batches([*buffered, chunk[:last_group_start]])
            buffered = []
        buffered.append(chunk[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def make_text_udf(
    func: Callable[..., pa.Array], schema: str, max_bytes: int = MAX_BATCH_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to size-bounded chunks of a text column and any additional columns."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), [str(i) for i in range(len(columns))])
        return pa.concat_arrays(
            [func(*chunk.columns) for chunk in split_batches([batch], "0", max_bytes)]
        )

    udf = F.arrow_udf(apply_in_chunks, schema)
    return lambda text, *extra_cols: udf(
        (F.col(text) if isinstance(text, str) else text).cast("string"), *extra_cols
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that filter pushdown cannot make Spark evaluate it twice."""
    return F.explode(F.array(expr))


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any existing columns with the same names."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, evaluate_once(struct_col))
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def to_valid_utf8(column: str = "text") -> Column:
    """Sanitize text for tokenization: replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new table in the shared work directory. The table is retained so that lazy results can read it."""
    return overwrite_table(df, resolve_work_dir(df.sparkSession, None, name))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(staged(spark, df))
