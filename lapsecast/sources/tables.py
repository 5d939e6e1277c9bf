"""Parquet sinks and small literal DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsecast.functions.text import quoted

# Tables this wide are feature tables, where dictionary encoding would double the write time for little gain.
_WIDE_TABLE_THRESHOLD = 40


def overwrite_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    spark: SparkSession | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `df` and read it back."""
    options = {
        "partitionOverwriteMode": "static",
        "parquet.enable.dictionary": len(df.columns) < _WIDE_TABLE_THRESHOLD,
    }
    df.write.options(**options).partitionBy(*partition_by).parquet(path, "overwrite")
    stored_df = (spark or df.sparkSession).read.schema(df.schema).parquet(path)
    return stored_df.selectExpr(*map(quoted, df.columns)) if partition_by else stored_df


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite only the partitions present in `df` and read the whole table back."""
    df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_col
    ).parquet(path, "overwrite")
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .selectExpr(*map(quoted, df.columns))
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, so it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
