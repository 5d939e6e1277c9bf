"""Read and write label, account and score CSV files with uppercase headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsecast.settings import SCORE_COLUMNS
from lapsecast.sources import files

SCORE_HEADER = (
    "ACCOUNT_ID",
    "RISK_SCORE",
    "SURV_PROB_30D",
    "SURV_PROB_60D",
    "SURV_PROB_90D",
)

# Use standard quoting. Preserve leading and trailing whitespace because account IDs are matched exactly.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class HeaderError(ValueError):
    """Raised when a CSV header does not match the expected columns."""


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a directory of CSV part files with headers. `single_file` writes one part file from a single task."""
    renamed_df = df.toDF(*(name.upper() for name in df.columns))
    (renamed_df.repartition(1) if single_file else renamed_df).write.options(
        **_CSV_OPTIONS
    ).csv(path, "overwrite")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as string columns. All part files must have the same header.

    A single file is split across tasks at line boundaries. Part files are read whole, which also
    allows newlines in quoted fields.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"Missing input: {path}")
    options = {"enforceSchema": False, "multiLine": files.is_directory(spark, path)}
    # Use a null marker that never occurs in an ID, so quoted empty strings stay distinct from missing values.
    return spark.read.options(**_CSV_OPTIONS, **options, nullValue="\0").csv(path)


def write_score_file(
    scores_df: DataFrame, path: str, single_file: bool = False
) -> None:
    write_csv(scores_df.select("account_id", *SCORE_COLUMNS), path, single_file)


def read_score_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a score file, requiring an exact header match. Non-numeric scores become null."""
    raw_df = read_csv(spark, path)
    if tuple(raw_df.columns) != SCORE_HEADER:
        raise HeaderError(
            f"{path} has the header {','.join(raw_df.columns)}, not {','.join(SCORE_HEADER)}"
        )
    score_cols = (
        F.col(name.upper()).try_cast("double").alias(name) for name in SCORE_COLUMNS
    )
    return raw_df.select(F.col("ACCOUNT_ID").alias("account_id"), *score_cols)
