"""Batch and streaming readers for the tables in a wallet data directory."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsecast.sources import files, schemas
from lapsecast.sources.csv_files import read_csv

# Relative path of each table in the export layout.
_EXPORT_PATHS = {
    "wallet_txns": "transactions",
    "dayend_balance": "dayend_balance",
    "train_labels": "train_labels.csv",
    "test_accounts": "test.csv",
}

SCORING_INPUTS = (
    "wallet_txns",
    "dayend_balance",
    "kyc",
    "train_labels",
    "test_accounts",
)


def _nan_as_null(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, F.nanvl(column, F.lit(None)))


class WalletData:
    """Reader for a data directory in either the warehouse or the export layout.

    A *warehouse* has one Parquet file or directory `NAME.parquet` per table, with the declared
    schemas. An *export* has `transactions/*.parquet`, `dayend_balance/*.parquet`, `kyc.parquet`,
    `train_labels.csv` and `test.csv`; its column names and types are coerced on read.

    If `with_later` is set, batch reads of a warehouse table also include `later_NAME.parquet` when it exists.
    """

    def __init__(self, spark: SparkSession, folder: str, with_later: bool = False):
        self.spark, self._with_later = spark, with_later
        self.folder = str(folder).rstrip("/")
        is_export = files.is_directory(
            spark, f"{self.folder}/{_EXPORT_PATHS['wallet_txns']}"
        )
        self._exported = _EXPORT_PATHS if is_export else {}

    def path(self, table: str) -> str:
        return f"{self.folder}/{self._exported.get(table, f'{table}.parquet')}"

    def require(self, *tables: str) -> None:
        """Fail fast if any input table is missing, listing all missing paths."""
        if missing_paths := [
            self.path(table)
            for table in tables
            if not files.exists(self.spark, self.path(table))
        ]:
            raise FileNotFoundError(f"Missing input: {', '.join(missing_paths)}")

    def table(self, table: str) -> DataFrame:
        """Read a table with its declared schema, without cleaning its values."""
        if table in self._exported:
            return schemas.conform_to_schema(self._read_export(table), table)
        later_path = f"{self.folder}/later_{table}.parquet"
        extra_paths = (
            [later_path]
            if self._with_later and files.exists(self.spark, later_path)
            else []
        )
        return self.spark.read.schema(schemas.schema_ddl(table)).parquet(
            self.path(table), *extra_paths
        )

    def _read_export(self, table: str) -> DataFrame:
        path = self.path(table)
        if path.endswith(".csv"):
            return read_csv(self.spark, path)
        return self.spark.read.parquet(path, pathGlobFilter="*.parquet")

    def _stream(self, table: str, max_bytes_per_batch: int) -> DataFrame:
        reader = self.spark.readStream.option("maxBytesPerTrigger", max_bytes_per_batch)
        path = self.path(table)
        if table in self._exported:
            stream_df = reader.schema(self._read_export(table).schema).parquet(
                path, pathGlobFilter="*.parquet"
            )
            return schemas.conform_to_schema(stream_df, table)
        self.require(table)
        if not files.is_directory(self.spark, path):
            # The streaming file source only accepts directories and globs, so pass a single file as a glob.
            path = re.sub(r"[^/]+$", r"{\g<0>}", path)
        return reader.schema(schemas.schema_ddl(table)).parquet(path)

    def transactions(self) -> DataFrame:
        return _nan_as_null(self.table("wallet_txns"), "trx_amt")

    def transaction_stream(self, max_bytes_per_batch: int) -> DataFrame:
        return _nan_as_null(self._stream("wallet_txns", max_bytes_per_batch), "trx_amt")

    def transaction_file(self, path_col: str = "_metadata.file_path") -> Column:
        """Return each transaction's source file path relative to the table, for batch or streaming reads."""
        table_pattern = re.escape(self.path("wallet_txns").removeprefix(self.folder))
        return F.regexp_replace(path_col, f"^.*{table_pattern}(/|$)", "")

    def balances(self) -> DataFrame:
        return _nan_as_null(self.table("dayend_balance"), "available_balance")

    def balance_stream(self, max_bytes_per_batch: int) -> DataFrame:
        return _nan_as_null(
            self._stream("dayend_balance", max_bytes_per_batch), "available_balance"
        )

    def profiles(self) -> DataFrame:
        """Read the KYC table. The schema is inferred because all columns except the account ID are optional."""
        raw_df = self.spark.read.parquet(self.path("kyc"))
        renamed_df = raw_df.toDF(*(name.lower() for name in raw_df.columns))
        return renamed_df.withColumn("account_id", F.col("account_id").cast("string"))

    def labels(self) -> DataFrame:
        return self.table("train_labels")

    def scoring_accounts(self) -> DataFrame:
        return self.table("test_accounts")

    def population(self) -> DataFrame:
        """Return the distinct account IDs across the labelled and scoring sets."""
        return (
            self.labels().select("account_id").union(self.scoring_accounts()).distinct()
        )

    def _model_outputs(self, table: str) -> DataFrame:
        columns = schemas.TABLE_SCHEMAS[table].items()
        return self.table(table).selectExpr(
            *(f"DOUBLE({c}) AS {c}" if dtype == "float" else c for c, dtype in columns)
        )

    def oof_predictions(self) -> DataFrame:
        """Read stored out-of-fold predictions in double precision, one row per account."""
        return self._model_outputs("prior_oof_scores")

    def labelled_predictions(self) -> DataFrame:
        return self.oof_predictions().join(self.labels(), "account_id")

    def fold_predictions(self) -> DataFrame:
        """Read stored predictions for the scoring accounts, one row per account and fold model."""
        return self._model_outputs("prior_test_scores")

    def score_files(self) -> DataFrame:
        """Read unvalidated rows from submitted score files. `run_date` identifies each file."""
        return self.table("submitted_scores")
