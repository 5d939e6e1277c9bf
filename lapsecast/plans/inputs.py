"""Jobs that read, cast and audit the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsecast.functions.text import slugify
from lapsecast.operators import input_quality
from lapsecast.operators.joins import join_lookup
from lapsecast.operators.profiles import join_profiles
from lapsecast.operators.transactions import to_transaction_legs
from lapsecast.settings import STUDY, Study
from lapsecast.sources.scratch import resolve_work_dir
from lapsecast.sources.tables import overwrite_table
from lapsecast.sources.wallet import WalletData


def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all transactions with the declared schema, replacing NaN amounts with null."""
    return WalletData(spark, data_dir).transactions()


def scan_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all end-of-day balances with the declared schema, replacing NaN balances with null."""
    return WalletData(spark, data_dir).balances()


def base_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts to build features for: the union of labelled and scoring accounts."""
    return WalletData(spark, data_dir).population()


def population_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the population to the cleaned profiles, keeping accounts without a profile."""
    data = WalletData(spark, data_dir)
    return join_profiles(data.population(), data.profiles())


def history_transactions(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Return the transactions in the history period, the only ones that features may use."""
    return (
        WalletData(spark, data_dir)
        .transactions()
        .filter(study.history.holds_time("trx_datetime"))
    )


def history_legs(spark: SparkSession, data_dir: str, study: Study = STUDY) -> DataFrame:
    """Split each transaction in the history period into a payer row and a payee row."""
    return to_transaction_legs(
        WalletData(spark, data_dir).transactions(), study.history
    )


def population_legs(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Filter `history_legs` to accounts in the population, regardless of the counterparty."""
    return join_lookup(
        history_legs(spark, data_dir, study),
        base_population(spark, data_dir),
        ["account_id"],
        "semi",
    )


def type_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct transaction type with its slug and row count, to help identify spelling variants."""
    transactions = (
        WalletData(spark, data_dir).transactions().filter(F.col("trx_type").isNotNull())
    )
    type_counts = transactions.groupBy("trx_type").agg(F.count("*").alias("txn_rows"))
    return type_counts.select(
        "trx_type", slugify(F.col("trx_type")).alias("slug"), "txn_rows"
    )


def ingest_text_transactions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    study: Study = STUDY,
) -> DataFrame:
    """Parse a text extract and return every row with its status.

    Rows in the history period are written to the `transactions` table. Rows without a valid timestamp
    are written to `quarantine` with their raw values. A rerun overwrites both tables.
    """
    output_dir = resolve_work_dir(spark, work_dir, "ingest")
    raw_df = WalletData(spark, data_dir).table("txn_text_feed")
    parsed_df = input_quality.parse_text_transactions(raw_df, study.history)
    typed_df = parsed_df.withColumns(
        {"trx_datetime": F.col("typed_datetime"), "trx_amt": F.col("typed_amt")}
    )
    overwrite_table(
        typed_df.filter("status = 'kept'").select(*raw_df.columns),
        f"{output_dir}/transactions",
    )
    overwrite_table(
        parsed_df.filter("status = 'bad_time'").select(*raw_df.columns),
        f"{output_dir}/quarantine",
    )
    return typed_df.select(*raw_df.columns, "status")


def input_quality_report(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Count the raw rows that the feature job would drop, miss or double-count, per table and data quality rule."""
    data = WalletData(spark, data_dir)
    population = data.population()
    transactions = data.table("wallet_txns")
    return (
        input_quality.audit_transactions(
            transactions, population, study.history, transactions.count()
        )
        .union(input_quality.audit_balances(data.balances(), population, study.history))
        .union(input_quality.audit_profiles(data.profiles(), population, study.history))
        .union(input_quality.audit_labels(data.labels(), data.scoring_accounts()))
    )


def population_coverage(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Report which input tables have records for each account in the population."""
    data = WalletData(spark, data_dir)
    return input_quality.compute_input_coverage(
        data.labels(),
        data.scoring_accounts(),
        data.profiles(),
        data.transactions(),
        data.balances(),
        study,
    )
