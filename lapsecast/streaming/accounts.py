"""Streaming jobs that maintain per-account tables. Restarting a job with the same `work_dir` resumes it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsecast.functions.days import DayBitmap
from lapsecast.operators import silence
from lapsecast.operators.transactions import to_transaction_legs, filter_to_population
from lapsecast.settings import STUDY, Period, Study
from lapsecast.sources.merged_table import MergedTable, newest
from lapsecast.sources.scratch import resolve_work_dir
from lapsecast.sources.wallet import WalletData
from lapsecast.streaming.runner import TriggerOptions, run_stream_to_table


def _aggregate_account_totals(transactions: DataFrame, period: Period) -> DataFrame:
    day_bitmap = DayBitmap(period)
    amount_aggs = {
        "amt_sum": F.sum,
        "amt_mean": F.avg,
        "amt_std": F.stddev_samp,
        "amt_max": F.max,
    }
    totals = (
        to_transaction_legs(transactions, period)
        .groupBy("account_id", "side")
        .agg(
            F.count("trx_amt").alias("txn_count"),
            *(
                F.coalesce(agg_func("trx_amt"), F.lit(0.0)).alias(name)
                for name, agg_func in amount_aggs.items()
            ),
            F.max("trx_datetime").alias("last_txn_at"),
            *day_bitmap.collect("activity_date"),
        )
    )
    return totals.select(
        "account_id",
        "side",
        "txn_count",
        *amount_aggs,
        day_bitmap.count().alias("active_days"),
        "last_txn_at",
    )


def stream_account_totals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    study: Study = STUDY,
    trigger: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain transaction totals and latest activity per account and side in the `account_totals` table.

    Spark's state store holds one fixed-size row per account and side, and changed rows are upserted.
    """
    data = WalletData(spark, data_dir)
    path = f"{resolve_work_dir(spark, work_dir, 'stream')}/account_totals"
    totals = _aggregate_account_totals(
        data.transaction_stream(trigger.max_bytes_per_batch), study.span
    )
    table = MergedTable(spark, path, totals.schema, newest("account_id", "side"))
    run_stream_to_table(
        table,
        totals,
        lambda batch_df: filter_to_population(batch_df, data.population()),
        trigger,
    )
    return table.read()


def stream_churn_status(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    study: Study = STUDY,
    trigger: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain each account's activity periods and their churn dates in the `activity_periods` table.

    The state is the account's set of active days. All its periods are recomputed when that set
    changes, so a late-arriving row can merge two periods and retract the churn date between them.
    """
    data = WalletData(spark, data_dir)
    path = f"{resolve_work_dir(spark, work_dir, 'stream')}/activity_periods"
    activity = silence.active_days(
        data.transaction_stream(trigger.max_bytes_per_batch), study.span
    )
    table = MergedTable(
        spark,
        path,
        silence.activity_periods(activity, study).schema,
        newest("account_id"),
    )

    def compute_activity_periods(batch_df: DataFrame) -> DataFrame:
        return silence.activity_periods(
            filter_to_population(batch_df, data.population()), study
        )

    run_stream_to_table(table, activity, compute_activity_periods, trigger)
    return table.read()


def _to_balance_state(balances: DataFrame) -> DataFrame:
    """Aggregate balances into per-account state that can be merged with later batches in any order."""
    balance = F.col("available_balance")
    balance_date = F.col("balance_date")
    daily_stats = (
        balances.filter(balance.isNotNull())
        .groupBy("account_id", balance_date)
        .agg(
            F.sum(balance).alias("day_sum"),
            F.count("*").alias("day_rows"),
            F.min(balance).alias("lowest"),
            F.max(balance).alias("highest"),
        )
    )
    return daily_stats.groupBy("account_id").agg(
        F.max(balance_date).alias("balance_date"),
        F.max_by("day_sum", balance_date).alias("day_sum"),
        F.max_by("day_rows", balance_date).alias("day_rows"),
        F.collect_list(F.when(F.col("lowest") <= 0, balance_date)).alias("empty_dates"),
        F.max(F.when(F.col("highest") > 0, balance_date)).alias("last_funded_on"),
    )


def _merge_balance_states(states: DataFrame) -> DataFrame:
    is_latest = F.col("balance_date") == F.max("balance_date").over(
        Window.partitionBy("account_id")
    )
    return (
        states.withColumn("is_latest", is_latest)
        .groupBy("account_id")
        .agg(
            *(F.max(name).alias(name) for name in ("balance_date", "last_funded_on")),
            *(
                F.sum(F.when(F.col("is_latest"), F.col(name))).alias(name)
                for name in ("day_sum", "day_rows")
            ),
            F.array_distinct(F.flatten(F.collect_list("empty_dates"))).alias(
                "empty_dates"
            ),
        )
    )


def stream_latest_balance(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trigger: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain each account's latest balance and days with a non-positive balance in the `latest_balance` table."""
    path = f"{resolve_work_dir(spark, work_dir, 'stream')}/latest_balance"
    balances = WalletData(spark, data_dir).balance_stream(trigger.max_bytes_per_batch)
    table = MergedTable(
        spark, path, _to_balance_state(balances).schema, _merge_balance_states
    )
    run_stream_to_table(table, balances, _to_balance_state, trigger)
    return table.read().selectExpr(
        "account_id",
        "balance_date",
        "day_sum / day_rows AS balance",
        "BIGINT(size(empty_dates)) AS empty_days",
        "last_funded_on",
    )
