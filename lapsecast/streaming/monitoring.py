"""Streaming jobs that monitor daily transaction volume and reactivation of accounts flagged as urgent."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsecast.functions.numbers import numeric_array_literal
from lapsecast.operators.joins import flag_possible_matches, join_lookup
from lapsecast.operators.retention import SegmentRules, with_segments
from lapsecast.operators.validation import filter_valid_scores
from lapsecast.session import aggregation_partition_count
from lapsecast.settings import MISSING, STUDY, Period, Study
from lapsecast.sources.merged_table import MergedTable
from lapsecast.sources.scratch import staged, resolve_work_dir
from lapsecast.sources.wallet import WalletData
from lapsecast.streaming.runner import TriggerOptions, run_stream

# There is no transaction ID, so rows that match on all of these columns are treated as duplicates.
_TRANSACTION_DEDUP_KEY = [
    "src_account",
    "dst_account",
    "trx_datetime",
    "trx_type",
    "trx_amt",
]
_FLAGGED_ACCOUNT_KEY = ["run_date", "account_id"]


def _partition_by_day(df: DataFrame, counts_by_day: Mapping[date, int]) -> DataFrame:
    """Repartition rows evenly by a `task` ID, colocating duplicates and limiting the dates each task writes."""
    period = Period(min(counts_by_day), max(counts_by_day))
    total_rows = sum(counts_by_day.values())
    counts = [
        counts_by_day.get(period.first + timedelta(days=n), 0)
        for n in range(period.days)
    ]
    day_index = F.datediff(F.col("trx_datetime").cast("date"), F.lit(period.first))
    offset, count = (
        F.get(numeric_array_literal(values, "bigint"), day_index)
        for values in (accumulate(counts, initial=0), counts)
    )
    position = offset + F.pmod(F.xxhash64(*_TRANSACTION_DEDUP_KEY), count)
    num_partitions = aggregation_partition_count(df.sparkSession, total_rows)
    return df.withColumn(
        "task", (position * num_partitions / total_rows).cast("int")
    ).repartitionById(num_partitions, "task")


def _deduplicate_arrivals(
    batch_df: DataFrame, seen_df: DataFrame, counts_by_day: Mapping[date, int]
) -> DataFrame:
    """Deduplicate a batch, counting each transaction's `rows` and flagging its `first` and first `punctual` arrival.

    `seen_df` holds earlier records for the same dates. Only those that may match the batch are shuffled.
    """
    candidates_df = flag_possible_matches(
        seen_df, batch_df.select(_TRANSACTION_DEDUP_KEY), "recurs"
    ).filter("recurs")
    combined_df = batch_df.withColumn("is_new", F.lit(True)).union(
        candidates_df.select(*batch_df.columns, F.lit(False))
    )
    deduplicated_df = (
        _partition_by_day(combined_df, counts_by_day)
        .groupBy("task", *_TRANSACTION_DEDUP_KEY)
        .agg(
            F.count_if("is_new").alias("rows"),
            F.bool_and("is_new").alias("first"),
            F.expr(
                "bool_or(punctual) AND NOT bool_or(punctual AND NOT is_new) AS punctual"
            ),
        )
    )
    return deduplicated_df.filter(F.col("rows") > 0).drop("task")


def _compute_volume_deltas(arrivals_df: DataFrame) -> DataFrame:
    """Compute volume deltas per day and type. An on-time duplicate retracts a transaction's earlier late count."""
    grouped = arrivals_df.groupBy(
        F.col("trx_datetime").cast("date").alias("activity_date"),
        F.coalesce("trx_type", F.lit(MISSING)).alias("trx_type"),
    )
    row_count = F.sum("rows")
    new_count = F.count_if("first")
    on_time_count = F.count_if("punctual")
    return grouped.agg(
        new_count.alias("txns"),
        (row_count - new_count).alias("repeats"),
        (new_count - on_time_count).alias("late_txns"),
        F.expr("coalesce(sum(IF(first, trx_amt, NULL)), 0) AS amt_sum"),
    )


def _merge_volume_deltas(deltas_df: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in ("txns", "repeats", "late_txns", "amt_sum")
    )
    return deltas_df.groupBy("activity_date", "trx_type").agg(*sums)


def stream_daily_type_volume(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    study: Study = STUDY,
    trigger: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain deduplicated transaction volume per day and type in the `daily_volume` table.

    Duplicates can arrive at any time, so the `sightings` table stores every transaction in the study's span.
    Each batch scans only the date partitions it has rows for and appends only its own transactions.
    """
    output_dir = resolve_work_dir(spark, work_dir, "stream")
    source_df = WalletData(spark, data_dir).transaction_stream(
        trigger.max_bytes_per_batch
    )
    stream_df = source_df.filter(study.span.holds_time("trx_datetime")).selectExpr(
        *_TRANSACTION_DEDUP_KEY,
        "(file_date > DATE(trx_datetime)) IS NOT TRUE AS punctual",
    )
    template_df = stream_df.selectExpr(
        "*", "true AS first", "0L AS rows", "0L AS batch"
    )
    seen_table = MergedTable(
        spark,
        f"{output_dir}/sightings",
        template_df.schema,
        partition="DATE(trx_datetime)",
    )
    volume_table = MergedTable(
        spark,
        f"{output_dir}/daily_volume",
        _compute_volume_deltas(template_df).schema,
        _merge_volume_deltas,
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        """Write `sightings`, then derive volumes from it, so a failure between the two writes loses no data."""
        counts_by_day = dict(
            batch_df.groupBy(F.col("trx_datetime").cast("date")).count().collect()
        )
        if days := [str(day) for day in counts_by_day]:
            arrivals_df = _deduplicate_arrivals(
                batch_df, seen_table.read(days), counts_by_day
            )
            seen_table.apply(
                batch_id,
                arrivals_df.withColumn("batch", F.lit(batch_id).cast("bigint")),
            )
            volume_table.apply(
                batch_id,
                _compute_volume_deltas(
                    seen_table.read(days).filter(F.col("batch") == batch_id)
                ),
            )

    run_stream(stream_df, apply_batch, f"{volume_table.path}/checkpoint", trigger)
    return volume_table.read()


def _merge_payment_deltas(deltas_df: DataFrame) -> DataFrame:
    return deltas_df.groupBy(_FLAGGED_ACCOUNT_KEY).agg(
        F.sum("payments").alias("payments"),
        F.min("first_payment_at").alias("first_payment_at"),
    )


def stream_urgent_account_returns(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    days: int = 30,
    rules: SegmentRules = SegmentRules(),
    trigger: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain the `urgent_returns` table of payments made by urgent accounts within `days` days of being flagged.

    Score files are reloaded after every batch. Newly flagged accounts are first backfilled from
    the files the stream has already consumed, then updated incrementally like the others.
    """
    data = WalletData(spark, data_dir)
    output_dir = resolve_work_dir(spark, work_dir, "stream")

    def read_flagged_accounts() -> DataFrame:
        urgent_df = with_segments(
            filter_valid_scores(data.score_files()), rules
        ).filter(F.col("segment") == "urgent")
        return urgent_df.selectExpr(
            *_FLAGGED_ACCOUNT_KEY,
            "0L AS payments",
            "CAST(NULL AS timestamp_ntz) AS first_payment_at",
        )

    def to_payments(transactions_df: DataFrame) -> DataFrame:
        payment_exprs = (
            "src_account AS account_id",
            "1L AS payments",
            "trx_datetime AS first_payment_at",
        )
        return transactions_df.select(
            *map(F.expr, payment_exprs), data.transaction_file().alias("file")
        )

    def aggregate_flagged_payments(
        payments_df: DataFrame, flagged_df: DataFrame
    ) -> DataFrame:
        matched_df = join_lookup(
            payments_df.drop("file"),
            flagged_df.select(_FLAGGED_ACCOUNT_KEY),
            ["account_id"],
        )
        return _merge_payment_deltas(
            matched_df.filter(
                f"datediff(DATE(first_payment_at), run_date) BETWEEN 1 AND {days}"
            )
        )

    stream_df = to_payments(data.transaction_stream(trigger.max_bytes_per_batch))
    returns_table = MergedTable(
        spark,
        f"{output_dir}/urgent_returns",
        read_flagged_accounts().schema,
        _merge_payment_deltas,
    )
    consumed_files = MergedTable(
        spark, f"{output_dir}/consumed_files", stream_df.select("file").schema
    )

    def backfill_new_flags() -> None:
        """Backfill newly flagged accounts. Both tables must be at the same batch to count each file exactly once."""
        with staged(
            spark,
            read_flagged_accounts().join(
                returns_table.read(), _FLAGGED_ACCOUNT_KEY, "anti"
            ),
        ) as new_flags_df:
            period = Period(
                *new_flags_df.agg(
                    F.min("run_date"), F.date_add(F.max("run_date"), days)
                ).first()
            )
            if period.first is None:
                return
            payments_df = to_payments(
                data.transactions().filter(period.holds_time("trx_datetime"))
            )
            backfill_df = aggregate_flagged_payments(
                join_lookup(payments_df, consumed_files.read(), ["file"], "semi"),
                new_flags_df,
            )
            returns_table.apply(
                f"flags {len(returns_table.batch_names)}",
                _merge_payment_deltas(new_flags_df.union(backfill_df)),
            )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        consumed_files.apply(batch_id, batch_df.select("file").distinct())
        returns_table.apply(
            batch_id, aggregate_flagged_payments(batch_df, returns_table.read())
        )
        backfill_new_flags()

    run_stream(stream_df, apply_batch, f"{returns_table.path}/checkpoint", trigger)
    backfill_new_flags()
    return returns_table.read(keys=read_flagged_accounts().select(_FLAGGED_ACCOUNT_KEY))
