"""Type parsing for text extracts and data quality audits of the raw inputs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsecast.functions.days import DayBitmap
from lapsecast.functions.numbers import is_missing
from lapsecast.functions.text import parse_amount, parse_timestamp
from lapsecast.operators.balances import filter_observed_balances
from lapsecast.operators.profiles import OPEN_DATE, clean_profiles
from lapsecast.operators.reshape import unpivot_variants
from lapsecast.operators.transactions import to_transaction_legs
from lapsecast.session import aggregation_partition_count, shuffle_partition_count
from lapsecast.settings import HORIZONS, SIDES, Period, Study

# Salt each payer's transactions into this many buckets so that a hot payer does not skew one task.
_SALTS_PER_PAYER = 32


def parse_text_transactions(raw_df: DataFrame, period: Period) -> DataFrame:
    """Add `typed_datetime`, `typed_amt` and `status` ('kept', 'outside_history' or 'bad_time')."""
    parsed = raw_df.withColumns(
        {
            "typed_datetime": parse_timestamp(F.trim("trx_datetime"), separators=" T"),
            "typed_amt": parse_amount(F.trim("trx_amt")),
        }
    )
    in_period = period.holds_time("typed_datetime")
    return parsed.withColumn(
        "status",
        F.when(in_period, "kept")
        .when(~in_period, "outside_history")
        .otherwise("bad_time"),
    )


def _rows_where(condition: Column) -> Column:
    return F.when(condition, F.col("rows"))


def _build_audit_report(
    table_name: str, groups: DataFrame, rule_counts: Mapping[str, Column]
) -> DataFrame:
    """Sum each rule's matches over `groups`, whose `rows` column holds the raw row count per group."""
    metrics = {"rows_total": F.col("rows"), **rule_counts}
    totals = groups.agg(
        *(
            F.coalesce(F.sum(count), F.lit(0)).alias(name)
            for name, count in metrics.items()
        )
    )
    report_rows = [
        {
            "table_name": table_name,
            "rule_name": rule,
            "rows_total": F.col("rows_total"),
            "rows_hit": F.col(rule),
        }
        for rule in rule_counts
    ]
    return unpivot_variants(totals, [], report_rows)


def _with_membership(accounts: DataFrame, population: DataFrame) -> DataFrame:
    return accounts.join(
        population.withColumn("listed", F.lit(True)), "account_id", "left"
    )


def _deduplicate_transactions(
    transactions: DataFrame, population: DataFrame, num_partitions: int
) -> DataFrame:
    """Return distinct transactions with `rows` and `late_rows` counts and `payer_listed` (true or null).

    Duplicates share a payer and salt, so one shuffle serves both deduplication and the population join.
    """
    dedup_cols = [name for name in transactions.columns if name != "file_date"]
    join_keys = ["src_account", "piece"]
    salted = transactions.select(
        *dedup_cols,
        F.pmod(F.hash(*dedup_cols), _SALTS_PER_PAYER).alias("piece"),
        (F.col("file_date") > F.col("trx_datetime").cast("date")).alias("late"),
    ).repartition(num_partitions, *join_keys)
    deduplicated = salted.groupBy(*dedup_cols, "piece").agg(
        F.count("*").alias("rows"), F.count_if("late").alias("late_rows")
    )
    payers = population.selectExpr(
        "account_id AS src_account",
        f"explode(sequence(0, {_SALTS_PER_PAYER - 1})) AS piece",
        "true AS payer_listed",
    )
    return deduplicated.join(
        payers.repartition(num_partitions, *join_keys).hint("shuffle_hash"),
        join_keys,
        "left",
    )


def audit_transactions(
    transactions: DataFrame,
    population: DataFrame,
    history: Period,
    size: int | None = None,
) -> DataFrame:
    """Audit the raw transactions table, in which NaN and null amounts are still distinct.

    The table is scanned once and shuffled once. If given, `size` (its row count) tunes the partition count.
    """
    spark = transactions.sparkSession
    num_partitions = max(
        shuffle_partition_count(spark),
        aggregation_partition_count(
            spark, max(size or 0, _SALTS_PER_PAYER * population.count())
        ),
    )
    deduplicated = _deduplicate_transactions(transactions, population, num_partitions)
    source = F.col("src_account")
    destination = F.col("dst_account")
    amount = F.col("trx_amt")
    rule_counts = {
        "null_account": _rows_where(source.isNull() | destination.isNull()),
        "null_time": _rows_where(F.col("trx_datetime").isNull()),
        "outside_history": _rows_where(~history.holds_time("trx_datetime")),
        "missing_amount": _rows_where(is_missing(amount)),
        "negative_amount": _rows_where(amount < 0),
        "late": F.col("late_rows"),
        "self_transfer": _rows_where(source == destination),
        "repeated": F.col("rows") - 1,
    }
    sum_exprs = (
        F.sum(count).alias(name)
        for name, count in {"rows": F.col("rows"), **rule_counts}.items()
    )
    # The payee matters only when the payer is not in the population, so all other rows collapse into one group.
    payee = F.when(F.col("payer_listed").isNull(), destination).alias("account_id")
    groups = _with_membership(
        deduplicated.groupBy("payer_listed", payee).agg(*sum_exprs), population
    )
    unmatched_count = _rows_where(
        F.col("payer_listed").isNull() & F.col("listed").isNull()
    )
    return _build_audit_report(
        "wallet_txns",
        groups,
        {rule: F.col(rule) for rule in rule_counts}
        | {"not_in_population": unmatched_count},
    )


def audit_balances(
    balances: DataFrame, population: DataFrame, history: Period
) -> DataFrame:
    # Count distinct dates with a bitmap, so each task shuffles one row per account and 64-day block, not one per day.
    account_stats = balances.groupBy(
        "account_id", F.expr("shiftright(unix_date(balance_date), 6)")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(~history.holds_date("balance_date")).alias("outside"),
        F.count_if(is_missing(F.col("available_balance"))).alias("missing"),
        F.expr(
            "bit_count(bit_or(shiftleft(1L, unix_date(balance_date) & 63))) AS dates"
        ),
    )
    rule_counts = {
        "outside_history": F.col("outside"),
        "missing_balance": F.col("missing"),
        "not_in_population": _rows_where(F.col("listed").isNull()),
        "repeated": F.col("rows") - F.col("dates"),
    }
    return _build_audit_report(
        "dayend_balance", _with_membership(account_stats, population), rule_counts
    )


def audit_profiles(
    profiles: DataFrame, population: DataFrame, history: Period
) -> DataFrame:
    rule_counts = {
        "invalid_open_date": _rows_where(F.col(OPEN_DATE).isNull()),
        "opened_after_cutoff": _rows_where(
            F.col(OPEN_DATE).cast("date") > history.last
        ),
        "not_in_population": _rows_where(F.col("listed").isNull()),
    }
    return _build_audit_report(
        "kyc",
        _with_membership(clean_profiles(profiles), population).withColumn(
            "rows", F.lit(1)
        ),
        rule_counts,
    )


def audit_labels(labels: DataFrame, scoring_accounts: DataFrame) -> DataFrame:
    rule_counts = {
        "also_in_test": _rows_where(F.col("listed")),
        "censored_early": _rows_where(
            (F.col("event_flag") == 0) & (F.col("duration_days") <= HORIZONS[-1])
        ),
    }
    return _build_audit_report(
        "train_labels",
        _with_membership(labels, scoring_accounts).withColumn("rows", F.lit(1)),
        rule_counts,
    )


def compute_input_coverage(
    labels: DataFrame,
    scoring_accounts: DataFrame,
    profiles: DataFrame,
    transactions: DataFrame,
    balances: DataFrame,
    study: Study,
) -> DataFrame:
    """Return input presence flags and record counts for each account in the population."""

    def flag_accounts(df: DataFrame, flag_col: str) -> DataFrame:
        return df.select("account_id", F.lit(True).alias(flag_col))

    day_bitmap = DayBitmap(study.history)
    transaction_counts = (
        to_transaction_legs(transactions, study.history)
        .groupBy("account_id")
        .agg(
            *(F.count_if(F.col("side") == side).alias(f"{side}_rows") for side in SIDES)
        )
    )
    balance_coverage = (
        filter_observed_balances(balances, study.history)
        .groupBy("account_id")
        .agg(*day_bitmap.collect("balance_date"))
        .select(
            "account_id",
            day_bitmap.count().alias("balance_dates"),
            (day_bitmap.count(study.window(1)) > 0).alias("has_cutoff_balance"),
        )
    )
    return (
        flag_accounts(labels, "in_train")
        .join(flag_accounts(scoring_accounts, "in_test"), "account_id", "full")
        .join(flag_accounts(profiles, "has_kyc"), "account_id", "left")
        .join(transaction_counts, "account_id", "left")
        .join(balance_coverage, "account_id", "left")
        .fillna(False)
        .fillna(0)
    )
