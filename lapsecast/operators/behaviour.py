"""Wallet usage metrics that are not part of the feature table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsecast.functions.days import DayBitmap
from lapsecast.functions.text import slugify, sql_columns
from lapsecast.operators.joins import join_lookup
from lapsecast.operators.ordering import ROWS_PER_TASK, exact_quantiles_skewed
from lapsecast.operators.transactions import to_transaction_legs
from lapsecast.settings import SIDES, Period, Study
from lapsecast.sources.scratch import materialize
from lapsecast.sources.tables import create_literal_df

# The slugs of the wallet's main products.
MAIN_TYPES = ("p2p", "merchant_payment", "bill_payment", "cash_in", "cash_out")

_ACCOUNT_SIDE_KEY = ["account_id", "side"]


def compute_type_shares(
    legs: DataFrame, slugs: Sequence[str] = MAIN_TYPES
) -> DataFrame:
    """Compute each product's share of transactions with a non-null amount, per account and side."""
    type_counts = (
        legs.filter(F.col("trx_amt").isNotNull())
        .groupBy(*_ACCOUNT_SIDE_KEY, "trx_type")
        .count()
    )
    with_slug = type_counts.withColumn("slug", slugify(F.col("trx_type")))
    product = F.when(F.col("slug").isin(*slugs), F.col("slug")).otherwise("other")
    share_exprs = {
        f"share_{name}": f"sum(IF(product = '{name}', count, 0)) / sum(count)"
        for name in (*slugs, "other")
    }
    grouped = with_slug.withColumn("product", product).groupBy(*_ACCOUNT_SIDE_KEY)
    return grouped.agg(F.sum("count").alias("txn_count"), *sql_columns(share_exprs))


def compute_intensity(
    population: DataFrame,
    transactions: DataFrame,
    period: Period,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute the exact median amount and transactions per active day for each account and side."""
    legs = to_transaction_legs(transactions, period)
    day_bitmap = DayBitmap(period)
    aggregated = legs.groupBy(*_ACCOUNT_SIDE_KEY).agg(
        F.count("trx_amt").alias("txn_count"), *day_bitmap.collect("activity_date")
    )
    totals = aggregated.select(
        *_ACCOUNT_SIDE_KEY, "txn_count", day_bitmap.count().alias("active_days")
    )
    account_sides = population.withColumn("side", F.explode(F.lit(list(SIDES))))
    counts = materialize(account_sides.join(totals, _ACCOUNT_SIDE_KEY, "left"))
    amounts = join_lookup(
        legs.select(*_ACCOUNT_SIDE_KEY, "trx_amt").dropna(),
        population,
        ["account_id"],
        "semi",
    )
    group_sizes = counts.withColumnRenamed("txn_count", "size")
    medians = exact_quantiles_skewed(
        amounts,
        _ACCOUNT_SIDE_KEY,
        "trx_amt",
        {"amt_median": 0.5},
        group_sizes,
        rows_per_task,
    )
    joined = counts.join(medians, _ACCOUNT_SIDE_KEY, "left")
    return joined.withColumn(
        "txns_per_active_day", F.try_divide("txn_count", "active_days")
    ).fillna(0)


def estimate_amount_quantiles(
    legs: DataFrame, probabilities: Mapping[str, float], accuracy: int = 1000
) -> DataFrame:
    """Estimate quantiles per account and side using a mergeable sketch, with rank error at most 1 / `accuracy`."""
    approx_quantiles = (
        legs.filter(F.col("trx_amt").isNotNull())
        .groupBy(*_ACCOUNT_SIDE_KEY)
        .agg(
            F.count("*").alias("txn_count"),
            F.percentile_approx(
                "trx_amt", list(probabilities.values()), accuracy
            ).alias("found"),
        )
    )
    return approx_quantiles.select(
        *_ACCOUNT_SIDE_KEY,
        "txn_count",
        *(F.col("found")[i].alias(name) for i, name in enumerate(probabilities)),
    )


def compute_weekly_trend(
    population: DataFrame, transactions: DataFrame, study: Study
) -> DataFrame:
    """Compute each account's transaction count trend over the full weeks ending on the cutoff date."""
    num_weeks = study.history_days // 7
    period = study.window(7 * num_weeks)
    week = F.expr(f"datediff(activity_date, DATE'{period.first}') DIV 7")
    counts_per_week = F.array(
        *(F.count_if(F.col("week") == i) for i in range(num_weeks))
    )
    weekly = (
        to_transaction_legs(transactions, period)
        .withColumn("week", week)
        .groupBy("account_id")
        .agg(counts_per_week.alias("counts"))
    )
    counts = F.coalesce("counts", F.array_repeat(F.lit(0).cast("long"), num_weeks))

    offsets = [week - (num_weeks - 1) / 2 for week in range(num_weeks)]
    slope_numerator = " + ".join(
        f"{offset}D * counts[{week}]" for week, offset in enumerate(offsets)
    )
    decline_streak_clauses = " ".join(
        f"WHEN counts[{num_weeks - 1 - n}] >= counts[{num_weeks - 2 - n}] THEN {n}"
        for n in range(num_weeks - 1)
    )
    return (
        population.join(weekly, "account_id", "left")
        .withColumn("counts", counts)
        .selectExpr(
            "account_id",
            "size(array_remove(counts, 0L)) AS active_weeks",
            "INT(array_position(counts, nullif(array_max(counts), 0))) AS peak_week",
            f"({slope_numerator}) / {sum(offset**2 for offset in offsets)}D AS weekly_slope",
            f"CASE {decline_streak_clauses} ELSE {num_weeks - 1} END AS falling_weeks",
        )
    )


def estimate_active_accounts(
    transactions: DataFrame,
    report_period: Period,
    windows: Sequence[int],
    precision: int = 14,
) -> DataFrame:
    """Return the exact row count and approximate distinct account count per report date and trailing window.

    Each day is reduced to a HyperLogLog sketch of 2**`precision` registers, and windows are
    unions of daily sketches, so no account id is ever shuffled.
    """
    scan_period = Period(
        report_period.first - timedelta(days=max(windows) - 1), report_period.last
    )
    # Hash first so that an empty-string id is counted; a string sketch would skip it.
    payer_sketch, payee_sketch = (
        F.hll_sketch_agg(F.when(F.col(name).isNotNull(), F.xxhash64(name)), precision)
        for name in ("src_account", "dst_account")
    )
    daily_sketches = (
        transactions.filter(scan_period.holds_time("trx_datetime"))
        .groupBy(F.col("trx_datetime").cast("date").alias("day"))
        .agg(
            F.count("*").alias("txn_rows"),
            F.hll_union(payer_sketch, payee_sketch).alias("sketch"),
        )
    )
    date_windows = (
        (report_period.first + timedelta(days=n), days)
        for n in range(report_period.days)
        for days in windows
    )
    calendar = create_literal_df(
        transactions.sparkSession, date_windows, "as_of_date date, window_days int"
    ).withColumn(
        "day",
        F.expr("explode(sequence(date_sub(as_of_date, window_days - 1), as_of_date))"),
    )
    return (
        calendar.join(daily_sketches, "day", "left")
        .groupBy("as_of_date", "window_days")
        .agg(
            F.coalesce(F.sum("txn_rows"), F.lit(0)).alias("txn_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_accounts"),
        )
    )
