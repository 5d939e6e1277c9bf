"""End-of-day balance features. Each row is one observation; missing days are not imputed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsecast.functions.text import sql_columns
from lapsecast.operators.joins import join_lookup
from lapsecast.operators.transactions import filter_to_population
from lapsecast.settings import Period, Study
from lapsecast.sources.scratch import materialize

# Added to day counts in denominators to avoid division by zero.
RATIO_EPSILON = 1e-6


def statistic_columns(suffix: str) -> list[str]:
    return [
        f"bal_{statistic}_{suffix}"
        for statistic in ("mean", "std", "min", "max", "days")
    ]


def balance_columns(study: Study) -> list[str]:
    window_cols = (
        name
        for n in study.windows
        for name in (*statistic_columns(f"{n}d"), f"zero_bal_days_{n}d")
    )
    return [*statistic_columns("total"), "bal_last", *window_cols]


def empty_day_ratio_exprs(study: Study) -> dict[str, str]:
    """Return SQL for each window's zero-balance day ratio, over zero-filled `build_balance_features` output."""
    return {
        f"zero_bal_ratio_{n}d": f"zero_bal_days_{n}d / (bal_days_{n}d + {RATIO_EPSILON}D)"
        for n in study.windows
    }


def filter_observed_balances(balances: DataFrame, period: Period) -> DataFrame:
    """Return the rows within the period that have a non-null balance."""
    return balances.filter(
        period.holds_date("balance_date") & F.col("available_balance").isNotNull()
    )


def _aggregate_window_segments(
    balances: DataFrame, study: Study, window_lengths: Sequence[int]
) -> DataFrame:
    """Compute partial aggregates per account and segment (`stretch`): the days a window adds to the next shorter one.

    Each balance then updates one narrow row instead of a set of statistics for every window containing it.
    """
    when_clauses = " ".join(
        f"WHEN balance_date >= DATE'{study.window(days).first}' THEN {days}"
        for days in window_lengths
    )
    balance = F.col("available_balance")
    return (
        filter_observed_balances(balances, study.history)
        .groupBy("account_id", F.expr(f"CASE {when_clauses} END AS stretch"))
        .agg(
            F.count("*").alias("rows"),
            F.sum(balance).alias("total"),
            F.var_pop(balance).alias("variance"),
            F.min(balance).alias("lowest"),
            F.max(balance).alias("highest"),
            F.count_if(balance <= 0).alias("empty"),
        )
    )


def build_balance_features(balances: DataFrame, study: Study) -> DataFrame:
    """Compute full-history and per-window statistics for each account with at least one balance.

    `bal_last` is the balance on the cutoff date; it is not forward-filled. Any balance at or
    below 0 counts as a zero-balance day.
    """
    segments = _aggregate_window_segments(
        balances, study, sorted({1, *study.lookbacks.values()})
    )
    # Centre on the mean of the latest segment, which is part of every non-empty window.
    # This keeps the standard deviation numerically stable for very large, nearly constant balances.
    mean = F.col("total") / F.col("rows")
    centred = segments.withColumn(
        "offset",
        mean - F.first(mean).over(Window.partitionBy("account_id").orderBy("stretch")),
    )

    def lookback_agg(days: int, agg_func: str, expr: str) -> str:
        return f"{agg_func}({expr}) FILTER (WHERE stretch <= {days})"

    agg_exprs = {"bal_last": lookback_agg(1, "max", "total / rows")}
    for suffix, days in study.lookbacks.items():
        row_count, total, zero_days, offset_sum = (
            lookback_agg(days, "sum", expr)
            for expr in ("rows", "total", "empty", "rows * offset")
        )
        min_balance = lookback_agg(days, "min", "lowest")
        max_balance = lookback_agg(days, "max", "highest")
        sum_squares = f"{lookback_agg(days, 'sum', 'rows * (variance + offset * offset)')} - pow({offset_sum}, 2) / {row_count}"
        agg_exprs |= {
            f"bal_mean_{suffix}": f"{total} / {row_count}",
            f"bal_std_{suffix}": f"IF({min_balance} < {max_balance}, sqrt(abs({sum_squares}) / ({row_count} - 1)), 0)",
            f"bal_min_{suffix}": min_balance,
            f"bal_max_{suffix}": max_balance,
            f"bal_days_{suffix}": row_count,
            f"zero_bal_days_{suffix}": zero_days,
        }
    return centred.groupBy("account_id").agg(
        *sql_columns({name: agg_exprs[name] for name in balance_columns(study)})
    )


def compute_range_and_trend(
    population: DataFrame, balances: DataFrame, period: Period
) -> DataFrame:
    """Compute each account's balance range, least-squares slope per day, and last known balance."""
    observed = filter_observed_balances(balances, period)
    balance = F.col("available_balance")
    day = F.col("balance_date")
    has_variation = (F.min(balance) < F.max(balance)) & (F.min(day) < F.max(day))
    trends = observed.groupBy("account_id").agg(
        F.count("*").alias("bal_rows"),
        (F.max(balance) - F.min(balance)).alias("bal_range"),
        F.when(
            has_variation, F.regr_slope(balance, F.datediff(day, F.lit(period.last)))
        ).alias("bal_slope"),
        F.max(day).alias("last_balance_date"),
        F.avg(F.when(day == period.last, balance)).alias("_closing"),
    )
    trends = materialize(filter_to_population(trends, population))

    # Most accounts have a balance on the last day, so only the rest need a second pass over the balances.
    stale_keys = trends.filter(F.col("_closing").isNull()).select(
        "account_id", F.col("last_balance_date").alias("balance_date")
    )
    latest_rows = join_lookup(
        observed, stale_keys, ["account_id", "balance_date"], "semi"
    )
    fallback_balances = latest_rows.groupBy("account_id").agg(
        F.avg(balance).alias("_earlier")
    )
    return (
        population.join(trends, "account_id", "left")
        .join(fallback_balances, "account_id", "left")
        .withColumn("last_known_balance", F.coalesce("_closing", "_earlier"))
        .drop("_closing", "_earlier")
        .fillna(0, ["bal_rows", "bal_range", "bal_slope"])
    )
