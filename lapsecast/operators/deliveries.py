"""Activity aggregates that depend on delivery date as well as event time, to handle late-arriving data."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsecast.functions.numbers import numeric_array_literal
from lapsecast.functions.text import sql_columns
from lapsecast.operators.joins import salt_hot_keys
from lapsecast.operators.transactions import to_transaction_legs
from lapsecast.session import aggregation_partition_count
from lapsecast.settings import SIDES, Period

DAY_KEY = ["account_id", "side", "activity_date"]


def _next_day_on_or_after(
    days: Iterable[date], period: Period, date_expr: str
) -> Column:
    """Look up the earliest of `days` on or after `date_expr` in an array literal. The date must be within `period`."""
    offsets = sorted((day - period.first).days for day in days)
    offset_lookup = numeric_array_literal(
        (offsets[bisect_left(offsets, n)] for n in range(period.days)), "int"
    )
    return F.date_add(
        F.lit(period.first),
        F.get(offset_lookup, F.expr(f"datediff({date_expr}, DATE'{period.first}')")),
    )


def build_point_in_time_features(
    population: DataFrame,
    transactions: DataFrame,
    cutoffs: Sequence[date],
    history_days: int,
) -> DataFrame:
    """Build core activity features as of each cutoff, using only the rows delivered by that date.

    A single scan covers all cutoffs. The date range is split into segments at every window boundary.
    Rows are pre-aggregated by account, segment and the first cutoff at which they are visible, and only
    those aggregates are replicated for later cutoffs.
    """
    cutoffs = sorted(set(cutoffs))
    lookbacks = {"7d": 7, "30d": 30, "total": history_days}
    period = Period(Period.ending(cutoffs[0], history_days).first, cutoffs[-1])
    boundaries = {
        cutoff - timedelta(days=days)
        for cutoff in cutoffs
        for days in (0, *lookbacks.values())
    }

    delivered_legs = to_transaction_legs(
        transactions.filter(F.col("file_date") <= period.last), period
    ).withColumns(
        {
            "stretch_end": _next_day_on_or_after(boundaries, period, "activity_date"),
            "seen_from": _next_day_on_or_after(
                cutoffs, period, "greatest(activity_date, file_date)"
            ),
        }
    )
    segments = delivered_legs.groupBy("account_id", "stretch_end", "seen_from").agg(
        *(
            F.expr(f"count(IF(side = '{side}', trx_amt, NULL)) AS {side}_count")
            for side in SIDES
        ),
        *(
            F.expr(f"sum(IF(side = '{side}', trx_amt, NULL)) AS {side}_sum")
            for side in SIDES
        ),
        F.expr(
            "bit_or(IF(side = 'out', shiftleft(1L, datediff(stretch_end, activity_date)), 0L)) AS paid_days"
        ),
        F.max("activity_date").alias("last_day"),
    )
    # A placeholder row per account guarantees a result at every cutoff and flags it as part of the population.
    placeholders = population.select("account_id", F.lit(True).alias("listed"))
    visible_segments = (
        segments.unionByName(placeholders, allowMissingColumns=True)
        .repartition("account_id")
        .withColumn("cutoff_date", F.explode(F.lit(cutoffs)))
        .withColumn("age", F.datediff("cutoff_date", "stretch_end"))
        .filter(f"listed OR cutoff_date >= seen_from AND age < {history_days}")
    )
    agg_exprs = {
        **{
            f"{s}_txn_count_{suffix}": f"sum(IF(age < {n}, {s}_count, 0))"
            for s in SIDES
            for suffix, n in lookbacks.items()
        },
        "out_active_days_30d": "BIGINT(bit_count(bit_or(IF(age < 30, shiftleft(paid_days, age), 0L))))",
        **{
            f"{side}_amt_sum_30d": f"coalesce(sum(IF(age < 30, {side}_sum, 0)), 0)"
            for side in SIDES
        },
        "days_silent": "datediff(cutoff_date, max(last_day))",
        "listed": "bool_or(listed)",
    }
    features = visible_segments.groupBy("cutoff_date", "account_id").agg(
        *sql_columns(agg_exprs)
    )
    return features.filter("listed").drop("listed")


def build_daily_activity(
    transactions: DataFrame, population: DataFrame, period: Period
) -> DataFrame:
    """Compute `aggregate_daily_totals` for a population of distinct accounts.

    An account has few rows per day, so partial aggregates would be larger than their input. Raw rows are therefore
    shuffled once for both the aggregation and the join. Hot accounts are salted by side and date to avoid skew.
    """
    legs = to_transaction_legs(transactions, period)
    salt_hash = F.xxhash64("side", "activity_date")
    num_partitions = aggregation_partition_count(
        legs.sparkSession, len(SIDES) * transactions.count()
    )
    legs, accounts, join_keys = salt_hot_keys(
        legs, population.select("account_id"), ["account_id"], salt_hash
    )
    totals = aggregate_daily_totals(
        legs.repartition(num_partitions, *join_keys), join_keys[1:]
    )
    return totals.join(
        accounts.repartition(num_partitions, *join_keys).hint("shuffle_hash"), join_keys
    ).drop(*join_keys[1:])


def aggregate_daily_totals(
    legs: DataFrame, extra_group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate transaction legs by account, side and day into totals that `add_daily_activity` can merge."""
    return legs.groupBy(*DAY_KEY, *extra_group_cols).agg(
        F.count("*").alias("txn_rows"),
        F.count("trx_amt").alias("txn_count"),
        F.coalesce(F.sum("trx_amt"), F.lit(0.0)).alias("amt_sum"),
        F.max("trx_amt").alias("amt_max"),
        F.max("trx_datetime").alias("last_txn_at"),
        F.max("file_date").alias("last_file_date"),
    )


def add_daily_activity(batches: DataFrame) -> DataFrame:
    return batches.groupBy(*DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in ("txn_rows", "txn_count", "amt_sum")),
        *(
            F.max(name).alias(name)
            for name in ("amt_max", "last_txn_at", "last_file_date")
        ),
    )
