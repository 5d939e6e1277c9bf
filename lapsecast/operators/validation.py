"""Validation, repair and profiling of score files. `run_date` identifies each file within a table."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsecast.functions.numbers import finite_or_null, is_missing
from lapsecast.functions.survival import enforce_monotonic_survival
from lapsecast.operators.joins import join_without_broadcast, join_lookup
from lapsecast.operators.ordering import exact_quantiles
from lapsecast.operators.reshape import unpivot_variants
from lapsecast.settings import HORIZONS, SCORE_COLUMNS, SURVIVAL_COLUMNS

_SCORE_KEY = ["run_date", "account_id"]


class ValidationError(ValueError):
    """Raised when a score file fails validation and must not be released."""


def _any_missing(columns: tuple[str, ...]) -> Column:
    return reduce(or_, (is_missing(F.col(name)) for name in columns))


def _row_checks() -> dict[str, dict[str, Column]]:
    """Return the named row-level checks, grouped by violation type. Missing scores fail only the first check."""
    risk, *survival_probs = (F.nanvl(name, F.lit(None)) for name in SCORE_COLUMNS)
    horizon_probs = list(zip(HORIZONS, survival_probs))
    return {
        "missing_score": {"missing_scores": _any_missing(SCORE_COLUMNS)},
        "negative_risk": {"risk_range": risk < 0},
        "prob_range": {
            f"prob_{horizon}_range": ~prob.between(0, 1)
            for horizon, prob in horizon_probs
        },
        "prob_order": {
            f"order_{horizon}_{next_horizon}": next_prob > prob
            for (horizon, prob), (next_horizon, next_prob) in pairwise(horizon_probs)
        },
    }


def first_score_violation() -> Column:
    """Return the first violation type in a row's scores, or null if they are valid."""
    return F.coalesce(
        *(
            F.when(reduce(or_, checks.values()), violation)
            for violation, checks in _row_checks().items()
        )
    )


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return the rows with valid scores and a non-null account id that is unique within its file."""
    grouped = scores.filter(F.col("account_id").isNotNull()).groupBy(*_SCORE_KEY)
    aggregated = grouped.agg(
        F.count("*").alias("_rows"),
        *(F.max(name).alias(name) for name in SCORE_COLUMNS),
    )
    return aggregated.filter(
        (F.col("_rows") == 1) & first_score_violation().isNull()
    ).drop("_rows")


def check_scores(
    scores: DataFrame, scoring_accounts: DataFrame, run_dates: DataFrame | None = None
) -> DataFrame:
    """Report the violation count and pass/fail status per file and check.

    `run_dates` lists the files to report on, so that empty files also fail.
    """
    expected_row_count, expected_id_count = scoring_accounts.agg(
        F.count("*"), F.count_distinct("account_id")
    ).first()
    checks = {
        name: condition
        for group in _row_checks().values()
        for name, condition in group.items()
    }
    id_counts = scores.groupBy(*_SCORE_KEY).agg(
        F.count("*").alias("rows"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )
    known_ids = scoring_accounts.select(
        "account_id", F.lit(True).alias("known")
    ).distinct()
    totals = (
        join_without_broadcast(id_counts, known_ids, "left")
        .groupBy("run_date")
        .agg(
            F.expr("sum(rows) AS rows"),
            F.expr("sum(IF(account_id IS NULL, 0, rows - 1)) AS repeated_ids"),
            F.expr("count(known) AS known_ids"),
            F.expr("sum(IF(known, 0, rows)) AS unknown_ids"),
            *(F.sum(name).alias(name) for name in checks),
        )
    )
    if run_dates is not None:
        totals = run_dates.join(totals, "run_date", "left").fillna(0)
    violations = {
        "row_count": F.abs(F.col("rows") - expected_row_count),
        "missing_ids": expected_id_count - F.col("known_ids"),
        **{name: F.col(name) for name in ("repeated_ids", "unknown_ids", *checks)},
    }
    report = unpivot_variants(
        totals,
        ["run_date"],
        [
            {"check_name": name, "violations": count}
            for name, count in violations.items()
        ],
    )
    return report.withColumn("passed", F.col("violations") == 0)


def require_checks_passed(report: DataFrame, max_reported: int = 50) -> None:
    """Raise `ValidationError` if any check in a `check_scores` report failed."""
    if (
        failed := report.filter(~F.col("passed"))
        .orderBy("run_date", "check_name")
        .take(max_reported)
    ):
        raise ValidationError(
            "; ".join(
                f"{row.run_date} {row.check_name}: {row.violations} violations"
                for row in failed
            )
        )


def with_rejection_reason(scores: DataFrame, scoring_accounts: DataFrame) -> DataFrame:
    """Add `reason`: the first violation that blocks a row from release, or null for a valid row."""
    known_ids = scoring_accounts.select(
        "account_id", F.lit(True).alias("known")
    ).distinct()
    id_counts = (
        scores.filter(F.col("account_id").isNotNull())
        .groupBy(*_SCORE_KEY)
        .count()
        .join(known_ids, "account_id", "left")
    )
    id_violation = F.expr(
        "CASE WHEN known IS NULL THEN 'unknown_id' WHEN count > 1 THEN 'repeated_id' END"
    )
    invalid_ids = id_counts.select(*_SCORE_KEY, id_violation.alias("_id_fault")).filter(
        F.col("_id_fault").isNotNull()
    )
    reason = F.coalesce(
        F.when(F.col("account_id").isNull(), "null_id"),
        "_id_fault",
        first_score_violation(),
    )
    return join_lookup(scores, invalid_ids, _SCORE_KEY, "left").select(
        *_SCORE_KEY, *SCORE_COLUMNS, reason.alias("reason")
    )


def repair_curves(scores: DataFrame) -> DataFrame:
    """Clip each complete survival curve to [0, 1], make it non-increasing, and record the outcome in `status`."""
    is_incomplete = _any_missing(SURVIVAL_COLUMNS)
    repaired = dict(
        zip(
            SURVIVAL_COLUMNS,
            enforce_monotonic_survival([F.col(name) for name in SURVIVAL_COLUMNS]),
        )
    )
    is_changed = reduce(or_, (prob != F.col(name) for name, prob in repaired.items()))
    status = (
        F.when(is_incomplete, "incomplete")
        .when(is_changed, "repaired")
        .otherwise("unchanged")
    )
    return scores.withColumns(
        {name: F.when(~is_incomplete, prob) for name, prob in repaired.items()}
        | {"status": status}
    )


def profile_scores(scores: DataFrame) -> DataFrame:
    """Compute row counts and exact summary statistics of the finite values, per file and score."""
    keys = ["run_date", "score_name"]
    values = unpivot_variants(
        scores,
        ["run_date"],
        [
            {"score_name": name, "value": finite_or_null(F.col(name))}
            for name in SCORE_COLUMNS
        ],
    )
    counts = scores.groupBy("run_date").agg(
        F.count("*").alias("rows_total"),
        (F.count("account_id") - F.count_distinct("account_id")).alias("repeated_ids"),
    )
    stats = values.groupBy(*keys).agg(
        F.count_if(F.col("value").isNull()).alias("missing_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
    )
    quartiles = exact_quantiles(
        values.filter(F.col("value").isNotNull()),
        keys,
        "value",
        {"q25": 0.25, "q50": 0.5, "q75": 0.75},
    )
    return counts.join(stats, "run_date").join(quartiles, keys, "left")
