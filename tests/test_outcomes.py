"""Tests for evaluating published scores against observed churn and calibrating probabilities on past outcomes."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from lapsecast.plans import retention
from lapsecast.plans.outcomes import calibrated_score_release, score_outcome_monitoring
from lapsecast.settings import HORIZONS, SURVIVAL_COLUMNS
from tests.helpers import (
    assert_rows_approx_equal,
    c_index,
    write_predictions,
    write_table,
)

MARCH, APRIL = date(2024, 3, 31), date(2024, 4, 7)


def expected_label(active_dates: set[date], cutoff: date) -> tuple[int, int]:
    offsets = [
        -91,
        *sorted(
            offset
            for day in active_dates
            if -90 <= (offset := (day - cutoff).days) <= 91
        ),
        92,
    ]
    churn_days = (
        max(day + 30, 0)
        for day, next_day in zip(offsets, offsets[1:])
        if next_day - day > 30 and next_day > 0
    )
    return next(((duration, 1) for duration in churn_days), (91, 0))


def brute_force_isotonic(
    probabilities: np.ndarray, survived: pd.Series, query_points: pd.Series
) -> np.ndarray:
    """Fit isotonic regression with the max-min formula over interval means and interpolate at the query points."""
    points = survived.groupby(probabilities).agg(["sum", "count"])
    sums, counts = (np.append(0, points[name].cumsum()) for name in ("sum", "count"))
    fitted = [
        (
            (sums[n + 1 :] - sums[: n + 1, None])
            / (counts[n + 1 :] - counts[: n + 1, None])
        )
        .min(axis=1)
        .max()
        for n in range(len(points))
    ]
    return np.interp(query_points, points.index, fitted)


def test_outcome_metrics_match_per_account_reference(spark, sample_dir):
    transactions = pd.concat(
        pd.read_parquet(f"{sample_dir}/{name}.parquet")
        for name in ("wallet_txns", "later_wallet_txns")
    )
    legs = transactions.melt("trx_datetime", ["src_account", "dst_account"]).dropna()
    active_dates = legs.trx_datetime.dt.date.groupby(legs.value).agg(set).to_dict()
    submitted_scores = pd.read_parquet(f"{sample_dir}/submitted_scores.parquet")
    scores = (
        retention.risk_segments(spark, sample_dir).toPandas().merge(submitted_scores)
    )
    labels = [
        expected_label(active_dates.get(account_id, ()), day)
        for account_id, day in zip(scores.account_id, scores.run_date)
    ]
    scores[["duration", "event"]] = labels
    expected = []
    for key, group in pd.concat([scores, scores.assign(segment="all")]).groupby(
        ["run_date", "segment"]
    ):
        at_risk = group[group.duration > 0]
        errors = at_risk[list(SURVIVAL_COLUMNS)].to_numpy() - (
            at_risk.duration.to_numpy()[:, None] > HORIZONS
        )
        expected.append(
            (
                *key,
                len(group),
                len(group) - len(at_risk),
                *(
                    at_risk.event[at_risk.duration <= horizon].sum()
                    for horizon in HORIZONS
                ),
                *(1 - at_risk[list(SURVIVAL_COLUMNS)]).sum(),
                c_index(list(zip(at_risk.risk_score, at_risk.duration, at_risk.event))),
                (errors**2).mean() if len(at_risk) else None,
            )
        )
    assert_rows_approx_equal(score_outcome_monitoring(spark, sample_dir), expected)


def test_monitoring_rerun_overwrites_only_requested_run_date(spark, tmp_path):
    timestamps = [
        datetime(2024, 1, 10) + timedelta(days=20 * step) for step in range(6)
    ]
    write_table(
        tmp_path,
        "wallet_txns",
        [("a", None, ts, None, None, ts.date()) for ts in timestamps],
    )

    def run_monitoring(survival_prob: float, **options):
        run_dates = (MARCH, APRIL, date(2024, 8, 2))
        score_rows = [("a", 0.5, *[survival_prob] * 3, day) for day in run_dates] + [
            ("never seen", 1.0, 0.0, 0.0, 0.0, MARCH)
        ]
        write_table(tmp_path, "submitted_scores", score_rows)
        return score_outcome_monitoring(
            spark, str(tmp_path), str(tmp_path / "work"), **options
        )

    assert run_monitoring(0.5, days=[]).isEmpty()
    run_monitoring(0.5)
    # The last payment is on 19 April, so the account churns 49 days after the March run and 42 after the April run.
    expected = [
        (MARCH, "urgent", 1, 1, 0, 0, 0, 0.0, 0.0, 0.0, None, None),
        (MARCH, "medium", 1, 0, 0, 1, 1, 0.5, 0.5, 0.5, None, 0.25),
        (MARCH, "all", 2, 1, 0, 1, 1, 0.5, 0.5, 0.5, None, 0.25),
        *(
            (APRIL, segment, 1, 0, 0, 1, 1, 0.0, 0.0, 0.0, None, 2 / 3)
            for segment in ("low", "all")
        ),
    ]
    assert_rows_approx_equal(run_monitoring(1.0, days=[APRIL]), expected)


@pytest.mark.parametrize(
    ("accounts", "chance"), [([], 0.25), ([(1, 0.5, 91, 0), (1, 0.5, 5, 1)], 0.5)]
)
def test_calibration_handles_empty_or_constant_predictions(
    spark, tmp_path, accounts, chance
):
    write_predictions(tmp_path, accounts)
    write_table(tmp_path, "prior_test_scores", [("new", 1, *[0.25] * 18)])
    assert_rows_approx_equal(
        calibrated_score_release(spark, str(tmp_path)),
        [("new", 1.0, *[0.25] * 3, *[chance] * 3)],
    )
