"""Test reports against hand-computed results for a few synthetic accounts, and check invariants on the sample data."""

from datetime import date, datetime

import numpy as np
import pytest

from lapsecast.plans import activity, evaluation, features, retention
from tests.helpers import (
    assert_rows_approx_equal,
    read_table,
    write_predictions,
    write_table,
)

MARCH, APRIL = date(2024, 3, 31), date(2024, 4, 7)
URGENT = (0.9, 0.8, 0.7, 0.6)
MEDIUM = (0.5, 0.8, 0.7, 0.6)
LOW = (0.1, 1.0, 0.95, 0.9)


def make_payment(
    payer: str, payee: str, month: int, day: int, txn_type: str = "P2P"
) -> tuple:
    return (
        payer,
        payee,
        datetime(2024, month, day),
        txn_type,
        1.0,
        date(2024, month, day),
    )


@pytest.fixture
def four_accounts(tmp_path) -> str:
    write_predictions(
        tmp_path, [(4, 0.25, 10, 1), (3, 0.5, 20, 0), (3, 0.5, 40, 1), (1, 0.75, 91, 0)]
    )
    write_table(tmp_path, "test_accounts", [])
    write_table(tmp_path, "dayend_balance", [])
    write_table(
        tmp_path,
        "kyc",
        [(account_id, None, "2024-03-21", "F", None) for account_id in ("a0", "a2")],
    )
    return str(tmp_path)


def test_censoring_weighted_brier_score(spark, four_accounts):
    # After day 20, two of the three at-risk accounts remain uncensored, so each has a weight of 1.5.
    actual_df = evaluation.censoring_weighted_brier(spark, four_accounts).where(
        "model = 'aft'"
    )
    assert_rows_approx_equal(
        actual_df,
        [
            ("aft", horizon, 4, 1, (1 / 16 + 1.5 / 4 + 1.5 / 16) / 4)
            for horizon in (30, 60, 90)
        ],
    )


def test_weighted_brier_score_equals_unweighted_without_early_censoring(
    spark, tmp_path
):
    write_predictions(tmp_path, [(1, 0.25, 30, 1), (1, 0.75, 31, 1), (1, 1.0, 91, 0)])
    actual_df = (
        evaluation.censoring_weighted_brier(spark, str(tmp_path))
        .where("model = 'rf'")
        .select("horizon", "brier")
    )
    assert_rows_approx_equal(actual_df, [(30, 2 / 48), (60, 10 / 48), (90, 10 / 48)])


def test_calibration_bands(spark, four_accounts):
    actual_df = evaluation.calibration_table(spark, four_accounts).where(
        "model = 'cox' AND horizon = 30"
    )
    assert_rows_approx_equal(
        actual_df.drop("model", "horizon"),
        [(1, 1, 0, 0.25, 0.0), (3, 2, 1, 0.5, 0.5), (8, 1, 0, 0.75, 1.0)],
    )


def test_decile_lift(spark, four_accounts):
    actual_df = (
        evaluation.risk_decile_lift(spark, four_accounts)
        .where("model = 'h60'")
        .drop("model")
    )
    assert_rows_approx_equal(
        actual_df, [(1, 1, 1, 2.0, 0.5), (3, 2, 1, 1.0, 1.0), (8, 1, 0, 0.0, 1.0)]
    )


def test_feature_drift(spark, four_accounts):
    write_table(
        four_accounts,
        "wallet_txns",
        [make_payment("a0", "x", 3, 30), *[make_payment("a1", "x", 4, 29)] * 3],
    )
    expected = [
        ("out_txn_count_7d", 0.25, 0.75, 0.25),
        ("out_active_days_7d", 0.25, 0.25, 0.0),
        ("out_txn_count_total", 0.25, 1.0, 0.25),
        ("tenure_days", 5.0, 20.0, 0.5),
    ]
    actual_df = features.feature_drift(spark, four_accounts)
    assert_rows_approx_equal(
        actual_df.where(actual_df.feature.isin([row[0] for row in expected])), expected
    )


def test_weekly_activity_decline(spark, four_accounts):
    weeks_11_and_12 = [make_payment("a0", "a0", 3, 11), make_payment("a0", "a1", 3, 24)]
    write_table(
        four_accounts,
        "wallet_txns",
        [
            *weeks_11_and_12,
            make_payment("a1", "x", 1, 7),
            make_payment("a2", "x", 4, 1),
        ],
    )
    inactive_rows = [(account_id, 0, None, 0.0, 0) for account_id in ("a2", "a3")]
    expected = [
        ("a0", 2, 11, (4 * 2 + 5) / 182, 2),
        ("a1", 2, 1, (5 - 6) / 182, 1),
        *inactive_rows,
    ]
    assert_rows_approx_equal(activity.activity_decline(spark, four_accounts), expected)


def test_segment_migration(spark, tmp_path):
    march_scores = [("a", *URGENT, MARCH), ("b", *URGENT, MARCH), ("c", *LOW, MARCH)]
    april_scores = [
        ("a", *MEDIUM, APRIL),
        *[("b", *LOW, APRIL)] * 2,
        ("c", *LOW, APRIL),
        ("d", *URGENT, APRIL),
    ]
    write_table(tmp_path, "submitted_scores", march_scores + april_scores)
    transitions = [
        ("urgent", "medium", 0.5),
        ("urgent", "unscored", 0.5),
        ("low", "low", 1.0),
        ("unscored", "urgent", 1.0),
    ]
    expected = [
        (MARCH, APRIL, source, target, 1, share)
        for source, target, share in transitions
    ]
    assert_rows_approx_equal(
        retention.segment_migration(spark, str(tmp_path)), expected
    )


def test_retention_offers(spark, tmp_path):
    write_table(
        tmp_path,
        "submitted_scores",
        [("a", *URGENT, MARCH), ("b", *MEDIUM, MARCH), ("c", *LOW, MARCH)],
    )
    merchant_payments = [
        make_payment(payer, "shop", 3, day, "merchant-payment")
        for payer in "ac"
        for day in (5, 20)
    ]
    # The 30-day window starts on 2 March, so only account "a" counts as a lapsed cash-in user.
    cash_ins = [
        make_payment("agent", "a", 3, 1, "Cash-In"),
        make_payment("agent", "b", 3, 2, "Cash-In"),
    ]
    write_table(tmp_path, "wallet_txns", merchant_payments + cash_ins)
    expected = [
        ("a", "merchant_cashback", "urgent", 2, date(2024, 3, 20)),
        ("a", "cash_in_waiver", "urgent", 1, date(2024, 3, 1)),
        ("b", "general", "medium", 0, None),
    ]
    assert_rows_approx_equal(retention.retention_offers(spark, str(tmp_path)), expected)


def test_calibration_bands_are_monotonic_and_deciles_capture_all_churn(
    spark, sample_dir
):
    for _, bands in (
        evaluation.calibration_table(spark, sample_dir)
        .toPandas()
        .groupby(["model", "horizon"])
    ):
        assert (np.diff(bands.sort_values("band").mean_predicted) > 0).all()
    for _, deciles in (
        evaluation.risk_decile_lift(spark, sample_dir).toPandas().groupby("model")
    ):
        captured_share = deciles.sort_values("decile").captured_share
        assert captured_share.is_monotonic_increasing and captured_share.iloc[-1] == 1
