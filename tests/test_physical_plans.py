"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from lapsecast import WalletData
from lapsecast.operators import joins
from lapsecast.operators.input_quality import audit_transactions
from lapsecast.operators.ordering import BAND_COL, with_bands
from lapsecast.plans import (
    activity,
    activity_sql,
    evaluation,
    features,
    inputs,
    inputs_sql,
    retention,
)
from lapsecast.settings import STUDY
from tests.helpers import assert_matches_sql


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a physical plan, with auto-broadcast disabled to simulate large tables."""

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield explain
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    "job",
    [
        features.core_features,
        inputs.population_coverage,
        activity.activity_decline,
        activity.inactivity_watchlist,
        activity.silence_spells,
        activity.txn_type_shares,
        activity.approx_amount_quantiles,
        retention.segment_value_at_risk,
    ],
)
def test_transactions_are_scanned_once_and_aggregated_before_shuffle(
    spark, awkward_dir, plan_of, job
):
    plan = plan_of(job(spark, awkward_dir))
    (scan,) = (line for line in plan.splitlines() if "wallet_txns" in line)
    assert "GreaterThanOrEqual(trx_datetime" in scan
    assert "file_date" not in scan
    before_first_shuffle = plan[: plan.index(scan)].rsplit("Exchange", 1)[1]
    assert "partial_" in before_first_shuffle
    assert not re.search("Python|Arrow|Broadcast|Cartesian", plan)


@pytest.mark.parametrize(
    "job",
    [
        evaluation.calibration_table,
    ],
)
def test_windows_are_partitioned_or_ordered_by_band(spark, awkward_dir, plan_of, job):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe",
        plan_of(job(spark, awkward_dir)),
    )
    assert windows
    assert all(BAND_COL in window for window in windows)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (inputs.population_legs, inputs_sql.POPULATION_LEGS),
        (inputs.input_quality_report, inputs_sql.INPUT_QUALITY_REPORT),
        (activity.txn_intensity, activity_sql.TXN_INTENSITY),
    ],
    ids=["legs", "audit", "intensity"],
)
def test_results_match_sql_when_population_exceeds_broadcast_limit(
    spark, sample_dir, plan_of, monkeypatch, job, sql
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    assert_matches_sql(job(spark, sample_dir), sql, sample_dir)


def test_audit_scans_transactions_once(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    data = WalletData(spark, awkward_dir)
    rows_read = spark.sparkContext.accumulator(0)
    txns_df = data.table("wallet_txns")
    instrumented_df = txns_df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        txns_df.schema,
    )
    audit_transactions(instrumented_df, data.population(), STUDY.history).collect()
    assert rows_read.value == txns_df.count()


def test_audit_uses_one_shuffle_for_duplicate_check_and_payer_join(
    spark, awkward_dir, plan_of
):
    data = WalletData(spark, awkward_dir)
    plan = plan_of(
        audit_transactions(
            data.table("wallet_txns"), data.population(), STUDY.history, size=50_000_000
        )
    )
    join_subplan = plan[
        plan.index("Join [src_account") : plan.index("wallet_txns.parquet")
    ]
    (shuffle,) = re.findall("Exchange.*", join_subplan)
    assert re.search(r"piece#\d+, 100\)", shuffle)


def test_medians_filter_to_population_and_aggregate_before_sort(
    spark, awkward_dir, plan_of
):
    window_subplan = plan_of(activity.txn_intensity(spark, awkward_dir)).rsplit(
        "Window", 1
    )[1]
    assert re.search(r"partial_count.*LeftSemi.*wallet_txns", window_subplan, re.DOTALL)


def test_outreach_list_applies_group_limit_before_shuffle(spark, awkward_dir, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(retention.regional_outreach_list(spark, awkward_dir)),
    )


def test_band_filter_does_not_duplicate_binary_search_expression(spark, plan_of):
    banded_df = with_bands(spark.range(5000), "id", bands=1000).filter(
        F.col(BAND_COL) % 2 == 0
    )
    assert plan_of(banded_df).count("<= id") == 10
