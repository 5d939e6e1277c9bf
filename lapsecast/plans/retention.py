"""Retention jobs for delivered score files. Only valid rows whose account ID is unique within the file are used."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsecast.operators import retention
from lapsecast.operators.profiles import join_profiles
from lapsecast.operators.retention import (
    SegmentRules,
    filter_at_risk,
    aggregate_payments,
    with_segments,
)
from lapsecast.operators.sampling import assign_arms
from lapsecast.operators.validation import filter_valid_scores
from lapsecast.plans.score_files import run_dates
from lapsecast.settings import SEED, STUDY, Period
from lapsecast.sources import files
from lapsecast.sources.scratch import resolve_work_dir
from lapsecast.sources.tables import overwrite_table
from lapsecast.sources.wallet import WalletData


def _load_latest_segments(
    data: WalletData, rules: SegmentRules
) -> tuple[date, DataFrame]:
    scores = data.score_files()
    run_date = scores.agg(F.max("run_date")).first()[0] or STUDY.cutoff
    return run_date, with_segments(
        filter_valid_scores(scores.filter(F.col("run_date") == run_date)), rules
    )


def risk_segments(
    spark: SparkSession, data_dir: str, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Assign a risk segment (urgent, medium or low) and a retention action to each account in every score file."""
    segmented_df = with_segments(
        filter_valid_scores(WalletData(spark, data_dir).score_files()), rules
    )
    return segmented_df.select(
        "run_date", "account_id", "risk_score", "segment", "retention_action"
    )


def segment_migration(
    spark: SparkSession, data_dir: str, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Count account transitions between segments across consecutive score files."""
    scores = WalletData(spark, data_dir).score_files()
    return retention.count_segment_transitions(
        with_segments(filter_valid_scores(scores), rules), run_dates(scores)
    )


def retention_offers(
    spark: SparkSession, data_dir: str, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Match at-risk accounts in the latest score file to offers based on their transaction history."""
    data = WalletData(spark, data_dir)
    run_date, segmented_df = _load_latest_segments(data, rules)
    return retention.match_offers(
        filter_at_risk(segmented_df), data.transactions(), STUDY.at(run_date)
    )


def regional_outreach_list(
    spark: SparkSession, data_dir: str, accounts_per_region: int = 20
) -> DataFrame:
    """Return each region's highest-risk accounts in the latest score file, for direct outreach."""
    data = WalletData(spark, data_dir)
    _, scores = _load_latest_segments(data, SegmentRules())
    return retention.top_risk_accounts(
        join_profiles(scores, data.profiles()), "region", accounts_per_region
    )


def segment_value_at_risk(
    spark: SparkSession, data_dir: str, rules: SegmentRules = SegmentRules()
) -> DataFrame:
    """Compute expected churn and payment volume at risk per segment and account type for the latest score file."""
    data = WalletData(spark, data_dir)
    run_date, segmented_df = _load_latest_segments(data, rules)
    payments = aggregate_payments(data.transactions(), Period.ending(run_date, 30))
    return retention.compute_value_at_risk(
        join_profiles(segmented_df, data.profiles()),
        payments,
        ["segment", "account_type"],
    )


def retention_holdout_split(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    rules: SegmentRules = SegmentRules(),
    seed: int = SEED,
) -> DataFrame:
    """Split the latest score file's at-risk accounts into treatment and control, and write the `assignment` table."""
    experiment_dir = resolve_work_dir(spark, work_dir, "experiment")
    run_date, segmented_df = _load_latest_segments(WalletData(spark, data_dir), rules)
    assignment = overwrite_table(
        assign_arms(filter_at_risk(segmented_df), ["segment"], seed),
        f"{experiment_dir}/assignment",
    )
    files.write_json_atomic(
        spark,
        f"{experiment_dir}/experiment.json",
        {"run_date": run_date.isoformat(), "seed": seed},
    )
    return assignment


def retention_experiment_readout(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, days: int = 30
) -> DataFrame:
    """Compute the campaign's uplift in paying accounts over the `days` after its score file's run date.

    Reads the assignment that `retention_holdout_split` wrote to `work_dir`, creating it if it does not exist.
    """
    experiment_dir = resolve_work_dir(spark, work_dir, "experiment")
    if not files.exists(spark, f"{experiment_dir}/experiment.json"):
        retention_holdout_split(spark, data_dir, experiment_dir)
    run_date = date.fromisoformat(
        files.read_json(spark, f"{experiment_dir}/experiment.json")["run_date"]
    )
    payments = aggregate_payments(
        WalletData(spark, data_dir).transactions(), Period.after(run_date, days)
    )
    return retention.compute_uplift(
        spark.read.parquet(f"{experiment_dir}/assignment"), payments
    )
