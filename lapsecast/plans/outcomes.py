"""Jobs that use observed outcomes to evaluate published score files and calibrate the next release."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsecast.operators import silence
from lapsecast.operators.blending import Blend, blended_curve, blended_scores
from lapsecast.operators.evaluation import outcome_quality
from lapsecast.operators.predictions import average_folds
from lapsecast.operators.recalibration import Calibration
from lapsecast.operators.retention import SegmentRules
from lapsecast.operators.validation import require_checks_passed, filter_valid_scores
from lapsecast.plans.blending import SCORE_FILE
from lapsecast.plans.score_files import check_score_files, run_dates
from lapsecast.settings import LABEL_COLUMNS, STUDY, SURVIVAL_COLUMNS, Period, Study
from lapsecast.sources.csv_files import write_score_file
from lapsecast.sources.scratch import materialize, resolve_work_dir
from lapsecast.sources.tables import overwrite_partitions
from lapsecast.sources.wallet import WalletData

# The last date with complete transaction data.
OBSERVED_UNTIL = date(2024, 10, 31)


def _with_outcomes(
    scores: DataFrame, transactions: DataFrame, days: Sequence[date], study: Study
) -> DataFrame:
    """Add labels relative to each row's `run_date`, scanning the transactions once. `days` must be sorted ascending."""
    period = Period(study.at(days[0]).span.first, study.at(days[-1]).span.last)
    batch_scores = scores.filter(F.col("run_date").between(days[0], days[-1]))
    return silence.with_labels(
        batch_scores,
        silence.active_days(transactions, period),
        period,
        F.col("run_date"),
        study,
    )


def score_outcome_monitoring(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    days: Sequence[date] | None = None,
    observed_until: date = OBSERVED_UNTIL,
    rules: SegmentRules = SegmentRules(),
    study: Study = STUDY,
) -> DataFrame:
    """Evaluate the score files for `days` (all by default) against observed churn, per segment and overall.

    Files with an incomplete follow-up period are skipped until a later run. Returns the full `outcome_history`
    table, which has one partition per file. Re-evaluating a file overwrites only its partition.
    """
    data = WalletData(spark, data_dir, with_later=True)
    raw_scores = data.score_files().filter(
        F.col("run_date") <= observed_until - timedelta(days=study.follow_up_days)
    )
    raw_scores = (
        raw_scores
        if days is None
        else raw_scores.filter(F.col("run_date").isin(list(days)))
    )
    # Batch the files by year to keep each account's set of active days small.
    yearly_batches = [
        list(dates)
        for _, dates in groupby(
            run_dates(raw_scores) or [study.cutoff], lambda day: day.year
        )
    ]
    scores = filter_valid_scores(raw_scores)
    transactions = data.transactions()
    outcomes = reduce(
        DataFrame.union,
        (
            _with_outcomes(scores, transactions, batch, study)
            for batch in yearly_batches
        ),
    )
    segmented_df = materialize(outcomes).withColumn(
        "segment", F.explode(F.array(rules.segment(), F.lit("all")))
    )
    path = f"{resolve_work_dir(spark, work_dir, 'outcomes')}/outcome_history"
    return overwrite_partitions(
        outcome_quality(segmented_df, ["run_date", "segment"]), path, "run_date"
    )


def calibrated_score_release(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    blend: Blend = Blend(),
) -> DataFrame:
    """Publish and validate `scores.csv` with survival probabilities calibrated on out-of-fold outcomes.

    The calibration is saved to `calibration.json`. Returns the scores alongside their uncalibrated probabilities.
    """
    data = WalletData(spark, data_dir)
    output_dir = resolve_work_dir(spark, work_dir, "release")
    survival_probs = (
        prob.alias(name)
        for name, prob in zip(SURVIVAL_COLUMNS, blended_curve(blend.chance_weights))
    )
    labelled_df = materialize(
        data.labelled_predictions().select(*LABEL_COLUMNS, *survival_probs)
    )
    Calibration.fit(labelled_df).save(spark, f"{output_dir}/calibration.json")

    raw_probs = {name.replace("surv", "raw"): F.col(name) for name in SURVIVAL_COLUMNS}
    blended_df = blended_scores(
        average_folds(data.fold_predictions()), blend
    ).withColumns(raw_probs)
    scores = materialize(
        Calibration.load(spark, f"{output_dir}/calibration.json").apply(blended_df)
    )
    write_score_file(scores, f"{output_dir}/{SCORE_FILE}")
    accounts = data.fold_predictions().select("account_id").distinct()
    require_checks_passed(
        check_score_files(spark, {STUDY.cutoff: f"{output_dir}/{SCORE_FILE}"}, accounts)
    )
    return scores.select("account_id", "risk_score", *raw_probs, *SURVIVAL_COLUMNS)
