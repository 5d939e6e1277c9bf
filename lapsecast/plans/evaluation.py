"""Jobs that evaluate stored out-of-fold predictions on labelled accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsecast.operators import blending, evaluation
from lapsecast.operators.concordance import (
    compute_concordance,
    compute_concordance_bounds,
)
from lapsecast.operators.predictions import (
    OUTPUT_COLUMNS,
    survival_prob_columns,
    risk_columns,
)
from lapsecast.operators.profiles import join_profiles, unpivot_categories
from lapsecast.settings import PROBABILITY_MODELS, LABEL_COLUMNS
from lapsecast.sources.wallet import WalletData


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return WalletData(spark, data_dir).labelled_predictions()


def model_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact concordance index and the underlying pair counts."""
    return compute_concordance(
        _load_labelled_predictions(spark, data_dir), risk_columns()
    )


def approx_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute guaranteed bounds on each model's concordance index without shuffling accounts by risk."""
    return compute_concordance_bounds(
        _load_labelled_predictions(spark, data_dir), risk_columns()
    )


def brier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Brier scores for each model's survival probabilities, per horizon and overall."""
    return evaluation.brier(
        _load_labelled_predictions(spark, data_dir),
        {model: survival_prob_columns(model) for model in PROBABILITY_MODELS},
    )


def censoring_weighted_brier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute censoring-weighted (IPCW) Brier scores, which do not treat early-censored accounts as churned."""
    return evaluation.weighted_brier(_load_labelled_predictions(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed survival by decile for each model and horizon."""
    return evaluation.calibration(_load_labelled_predictions(spark, data_dir))


def risk_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift and share of churn a campaign captures by targeting each model's top risk deciles."""
    return evaluation.decile_lift(_load_labelled_predictions(spark, data_dir))


def cohort_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the concordance index and integrated Brier score for each account type, gender and region."""
    data = WalletData(spark, data_dir)
    cohorts = unpivot_categories(
        join_profiles(data.labelled_predictions(), data.profiles()),
        [*LABEL_COLUMNS, *OUTPUT_COLUMNS],
    )
    return evaluation.group_quality(cohorts, ["dimension", "cohort"])


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise rank agreement over all predicted accounts to show which models add diversity to a blend."""
    return evaluation.rank_agreement(
        blending.rank_risks(WalletData(spark, data_dir).oof_predictions())
    )


def fold_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default blend's concordance per fold, which should be stable across folds."""
    return blending.fold_concordance(_load_labelled_predictions(spark, data_dir))


def blend_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's contribution to the default risk blend by leave-one-out ablation."""
    return blending.ablation(_load_labelled_predictions(spark, data_dir))


def composite_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare individual models and equal-weight blends by composite score."""
    return blending.scorecard(_load_labelled_predictions(spark, data_dir))
