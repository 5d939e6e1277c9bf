"""Wide and long formats for model outputs, and conversions between them.

The *wide* format has one row per account with `risk_MODEL` and `prob_HORIZON_MODEL` columns.
The *long* format has one row per account and model with `risk`, `p30`, `p60` and `p90`, where a
horizon classifier populates only its own horizon.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsecast.operators.reshape import unpivot_variants
from lapsecast.settings import CURVE_MODELS, HORIZONS, RISK_MODELS


def _output_column_map(model: str) -> dict[str, str]:
    """Map a model's long-format column names to their wide-format names."""
    horizons = [
        horizon for horizon in HORIZONS if model in (*CURVE_MODELS, f"h{horizon}")
    ]
    return {"risk": f"risk_{model}"} | {
        f"p{horizon}": f"prob_{horizon}_{model}" for horizon in horizons
    }


OUTPUT_COLUMNS = tuple(
    name for model in RISK_MODELS for name in _output_column_map(model).values()
)


def risk_columns(models: Sequence[str] = RISK_MODELS) -> dict[str, Column]:
    return {model: F.col(f"risk_{model}") for model in models}


def survival_prob_columns(model: str) -> list[Column]:
    """Return a model's survival probability per horizon. 'horizon_classifier' uses each horizon's own classifier."""
    return [
        F.col(f"prob_{horizon}_{model if model in CURVE_MODELS else f'h{horizon}'}")
        for horizon in HORIZONS
    ]


def unpivot_risks(
    wide_df: DataFrame, id_cols: Sequence[str], models: Sequence[str] = RISK_MODELS
) -> DataFrame:
    """Unpivot the risk columns into `risk`, with one row per input row and model."""
    return unpivot_variants(
        wide_df,
        id_cols,
        [
            {"model": model, "risk": risk}
            for model, risk in risk_columns(models).items()
        ],
    )


def to_long(wide_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    null_defaults = dict.fromkeys(
        _output_column_map(CURVE_MODELS[0]), F.lit(None).cast("double")
    )
    variants = [
        {"model": m}
        | null_defaults
        | {
            long_col: F.col(wide_col)
            for long_col, wide_col in _output_column_map(m).items()
        }
        for m in RISK_MODELS
    ]
    return unpivot_variants(wide_df, id_cols, variants)


def to_wide(long_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    pivot_exprs = (
        f"max(IF(model = '{m}', {long_col}, NULL)) AS {wide_col}"
        for m in RISK_MODELS
        for long_col, wide_col in _output_column_map(m).items()
    )
    return long_df.groupBy(*id_cols).agg(*map(F.expr, pivot_exprs))


def average_folds(fold_predictions: DataFrame) -> DataFrame:
    """Average each account's wide-format outputs across folds, and add the fold count as `folds`."""
    means = (F.avg(name).alias(name) for name in OUTPUT_COLUMNS)
    return fold_predictions.groupBy("account_id").agg(
        F.count("*").alias("folds"), *means
    )
