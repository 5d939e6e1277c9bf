"""Recalibration of survival probabilities by isotonic regression on observed outcomes."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsecast.functions.numbers import numeric_array_literal
from lapsecast.functions.survival import enforce_monotonic_survival, survived_beyond
from lapsecast.operators.ordering import with_bucket_index
from lapsecast.session import run_concurrently
from lapsecast.settings import HORIZONS, SURVIVAL_COLUMNS
from lapsecast.sources import files


def _fit_calibration_curve(
    labelled: DataFrame, horizon: int, prob_col: str
) -> tuple[list[float], list[float]]:
    """Fit an isotonic curve for one horizon, first aggregating equal probabilities into a single weighted point."""
    points = labelled.groupBy(prob_col).agg(
        F.avg(survived_beyond(horizon)).alias("label"), F.count("*").alias("accounts")
    )
    if points.isEmpty():
        return [0.0, 1.0], [0.0, 1.0]
    model = IsotonicRegression(featuresCol=prob_col, weightCol="accounts").fit(points)
    return model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()


@dataclass(frozen=True)
class Calibration:
    """A piecewise linear curve per survival column, stored as ascending raw probabilities and their calibrated values."""

    curves: dict[str, tuple[list[float], list[float]]]

    @classmethod
    def fit(cls, labelled: DataFrame) -> Calibration:
        """Fit the non-decreasing curves that minimize squared error against survival beyond each horizon.

        `labelled` is read several times. Empty input yields identity curves.
        """
        fit_tasks = [
            partial(_fit_calibration_curve, labelled, *target)
            for target in zip(HORIZONS, SURVIVAL_COLUMNS)
        ]
        return cls(
            dict(
                zip(
                    SURVIVAL_COLUMNS, run_concurrently(labelled.sparkSession, fit_tasks)
                )
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json_atomic(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Calibration:
        return cls(**files.read_json(spark, path))

    def apply(self, scores: DataFrame) -> DataFrame:
        """Replace survival probabilities with calibrated values, capped to be non-increasing across horizons."""
        for prob_col, (raw_probs, calibrated_probs) in self.curves.items():
            bucketed = with_bucket_index(
                scores,
                prob_col,
                numeric_array_literal(raw_probs),
                len(raw_probs),
                "_knots",
            )
            knot_indices = F.greatest(F.col("_knots") - 1, F.lit(0)), F.least(
                "_knots", F.lit(len(raw_probs) - 1)
            )
            (x0, x1), (y0, y1) = (
                [F.get(numeric_array_literal(axis), index) for index in knot_indices]
                for axis in (raw_probs, calibrated_probs)
            )
            weight = F.coalesce(F.try_divide(F.col(prob_col) - x0, x1 - x0), F.lit(0.0))
            scores = bucketed.withColumn(prob_col, y0 + (y1 - y0) * weight).drop(
                "_knots"
            )
        return scores.withColumns(
            dict(
                zip(
                    SURVIVAL_COLUMNS,
                    enforce_monotonic_survival(list(map(F.col, SURVIVAL_COLUMNS))),
                )
            )
        )
