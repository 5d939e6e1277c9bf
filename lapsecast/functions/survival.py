"""Row-level survival analysis expressions: targets, survival curves and the composite score."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsecast.functions.numbers import clip, normal_cdf
from lapsecast.settings import HORIZONS

# Minimum lifetime in days, which keeps the log-lifetime finite, and the scale of the log-lifetime distribution.
MIN_LIFETIME = 1e-5
LOG_LIFETIME_SCALE = 1.2

# Composite score parameters: points for a perfect ranking, points for perfect probabilities, and the
# integrated Brier score at or above which the probabilities earn no points.
C_INDEX_MAX_POINTS = 40
BRIER_MAX_POINTS = 30
BRIER_LIMIT = 0.05


def survived_beyond(horizon: int) -> Column:
    """Return 1 if the observed duration exceeds the horizon, else 0. Accounts censored by then also get 0."""
    return (F.col("duration_days") > horizon).cast("int")


def lifetime_bounds() -> tuple[Column, Column]:
    """Return the lower and upper lifetime bounds: equal for churned accounts, unbounded above for censored ones."""
    lower = F.greatest(F.col("duration_days"), F.lit(MIN_LIFETIME))
    return lower, F.when(F.col("event_flag") == 1, lower).otherwise(math.inf)


def signed_lifetime() -> Column:
    """Encode duration and event as a single Cox label: the lifetime, negated for censored accounts."""
    lower, _ = lifetime_bounds()
    return F.when(F.col("event_flag") == 1, lower).otherwise(-lower)


def lognormal_survival(
    log_days: Column, horizon: int, scale: float = LOG_LIFETIME_SCALE
) -> Column:
    """Return the probability that a log-normal lifetime with location `log_days` exceeds the horizon."""
    return normal_cdf((log_days - math.log(horizon)) / scale)


def enforce_monotonic_survival(probabilities: Sequence[Column]) -> list[Column]:
    """Clip probabilities to [0, 1] and take their cumulative minimum. Inputs must not be null or NaN."""
    return list(
        accumulate(
            (clip(probability, 0.0, 1.0) for probability in probabilities), F.least
        )
    )


def squared_errors(probabilities: Sequence[Column]) -> list[Column]:
    """Return an account's contribution to the Brier score at each horizon."""
    errors = [
        survived_beyond(horizon) - probability
        for horizon, probability in zip(HORIZONS, probabilities, strict=True)
    ]
    return [error * error for error in errors]


def mean_squared_error(probabilities: Sequence[Column]) -> Column:
    """Return an account's contribution to the integrated Brier score."""
    first, *rest = squared_errors(probabilities)
    return sum(rest, first) / len(HORIZONS)


def _scale_points(fraction: Column, max_points: int) -> Column:
    return F.when(fraction < 0, 0.0).otherwise(fraction) * max_points


def brier_points(ibs: Column, limit: float = BRIER_LIMIT) -> Column:
    return _scale_points((limit - ibs) / limit, BRIER_MAX_POINTS)


def composite_score(c_index: Column, ibs: Column, limit: float = BRIER_LIMIT) -> Column:
    """Sum the points for a C-index above 0.5 and an integrated Brier score below `limit`. Null if either input is null."""
    return _scale_points((c_index - 0.5) / 0.5, C_INDEX_MAX_POINTS) + brier_points(
        ibs, limit
    )
