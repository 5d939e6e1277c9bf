"""Numeric expressions that Spark does not have built in."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SQRT_TWO_PI = math.sqrt(2 * math.pi)

# Coefficients of Hart's rational approximation of the normal tail (West 2005), highest power first,
# and the distance from the mean beyond which a continued fraction is used instead.
TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
FAR_TAIL_THRESHOLD = 7.07106781186547


def _near_tail_ratio(x):
    def evaluate_polynomial(coefficients):
        return reduce(lambda acc, coefficient: acc * x + coefficient, coefficients)

    return evaluate_polynomial(TAIL_NUMERATOR) / evaluate_polynomial(TAIL_DENOMINATOR)


def _far_tail_ratio(x):
    return 1 / (
        SQRT_TWO_PI * reduce(lambda acc, k: x + k / acc, (4, 3, 2, 1), x + 0.65)
    )


def normal_cdf(z: Column) -> Column:
    """Compute the standard normal CDF, preserving relative precision for small probabilities."""

    def compute_cdf(z: Column) -> Column:
        x = F.abs(z)
        tail = F.exp(-x * x / 2) * F.when(
            x < FAR_TAIL_THRESHOLD, _near_tail_ratio(x)
        ).otherwise(_far_tail_ratio(x))
        return F.when(z > 0, 1 - tail).otherwise(tail)

    # The formula references its argument twenty times. Binding it to a lambda variable evaluates it only once.
    return F.transform(F.array(z), compute_cdf)[0]


def normal_hazard(z: np.ndarray) -> np.ndarray:
    """Compute the standard normal hazard (density divided by upper tail), avoiding underflow for large `z`."""
    x = np.abs(z)
    scaled_tail = np.where(
        x < FAR_TAIL_THRESHOLD, _near_tail_ratio(x), _far_tail_ratio(x)
    )
    unnormalized_pdf = np.exp(-x * x / 2)
    return (
        np.where(
            z > 0,
            1 / scaled_tail,
            unnormalized_pdf / (1 - unnormalized_pdf * scaled_tail),
        )
        / SQRT_TWO_PI
    )


def is_missing(value: Column) -> Column:
    return value.isNull() | F.isnan(value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return F.when(F.abs(value) < float("inf"), value)


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to [`low`, `high`], applying the lower bound first."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def dot(columns: Sequence[Column], weights: Sequence[Column | float]) -> Column:
    return reduce(
        add, (column * weight for column, weight in zip(columns, weights, strict=True))
    )


def numeric_array_literal(
    values: Iterable[float], element_type: str = "double"
) -> Column:
    """Build an array literal, passing all values to the JVM in a single call regardless of length."""
    serialized = ",".join(str(value) for value in values)
    return (F.split(F.lit(serialized), ",") if serialized else F.array()).cast(
        f"array<{element_type}>"
    )


def quantize_up(value: Column, bits: int, min_magnitude: float = 1e-6) -> Column:
    """Round up to one of 2**bits steps per power of two; magnitudes below `min_magnitude` become 0.

    This bounds the number of distinct values regardless of data volume or row order.
    Integers up to 2**(bits + 1) are unchanged.
    """
    step = F.pow(F.lit(2.0), F.floor(F.log2(F.abs(value))) - bits)
    return F.when(F.abs(value) < min_magnitude, 0.0).otherwise(
        F.ceil(value / step) * step
    )
