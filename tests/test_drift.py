"""Test that drift is exact even though only a small fraction of the data is grouped by individual value."""

import math

import numpy as np
import pandas as pd
import pytest

from lapsecast.operators import feature_audit, joins
from tests.helpers import assert_rows_approx_equal


def table(spark, **features):
    """Build a synthetic feature table. All rows share one account ID, which does not affect drift."""
    return spark.createDataFrame(pd.DataFrame({"account_id": "a", **features}))


def ks_distance(before, after) -> float:
    sorted_samples = [
        np.sort(np.rint(np.asarray(values) * 1e6)) for values in (before, after)
    ]
    cdfs = [
        np.searchsorted(sample, np.concatenate(sorted_samples), "right") / len(sample)
        for sample in sorted_samples
    ]
    return float(np.abs(cdfs[0] - cdfs[1]).max())


def test_only_values_near_max_cdf_gap_are_grouped_and_sorted(spark, monkeypatch):
    rng = np.random.default_rng(1)
    sorted_row_counts = []
    original_with_bands = feature_audit.with_bands
    before = rng.lognormal(5, 1, 20_000)
    after = rng.lognormal(5.5, 1, 20_000)

    def spy_with_bands(rows, value):
        sorted_row_counts.append(rows.count())
        return original_with_bands(rows, value)

    monkeypatch.setattr(feature_audit, "with_bands", spy_with_bands)
    result_df = feature_audit.compute_drift(
        table(spark, amount=before), table(spark, amount=after)
    )
    assert result_df.first().ks_distance == ks_distance(before, after)
    assert 0 < sum(sorted_row_counts) < (len(before) + len(after)) / 5


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 1])
def test_ks_distance_matches_reference_across_distributions(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(2)

    def generate_features(size, shift):
        return {
            "signed": rng.normal(shift, 2, size),
            "steady": rng.lognormal(0, 0.1, size),
            "in_one_cell": 1e6 + rng.normal(shift, 1, size),
            "tied": np.where(
                rng.random(size) < 0.5,
                100.0,
                100 + rng.normal(-shift, 0.3, size).round(2),
            ),
            "below_the_last_decimal": rng.normal(0, 1e-6 + shift * 1e-6, size),
            "constant": np.zeros(size),
        }

    before = generate_features(900, 0.0)
    after = generate_features(700, 0.2)
    expected = [
        (
            name,
            before[name].mean(),
            after[name].mean(),
            ks_distance(before[name], after[name]),
        )
        for name in before
    ]
    assert_rows_approx_equal(
        feature_audit.compute_drift(table(spark, **before), table(spark, **after)),
        expected,
    )


def test_null_sorts_first_and_nan_sorts_last(spark):
    schema = "account_id string, missing double, undefined double, huge double"
    nan = math.nan
    before_df = spark.createDataFrame(
        [(None, None, nan, -1e305), ("a", None, 1.0, 1e305), ("a", 1.0, 2.0, 0.0)],
        schema,
    )
    after_df = spark.createDataFrame(
        [("a", -1.0, 3.0, -1.0), ("b", 1.0, math.inf, -0.0)], schema
    )
    result_df = feature_audit.compute_drift(before_df, after_df).select(
        "feature", "ks_distance"
    )
    assert_rows_approx_equal(
        result_df, [("missing", 2 / 3), ("undefined", 2 / 3), ("huge", 1 / 3)]
    )


def test_empty_input_gives_null_mean_and_distance(spark):
    df = table(spark, amount=[1.0, 1.001, 3.999])
    assert_rows_approx_equal(
        feature_audit.compute_drift(df, df.limit(0)), [("amount", 2.0, None, None)]
    )
    assert_rows_approx_equal(feature_audit.compute_drift(df.limit(0), df.limit(0)), [])
