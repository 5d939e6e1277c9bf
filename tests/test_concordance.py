"""Compare concordance with brute-force pair counts, using bands small enough to exercise every code path."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapsecast.operators import concordance as counting
from lapsecast.operators.concordance import (
    compute_concordance,
    compute_concordance_bounds,
)
from lapsecast.operators.pair_counts import RiskLevelCounts, count_pairs
from tests.helpers import assert_rows_approx_equal, c_index, brute_force_pair_counts

RISK_DISTRIBUTIONS = ("smooth", "tied", "constant")


@pytest.fixture(scope="module")
def accounts() -> pd.DataFrame:
    """Generate accounts with half unique and half tied durations; a third of the rows share one `tied` risk score."""
    rng, size = np.random.default_rng(3), 400
    duration = np.where(
        rng.random(size) < 0.5,
        rng.uniform(0, 91, size),
        rng.choice([0, 30, 91, 91], size),
    )
    return pd.DataFrame(
        {
            "account_id": [f"a{n}" for n in range(size)],
            "cohort": rng.choice(["x", "y"], size, p=[0.9, 0.1]),
            "duration_days": duration,
            "event_flag": rng.integers(2, size=size, dtype=np.int32),
            "smooth": (rng.normal(-duration, 40) * 100).astype(np.int64),
            "tied": np.where(rng.random(size) < 1 / 3, 7, rng.integers(20, size=size)),
            "constant": 1,
        }
    )


def to_survival_tuples(accounts, risk):
    return list(zip(risk, accounts.duration_days, accounts.event_flag))


@given(
    st.lists(
        st.tuples(
            st.integers(0, 6), st.integers(0, 9), st.integers(0, 1), st.integers(1, 3)
        ),
        min_size=1,
        max_size=40,
    )
)
def test_weighted_pair_counts_match_brute_force(cells):
    risk, duration, event, weights = map(np.array, zip(*cells))
    expected = brute_force_pair_counts(
        [cell[:3] for cell in cells for _ in range(cell[3])]
    )
    assert (
        count_pairs(RiskLevelCounts.of(risk, duration, event, event * weights, weights))
        == expected
    )


def test_pair_counts_stay_exact_beyond_int64_range():
    large_count = 10**10 + 1
    cells = RiskLevelCounts(
        *map(np.array, ([2, 1], [0, 1], [large_count, 0], [large_count, large_count]))
    )
    assert count_pairs(cells) == (large_count**2, large_count**2, 0)


@pytest.mark.parametrize("rows_per_task", [25, 10_000])
def test_computes_exact_c_index_per_group(spark, accounts, rows_per_task):
    result_df = compute_concordance(
        spark.createDataFrame(accounts),
        {name: name for name in RISK_DISTRIBUTIONS},
        ["cohort"],
        rows_per_task=rows_per_task,
    )
    cases = [
        (name, cohort, to_survival_tuples(group, group[name]))
        for name in RISK_DISTRIBUTIONS
        for cohort, group in accounts.groupby("cohort")
    ]
    assert_rows_approx_equal(
        result_df,
        [
            (name, cohort, *brute_force_pair_counts(rows), c_index(rows))
            for name, cohort, rows in cases
        ],
    )


def test_task_size_is_bounded_when_all_durations_are_distinct(spark, monkeypatch):
    df = spark.range(1500).selectExpr(
        "hash(id) AS score",
        "DOUBLE(id) AS duration_days",
        "INT(id % 3 > 0) AS event_flag",
    )
    max_group_sizes = []
    original_tally = counting.tally

    def spy_tally(cells, by, within=()):
        max_group_sizes.append(
            cells.groupBy(*by, *within).count().agg(F.max("count")).first()[0]
        )
        return original_tally(cells, by, within)

    monkeypatch.setattr(counting, "tally", spy_tally)
    rows = df.collect()
    assert_rows_approx_equal(
        compute_concordance(df, {"m": "score"}, rows_per_task=40),
        [("m", *brute_force_pair_counts(rows), c_index(rows))],
    )
    assert max(max_group_sizes) < len(rows) / 3


@pytest.mark.parametrize("kept", ["false", "event_flag = 0"])
def test_c_index_is_null_without_comparable_pairs(spark, accounts, kept):
    df = spark.createDataFrame(accounts).where(kept)
    assert_rows_approx_equal(
        compute_concordance(df, {"m": "smooth"}), [("m", 0, 0, 0, None)]
    )
    assert_rows_approx_equal(
        compute_concordance_bounds(df, {"m": "smooth"}), [("m", 0, None, None, None)]
    )


@pytest.mark.parametrize("max_width", [0.3, 0.01])
def test_bounds_contain_exact_c_index(spark, accounts, max_width):
    bounds = compute_concordance_bounds(
        spark.createDataFrame(accounts),
        {name: name for name in RISK_DISTRIBUTIONS},
        max_width,
    ).collect()
    assert len(bounds) == len(RISK_DISTRIBUTIONS)
    for row in bounds:
        rows = to_survival_tuples(accounts, accounts[row.model])
        assert row.comparable_pairs == brute_force_pair_counts(rows)[0]
        assert (
            row.c_lower
            <= min(c_index(rows), row.c_estimate)
            <= max(c_index(rows), row.c_estimate)
            <= row.c_upper
        )
        assert row.c_upper - row.c_lower <= max_width


def test_bands_with_too_many_unresolved_pairs_fall_back_to_exact_counts(spark):
    # Only a few rows with adjacent risk scores survive past day 0, so nearly all comparable pairs fall in one band.
    df = spark.range(3000).selectExpr(
        "id AS score",
        "DOUBLE(IF(id BETWEEN 1510 AND 1530, 1 + id % 5, 0)) AS duration_days",
        "INT(duration_days > 0) AS event_flag",
    )
    bounds = compute_concordance_bounds(df, {"m": "score"}, max_width=0.2).first()
    assert (
        bounds.c_lower
        <= c_index(df.collect())
        <= bounds.c_upper
        <= bounds.c_lower + 0.2
    )


def test_negated_risk_gives_complementary_c_index(spark, accounts):
    result_df = compute_concordance(
        spark.createDataFrame(accounts), {"up": F.col("tied"), "down": -F.col("tied")}
    )
    assert sum(row.c_index for row in result_df.collect()) == pytest.approx(1)
