"""Check jobs with no exact SQL equivalent against exact values, within their stated error bounds."""

import math
from datetime import timedelta

import numpy as np
import pytest

from lapsecast.operators import behaviour
from lapsecast.plans import activity, activity_sql, evaluation, evaluation_sql
from lapsecast.plans.shared_sql import LEGS
from lapsecast.settings import STUDY
from lapsecast.sources.wallet import WalletData
from tests.helpers import assert_matches_sql, connect_duckdb, read_table


def assert_near_quantile(values, estimate, quantile, tolerance):
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + tolerance) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - tolerance) * len(values) - 1


def assert_near_ranks(risks, estimates):
    assert (estimates >= (risks.rank(method="min") - 1) / len(risks) - 0.002).all()
    assert (estimates <= risks.rank(method="max") / len(risks) + 0.002).all()
    by_risk = estimates.groupby(risks)
    assert (by_risk.nunique() == 1).all()
    assert by_risk.first().is_monotonic_increasing
    assert estimates.between(0, 1).all()


def test_approx_amount_quantiles_are_within_tolerance(spark, data_dir):
    sql = f"WITH {LEGS} SELECT (account_id, side), list(trx_amt) FROM history WHERE trx_amt IS NOT NULL GROUP BY ALL"
    amounts = dict(connect_duckdb(data_dir).execute(sql).fetchall())
    actual = activity.approx_amount_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(values)) for key, values in amounts.items()
    )
    for row in actual:
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            assert_near_quantile(amounts[row[:2]], estimate, quantile, 0.01)


def test_approx_active_accounts_are_within_tolerance(spark, data_dir):
    sql = "SELECT trx_datetime::DATE, count(*), list(src_account) || list(dst_account) FROM wallet_txns GROUP BY 1"
    activity_by_day = {
        day: (row_count, set(ids) - {None})
        for day, row_count, ids in connect_duckdb(data_dir).execute(sql).fetchall()
    }
    actual = activity.approx_active_accounts(spark, data_dir).collect()
    assert len({row[:2] for row in actual}) == len(actual) == 92 * 7
    for row in actual:
        row_counts, id_sets = zip(
            *(
                activity_by_day.get(row.as_of_date - timedelta(days=n), (0, set()))
                for n in range(row.window_days)
            )
        )
        assert row.txn_rows == sum(row_counts)
        assert row.active_accounts == pytest.approx(len(set.union(*id_sets)), rel=0.05)


def test_concordance_bounds_contain_exact_c_index(spark, data_dir):
    exact = {
        row[0]: row
        for row in connect_duckdb(data_dir)
        .execute(evaluation_sql.MODEL_CONCORDANCE)
        .fetchall()
    }
    actual = evaluation.approx_concordance(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        row[:2] for row in exact.values()
    )
    for row in actual:
        assert (
            row.c_lower - 1e-12
            <= exact[row.model][-1]
            <= row.c_upper + 1e-12
            <= row.c_lower + 0.01
        )
        assert row.c_estimate == pytest.approx(exact[row.model][-1], abs=0.005)


def test_medians_are_exact_for_hot_accounts(spark, awkward_dir):
    data = WalletData(spark, awkward_dir)
    result_df = behaviour.compute_intensity(
        data.population(), data.transactions(), STUDY.history, rows_per_task=5
    )
    assert_matches_sql(result_df, activity_sql.TXN_INTENSITY, awkward_dir)
