"""Tests for the feature table's data-dependent columns, persisted artifacts and numerical accuracy."""

import json
import math
import statistics
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from lapsecast.operators import feature_audit
from lapsecast.operators.feature_table import (
    FEATURE_GROUPS,
    Vocabulary,
    build_features,
    build_feature_vectors,
    sanitize,
)
from lapsecast.plans import features
from lapsecast.settings import STUDY, Study
from lapsecast.sources.tables import create_literal_df
from lapsecast.sources.wallet import WalletData
from tests.helpers import assert_rows_approx_equal, write_table

DAY = date(2024, 3, 20)
NOON = datetime(2024, 3, 20, 12)
LARGE_AMOUNTS = [4e9 + cents / 128 for cents in (0, 1, 3, 1, 2, 0, 5, 4)]


def write_wallet(output_dir, transactions, profiles, balances=()) -> str:
    write_table(
        output_dir,
        "wallet_txns",
        [
            (payer, payee, NOON, txn_type, amount, DAY)
            for payer, payee, txn_type, amount in transactions
        ],
    )
    write_table(output_dir, "dayend_balance", balances)
    write_table(output_dir, "kyc", profiles)
    write_table(output_dir, "train_labels", [("a", 91.0, 0)])
    write_table(output_dir, "test_accounts", [("b",), ("c",)])
    return str(output_dir)


@pytest.fixture
def wallet(tmp_path) -> str:
    transactions = [
        ("a", "shop", "P2P", 10.0),
        ("a", "shop", "P2P", None),
        ("a", "b", "p2p", 5.0),
        ("b", "b", "Gift 🎁", 2.0),
        *[("outsider", "shop", "Wholesale", 1.0)] * 9,
    ]
    profiles = [
        ("a", "Personal", "2024-03-29", "F", "St. Ives"),
        ("b", "PERSONAL", None, "", "St. Ives"),
        ("x", "Agent", None, "M", ""),
    ]
    return write_wallet(tmp_path / "wallet", transactions, profiles)


def test_population_categories_and_txn_types_become_distinct_columns(spark, wallet):
    one_hot_df = features.one_hot_profile(spark, wallet)
    assert one_hot_df.columns[1:] == [
        "tenure_days",
        "account_type_personal",
        "account_type_personal_2",
        "account_type_missing",
        "gender_",
        "gender_f",
        "gender_missing",
        "region_st__ives",
        "region_missing",
    ]
    assert_rows_approx_equal(
        one_hot_df,
        [
            ("a", 2, 0, 1, 0, 0, 1, 0, 1, 0),
            ("b", 0, 1, 0, 0, 1, 0, 0, 1, 0),
            ("c", 0, 0, 0, 1, 0, 0, 1, 0, 1),
        ],
    )

    pivot_df = features.txn_type_pivot(spark, wallet)
    assert pivot_df.columns[1::2] == [
        "out_p2p_count",
        "out_gift_count",
        "out_p2p_2_count",
        "in_gift_count",
        "in_p2p_count",
    ]
    assert_rows_approx_equal(
        pivot_df,
        [
            ("a", 1, 10, 0, 0, 1, 5, 0, 0, 0, 0),
            ("b", 0, 0, 1, 2, 0, 0, 1, 2, 1, 5),
            ("c", *[0] * 10),
        ],
    )

    features_df = features.account_features(spark, wallet)
    assert len(features_df.columns) == 1 + 165 + 8 + 10
    assert_rows_approx_equal(
        features_df.select(*one_hot_df.columns, *pivot_df.columns[1:]),
        one_hot_df.join(pivot_df, "account_id").collect(),
    )


def test_saved_vocabulary_preserves_schema_on_new_data(spark, wallet, tmp_path):
    stored_df, fitted_vocabulary = features.write_features(
        WalletData(spark, wallet), str(tmp_path / "work")
    )
    vocabulary = Vocabulary.load(spark, str(tmp_path / "work" / "vocabulary.json"))
    assert vocabulary == fitted_vocabulary
    group_sizes = [
        sum(vocabulary.group_of(name) == group for name in stored_df.columns[1:])
        for group in FEATURE_GROUPS
    ]
    assert group_sizes == [10, 48, 50, 56, 10, 9]

    new_data = WalletData(
        spark,
        write_wallet(
            tmp_path / "later",
            [("a", "b", "Crypto", 1.0)],
            [("a", "Premium", None, "F", None)],
        ),
    )
    rebuilt_df = build_features(
        new_data.population(),
        new_data.transactions(),
        new_data.balances(),
        new_data.profiles(),
        STUDY,
        vocabulary,
    )
    assert rebuilt_df.dtypes == stored_df.dtypes
    row = rebuilt_df.filter("account_id = 'a'").first()
    assert [name for name in vocabulary.fitted_columns() if row[name]] == [
        "gender_f",
        "region_missing",
    ]
    assert row.out_txn_count_total == 1


def test_features_are_unchanged_when_txn_types_exceed_summary_limit(
    spark, awkward_dir, monkeypatch
):
    expected = features.account_features(spark, awkward_dir).collect()
    monkeypatch.setattr("lapsecast.operators.transactions.MAX_SUMMARY_TYPES", 3)
    assert_rows_approx_equal(features.account_features(spark, awkward_dir), expected)


def test_keeps_core_columns_without_activity(spark, tmp_path):
    no_activity_dir = write_wallet(tmp_path, [], [])
    features_df = features.build_account_features(
        spark, no_activity_dir, study=Study(silent_recency=91)
    )
    assert len(features_df.columns) == 166
    assert_rows_approx_equal(
        features_df.select("no_activity_90d", "days_since_last_any_txn", "bal_last"),
        [(1, 91, 0)] * 3,
    )
    assert_rows_approx_equal(features.txn_type_features(spark, no_activity_dir), [])


def test_rejects_duplicate_account_profiles(spark, tmp_path):
    with pytest.raises(ValueError, match="'a' has more than one profile"):
        features.account_features(
            spark, write_wallet(tmp_path, [], [("a", None, None, None, None)] * 2)
        )


def test_stddev_is_accurate_for_large_values_with_low_variance(spark, tmp_path):
    transactions = [
        ("a", "b", f"type {n % 3}", amount) for n, amount in enumerate(LARGE_AMOUNTS)
    ]
    balances = [
        ("a", STUDY.cutoff - timedelta(days=4 * n), balance)
        for n, balance in enumerate(LARGE_AMOUNTS)
    ]
    data_dir = write_wallet(
        tmp_path, transactions, [], [*balances, ("a", date(2024, 1, 5), 0.0)]
    )
    row = (
        features.account_features(spark, data_dir)
        .filter("account_id = 'a'")
        .select("out_amt_std_total", "bal_std_30d")
        .first()
    )
    assert list(row) == pytest.approx([statistics.stdev(LARGE_AMOUNTS)] * 2, rel=1e-4)


def test_null_non_numeric_and_non_finite_values_become_zero(spark):
    rows = [
        ("a", "1.5", math.nan, None, True),
        ("b", "many", -math.inf, 2, None),
        ("c", None, 1e300, 3, False),
    ]
    df = create_literal_df(
        spark, rows, "account_id string, text string, x double, n int, flag boolean"
    )
    assert_rows_approx_equal(
        sanitize(df), [("a", 1.5, 0, 0, 1), ("b", 0, 0, 2, 0), ("c", 0, 1e300, 3, 0)]
    )
    assert_rows_approx_equal(
        build_feature_vectors(df, ["x", "n"]),
        [("a", [0, 0]), ("b", [0, 2]), ("c", [0, 3])],
    )


def test_downcasting_respects_type_bounds(spark):
    rows = [("a", -128, -129, 32768, 2**31, 0.5, 0.5), ("b", 127, 0, 0, 0, 3e38, -4e38)]
    df = create_literal_df(
        spark,
        rows,
        "account_id string, a long, b long, c int, d long, e double, f double",
    )
    downcast_df = feature_audit.downcast_features(
        df, feature_audit.infer_narrowest_types(df)
    )
    assert [dtype for _, dtype in downcast_df.dtypes] == [
        "string",
        "tinyint",
        "smallint",
        "int",
        "bigint",
        "float",
        "double",
    ]
    assert_rows_approx_equal(downcast_df, rows, tolerance=1e-7)


def test_saved_levels_and_types_preserve_feature_set_on_new_data(
    spark, wallet, tmp_path
):
    original_df = features.profile_features(spark, wallet, str(tmp_path))
    features.top_txn_types(spark, wallet, str(tmp_path))
    new_data_dir = write_wallet(
        tmp_path / "later",
        [("a", "b", "Crypto", 1.0)],
        [("a", "Premium", None, "F", None)],
    )

    rebuilt_df = features.profile_features(
        spark, new_data_dir, saved_levels=str(tmp_path / "levels")
    )
    assert_rows_approx_equal(
        rebuilt_df.drop("feature_value"), original_df.drop("feature_value").collect()
    )
    pivot_df = features.txn_type_pivot(
        spark, new_data_dir, saved_types=str(tmp_path / "types.json")
    )
    assert_rows_approx_equal(pivot_df, [(account, *[0] * 10) for account in "abc"])


def test_jobs_persist_artifacts_for_downstream_jobs(spark, wallet, tmp_path):
    for job in (
        features.top_txn_types,
        features.profile_features,
        features.assemble_model_inputs,
    ):
        job(spark, wallet, str(tmp_path))
    assert json.loads((tmp_path / "types.json").read_text())["types"]["in"] == [
        "Gift 🎁",
        "p2p",
    ]
    assert pq.read_table(tmp_path / "levels").num_rows == 8
    assert json.loads((tmp_path / "feature_names.json").read_text())["feature_names"][
        :2
    ] == [
        "tenure_days",
        "out_txn_count_total",
    ]
    assert pq.read_table(tmp_path / "model_inputs" / "split=test").num_rows == 2
