"""Jobs that build and audit the feature table and its individual feature blocks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsecast.functions.text import quoted, slugify_value, sql_columns
from lapsecast.operators import feature_audit, profiles, transactions
from lapsecast.operators.balances import (
    build_balance_features,
    empty_day_ratio_exprs,
    statistic_columns,
)
from lapsecast.operators.concordance import compute_concordance
from lapsecast.operators.feature_table import (
    Vocabulary,
    join_feature_block,
    build_features,
    feature_columns,
    build_feature_vectors,
    fit_features,
    interaction_exprs,
    model_inputs,
)
from lapsecast.operators.reshape import unpivot_variants
from lapsecast.operators.transactions import (
    TypeVocabulary,
    to_transaction_legs,
    filter_to_population,
    rank_types,
    summarize_legs,
)
from lapsecast.settings import SIDES, STUDY, Study
from lapsecast.sources import files
from lapsecast.sources.scratch import materialize, resolve_work_dir
from lapsecast.sources.tables import create_literal_df, overwrite_table
from lapsecast.sources.wallet import WalletData


def _load_inputs(data: WalletData) -> tuple[DataFrame, ...]:
    return data.population(), data.transactions(), data.balances(), data.profiles()


def account_features(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Return the full feature table, including one-hot and transaction type columns fitted to the data."""
    features, _ = fit_features(*_load_inputs(WalletData(spark, data_dir)), study)
    return features


def core_features(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Return the core features, whose schema does not depend on the data (165 columns by default)."""
    return build_features(*_load_inputs(WalletData(spark, data_dir)), study)


def write_features(
    data: WalletData, output_dir: str, study: Study = STUDY
) -> tuple[DataFrame, Vocabulary]:
    """Writes the whole table as `features`, with `vocabulary.json` beside it, and reads it back."""
    features, vocabulary = fit_features(*_load_inputs(data), study)
    vocabulary.save(data.spark, f"{output_dir}/vocabulary.json")
    return overwrite_table(features, f"{output_dir}/features"), vocabulary


def build_account_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    study: Study = STUDY,
) -> DataFrame:
    """Write the full feature table and return its core columns, whose schema is fixed."""
    features, vocabulary = write_features(
        WalletData(spark, data_dir),
        resolve_work_dir(spark, work_dir, "features"),
        study,
    )
    return features.drop(*vocabulary.fitted_columns())


def _select_transaction_features(
    spark: SparkSession, data_dir: str, study: Study, columns: Iterable[str]
) -> DataFrame:
    data = WalletData(spark, data_dir)
    summary = transactions.summarize_known_types(data.transactions(), study)
    return transactions.with_transaction_features(
        data.population(), summary, study
    ).select("account_id", *columns)


def txn_totals(spark: SparkSession, data_dir: str, study: Study = STUDY) -> DataFrame:
    """Return amount statistics (count, sum, mean, stddev, max) and active days per account and side."""
    columns = (name for side in SIDES for name in transactions.total_columns(side))
    return _select_transaction_features(spark, data_dir, study, columns)


def txn_recency(spark: SparkSession, data_dir: str, study: Study = STUDY) -> DataFrame:
    """Return whole days from the last transaction to the start of the cutoff day, per account and side."""
    return _select_transaction_features(
        spark, data_dir, study, map(transactions.recency_column, SIDES)
    )


def txn_windows(spark: SparkSession, data_dir: str, study: Study = STUDY) -> DataFrame:
    """Return amount statistics (count, sum, mean) and active days per account, side and trailing window."""
    columns = (
        name for side in SIDES for name in transactions.window_columns(side, study)
    )
    return _select_transaction_features(spark, data_dir, study, columns)


def _select_balance_features(
    spark: SparkSession, data_dir: str, study: Study, columns: Iterable[Column | str]
) -> DataFrame:
    data = WalletData(spark, data_dir)
    return join_feature_block(
        data.population(), build_balance_features(data.balances(), study)
    ).select("account_id", *columns)


def balance_totals(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Return balance statistics (mean, stddev, min, max, count) per account over the history period."""
    return _select_balance_features(spark, data_dir, study, statistic_columns("total"))


def balance_at_cutoff(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Return each account's balance on the cutoff date, or 0 if it is missing."""
    return _select_balance_features(spark, data_dir, study, ["bal_last"])


def balance_windows(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Return the `balance_totals` statistics for each trailing window."""
    columns = (name for days in study.windows for name in statistic_columns(f"{days}d"))
    return _select_balance_features(spark, data_dir, study, columns)


def zero_balance(spark: SparkSession, data_dir: str, study: Study = STUDY) -> DataFrame:
    """Return the count and ratio of zero-balance days per account and trailing window."""
    count_columns = (f"zero_bal_days_{days}d" for days in study.windows)
    return _select_balance_features(
        spark,
        data_dir,
        study,
        [*count_columns, *sql_columns(empty_day_ratio_exprs(study))],
    )


def interaction_features(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Return the interaction features: net flows, in/out ratios, inactivity flags, momentum and relative balance."""
    return core_features(spark, data_dir, study).select(
        "account_id", *interaction_exprs(study)
    )


def one_hot_profile(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Return each account's tenure and one-hot encoded profile categories."""
    data = WalletData(spark, data_dir)
    account_profiles = profiles.join_profiles(data.population(), data.profiles())
    return profiles.build_profile_features(
        account_profiles,
        study.cutoff,
        profiles.ProfileVocabulary.fit(account_profiles, study.max_levels),
    )


def tenure_days(spark: SparkSession, data_dir: str, study: Study = STUDY) -> DataFrame:
    """Return each account's tenure in whole days, or 0 if its open date is unknown or after the cutoff."""
    data = WalletData(spark, data_dir)
    return profiles.build_profile_features(
        profiles.join_profiles(data.population(), data.profiles()), study.cutoff
    )


def profile_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    study: Study = STUDY,
    saved_levels: str | None = None,
) -> DataFrame:
    """Return tenure and one-hot features in long format, with one row per account and feature.

    Fitted category levels are written to the `levels` table. Pass its path as `saved_levels` to reuse the encoding.
    """
    data = WalletData(spark, data_dir)
    account_profiles = profiles.join_profiles(data.population(), data.profiles())
    if saved_levels:
        levels = spark.read.parquet(saved_levels)
    else:
        levels = overwrite_table(
            profiles.distinct_category_levels(account_profiles),
            f"{resolve_work_dir(spark, work_dir, 'profiles')}/levels",
        )
    return profiles.build_long_profile_features(account_profiles, levels, study.cutoff)


def top_txn_types(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    study: Study = STUDY,
) -> DataFrame:
    """Return the population's most frequent transaction types per side with their slugs, and write `types.json`."""
    data = WalletData(spark, data_dir)
    summary = filter_to_population(
        summarize_legs(to_transaction_legs(data.transactions(), study.history), study),
        data.population(),
    )
    ranked_types = rank_types(summary, study.top_types).collect()
    output_dir = resolve_work_dir(spark, work_dir, "types")
    TypeVocabulary.of(ranked_types).save(spark, f"{output_dir}/types.json")
    rows = (
        (
            row.side,
            row.type_rank,
            row.trx_type,
            slugify_value(row.trx_type),
            row.txn_rows,
        )
        for row in ranked_types
    )
    return create_literal_df(
        spark,
        rows,
        "side string, type_rank int, trx_type string, slug string, txn_rows bigint",
    )


def _build_type_features(
    data: WalletData, study: Study, saved_types: str | None = None
) -> tuple[DataFrame, TypeVocabulary]:
    population = data.population()
    if saved_types:
        vocabulary = TypeVocabulary.load(data.spark, saved_types)
        summary = transactions.summarize_known_types(
            data.transactions(), study, vocabulary
        )
    else:
        summary, vocabulary = transactions.fit_type_vocabulary(
            data.transactions(), population, study
        )
    wide_df = transactions.with_transaction_features(
        population, summary, study, vocabulary
    )
    return (
        wide_df.selectExpr("account_id", *map(quoted, vocabulary.columns())),
        vocabulary,
    )


def txn_type_pivot(
    spark: SparkSession,
    data_dir: str,
    study: Study = STUDY,
    saved_types: str | None = None,
) -> DataFrame:
    """Pivot each account's counts and sums by transaction type, using the top types or those saved by `top_txn_types`."""
    wide_df, _ = _build_type_features(WalletData(spark, data_dir), study, saved_types)
    return wide_df


def txn_type_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    study: Study = STUDY,
) -> DataFrame:
    """Write the `txn_type_pivot` output to `type_features` and unpivot it to one row per account, side and type."""
    wide_df, vocabulary = _build_type_features(WalletData(spark, data_dir), study)
    stored_df = overwrite_table(
        wide_df, f"{resolve_work_dir(spark, work_dir, 'types')}/type_features"
    )
    variants = [
        {
            "side": side,
            "trx_type": trx_type,
            "txn_count": F.col(quoted(f"{prefix}_count")),
            "amt_sum": F.col(quoted(f"{prefix}_sum")),
        }
        for side in SIDES
        for trx_type, prefix in vocabulary.prefixes(side).items()
    ]
    if not variants:
        return create_literal_df(
            spark,
            [],
            "account_id string, side string, trx_type string, txn_count bigint, amt_sum double",
        )
    return unpivot_variants(stored_df, ["account_id"], variants)


def assemble_model_inputs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    study: Study = STUDY,
) -> DataFrame:
    """Stores the core features as vectors, in `model_inputs` by split, with `feature_names.json` beside them."""
    data = WalletData(spark, data_dir)
    output_dir = resolve_work_dir(spark, work_dir, "inputs")
    features = core_features(spark, data_dir, study)
    feature_names = feature_columns(features)
    files.write_json_atomic(
        spark, f"{output_dir}/feature_names.json", {"feature_names": feature_names}
    )
    inputs = model_inputs(
        build_feature_vectors(features, feature_names),
        data.labels(),
        data.scoring_accounts(),
    )
    return overwrite_table(inputs, f"{output_dir}/model_inputs", ["split"])


def compact_feature_schema(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    study: Study = STUDY,
) -> DataFrame:
    """Downcast the core features to their narrowest types, write them to `compact_features` and return the types."""
    output_dir = resolve_work_dir(spark, work_dir, "compact")
    features = materialize(core_features(spark, data_dir, study))
    narrowest_types = feature_audit.infer_narrowest_types(features)
    overwrite_table(
        feature_audit.downcast_features(features, narrowest_types),
        f"{output_dir}/compact_features",
    )
    return narrowest_types


def feature_drift(
    spark: SparkSession, data_dir: str, study: Study = STUDY, days_later: int = 30
) -> DataFrame:
    """Compute each core feature's distribution drift between the study cutoff and a later one."""
    before, after = (
        core_features(spark, data_dir, snapshot_study)
        for snapshot_study in (study, study.moved(days_later))
    )
    return feature_audit.compute_drift(before, after)


def feature_concordance_screen(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute each core feature's univariate C-index. Extreme values may indicate target leakage."""
    features = core_features(spark, data_dir, study)
    risk_exprs = {
        name: feature_audit.to_fixed_point(name) for name in feature_columns(features)
    }
    labelled_df = features.join(WalletData(spark, data_dir).labels(), "account_id")
    return compute_concordance(labelled_df, risk_exprs, name="feature").select(
        "feature", "comparable_pairs", "c_index"
    )
