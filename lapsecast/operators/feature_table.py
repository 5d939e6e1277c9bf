"""The feature table: one row of numeric features per account, built from profiles, transactions and balances."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsecast.functions.text import quoted, sql_columns
from lapsecast.operators.balances import build_balance_features, empty_day_ratio_exprs
from lapsecast.operators.joins import join_without_broadcast
from lapsecast.operators.profiles import (
    ProfileVocabulary,
    join_profiles,
    build_profile_features,
    require_unique_profiles,
)
from lapsecast.operators.transactions import (
    TypeVocabulary,
    fit_type_vocabulary,
    summarize_known_types,
    with_transaction_features,
)
from lapsecast.session import run_concurrently
from lapsecast.settings import LABEL_COLUMNS, STUDY, Study
from lapsecast.sources import files
from lapsecast.sources.scratch import materialize

FEATURE_GROUPS = ("recency", "frequency", "monetary", "balance", "txn_type", "profile")
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


@dataclass(frozen=True)
class Vocabulary:
    """Fitted categories that define the data-dependent columns. An empty vocabulary yields only the core columns."""

    profile: ProfileVocabulary = ProfileVocabulary()
    types: TypeVocabulary = TypeVocabulary()

    def fitted_columns(self) -> list[str]:
        return [
            name
            for name in (*self.profile.columns(), *self.types.columns())
            if name != "tenure_days"
        ]

    def group_of(self, feature: str) -> str:
        """Return the feature group that a column belongs to."""
        if feature in self.profile.columns():
            return "profile"
        if feature in self.types.columns():
            return "txn_type"
        if feature.startswith(("bal_", "zero_bal_")):
            return "balance"
        if "days_since" in feature or feature.startswith("no_activity"):
            return "recency"
        return (
            "monetary"
            if "_amt_" in feature or feature.startswith("net_flow")
            else "frequency"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json_atomic(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        document = files.read_json(spark, path)
        return cls(
            ProfileVocabulary(**document["profile"]),
            TypeVocabulary(**document["types"]),
        )


def interaction_exprs(study: Study) -> dict[str, str]:
    """Return SQL expressions for the interaction features, over the zero-filled feature blocks."""
    exprs = {}
    for days in study.windows:
        out_count = f"out_txn_count_{days}d"
        in_count = f"in_txn_count_{days}d"
        exprs |= {
            f"total_txn_count_{days}d": f"({out_count} + {in_count})",
            f"in_out_count_ratio_{days}d": f"{in_count} / ({out_count} + 1)",
            f"no_activity_{days}d": f"INT({out_count} + {in_count} = 0)",
            f"net_flow_{days}d": f"in_amt_sum_{days}d - out_amt_sum_{days}d",
            f"in_out_amt_ratio_{days}d": f"try_divide(in_amt_sum_{days}d, out_amt_sum_{days}d + 1)",
        }
    exprs["days_since_last_any_txn"] = (
        "least(out_days_since_last_txn, in_days_since_last_txn)"
    )
    for short_days, long_days in ((7, 30), (30, 90)):
        if {short_days, long_days} <= set(study.windows):
            short_count, long_count = (
                exprs[f"total_txn_count_{days}d"] for days in (short_days, long_days)
            )
            exprs[f"activity_rate_{short_days}_vs_{long_days}"] = (
                f"({short_count} + 1) / ({long_count} + 1)"
            )
    if 30 in study.windows:
        exprs["bal_last_vs_30d_mean"] = "try_divide(bal_last, bal_mean_30d + 1)"
    return exprs


def feature_columns(features: DataFrame) -> list[str]:
    return [name for name in features.columns if name != "account_id"]


def sanitize(features: DataFrame, keys: Sequence[str] = ("account_id",)) -> DataFrame:
    """Coerce non-key columns to finite numbers: parse strings and replace null, NaN and infinity with 0."""

    def sanitize_column(name: str, dtype: str) -> str:
        if dtype in INTEGER_TYPES:
            return f"coalesce({name}, {dtype}(0)) AS {name}"
        numeric_expr = (
            name if dtype in ("float", "double") else f"try_cast({name} AS double)"
        )
        return f"IF(abs({numeric_expr}) < double('inf'), {numeric_expr}, float(0)) AS {name}"

    return features.selectExpr(
        *(
            quoted(c) if c in keys else sanitize_column(quoted(c), dtype)
            for c, dtype in features.dtypes
        )
    )


def join_feature_block(accounts: DataFrame, block: DataFrame) -> DataFrame:
    """Left join a feature block onto `accounts`, filling unmatched rows and null values with 0."""
    fill_exprs = (
        f"coalesce({name}, 0) AS {name}" for name in map(quoted, feature_columns(block))
    )
    return join_without_broadcast(accounts, block, "left").selectExpr(
        *map(quoted, accounts.columns), *fill_exprs
    )


def finalize_features(features: DataFrame, study: Study) -> DataFrame:
    """Add ratio and interaction features to the joined blocks and replace non-finite values with 0."""
    return sanitize(
        features.select(
            "*", *sql_columns(empty_day_ratio_exprs(study) | interaction_exprs(study))
        )
    )


def _assemble_features(
    account_profiles: DataFrame,
    txn_summary: DataFrame,
    balance_features: DataFrame,
    study: Study,
    vocabulary: Vocabulary,
) -> DataFrame:
    features = build_profile_features(
        account_profiles, study.cutoff, vocabulary.profile
    )
    features = with_transaction_features(features, txn_summary, study, vocabulary.types)
    return finalize_features(join_feature_block(features, balance_features), study)


def build_features(
    population: DataFrame,
    transactions: DataFrame,
    balances: DataFrame,
    profiles: DataFrame,
    study: Study = STUDY,
    vocabulary: Vocabulary = Vocabulary(),
) -> DataFrame:
    """Build the feature table for a known vocabulary as a single lazy plan that reads each input once."""
    txn_summary = summarize_known_types(transactions, study, vocabulary.types)
    return _assemble_features(
        join_profiles(population, profiles),
        txn_summary,
        build_balance_features(balances, study),
        study,
        vocabulary,
    )


def fit_features(
    population: DataFrame,
    transactions: DataFrame,
    balances: DataFrame,
    profiles: DataFrame,
    study: Study = STUDY,
) -> tuple[DataFrame, Vocabulary]:
    """Fit the vocabulary on the population and build its feature table, reading the transactions once."""
    account_profiles = join_profiles(population, profiles)
    actions = [
        lambda: fit_type_vocabulary(transactions, population, study),
        lambda: materialize(build_balance_features(balances, study)),
        lambda: ProfileVocabulary.fit(account_profiles, study.max_levels),
        lambda: require_unique_profiles(profiles),
    ]
    (txn_summary, type_vocabulary), balance_features, profile_vocabulary, _ = (
        run_concurrently(population.sparkSession, actions)
    )
    vocabulary = Vocabulary(profile_vocabulary, type_vocabulary)
    return (
        _assemble_features(
            account_profiles, txn_summary, balance_features, study, vocabulary
        ),
        vocabulary,
    )


def build_feature_vectors(
    features: DataFrame,
    feature_cols: Sequence[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Assemble `feature_cols` into a float32 `features` array, replacing null and non-finite values with 0."""
    float_casts = ", ".join(
        f"try_cast({quoted(name)} AS float)" for name in feature_cols
    )
    vector_expr = (
        f"transform(array({float_casts}), x -> IF(abs(x) < float('inf'), x, float(0)))"
    )
    return features.selectExpr(
        "account_id", *passthrough_cols, f"{vector_expr} AS features"
    )


def attach_vectors(accounts: DataFrame, vectors: DataFrame) -> DataFrame:
    """Inner join accounts to the output of `build_feature_vectors`, dropping accounts without a vector.

    Spark's size estimates assume one element per array. Without the sort-merge join hint, it would
    collect vectors totalling hundreds of times the broadcast threshold on the driver.
    """
    return accounts.join(vectors.hint("merge"), "account_id")


def model_inputs(
    vectors: DataFrame, labels: DataFrame, scoring_accounts: DataFrame
) -> DataFrame:
    """Assign labelled accounts to the 'train' split and scoring accounts to 'test', dropping those without features."""
    accounts = labels.withColumn("split", F.lit("train")).unionByName(
        scoring_accounts.withColumn("split", F.lit("test")), allowMissingColumns=True
    )
    return attach_vectors(accounts, vectors).select(
        "account_id", "split", *LABEL_COLUMNS, "features"
    )
