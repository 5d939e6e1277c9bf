"""Account profile features: tenure and one-hot encoded categories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsecast.functions.days import full_days_before
from lapsecast.functions.text import make_unique_slugs, parse_timestamp, quoted
from lapsecast.operators.joins import (
    collect_bounded,
    join_without_broadcast,
    join_lookup,
)
from lapsecast.operators.reshape import unpivot_variants
from lapsecast.settings import MISSING
from lapsecast.sources.schemas import try_cast_column

CATEGORIES = ("account_type", "gender", "region")
OPEN_DATE = "account_open_date"


def require_unique_profiles(profiles: DataFrame) -> None:
    """Raise if an account has multiple profiles, which would silently duplicate its feature row."""
    duplicate = (
        profiles.groupBy("account_id")
        .count()
        .filter("count > 1 AND account_id IS NOT NULL")
        .first()
    )
    if duplicate:
        raise ValueError(f"Account {duplicate.account_id!r} has more than one profile")


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Fill null categories with 'missing' and cast the opening date to a timestamp, or null if invalid."""
    dtypes = dict(profiles.dtypes)
    cleaned_cols = {
        name: F.coalesce(F.col(name).cast("string"), F.lit(MISSING))
        for name in CATEGORIES
        if name in dtypes
    }
    if OPEN_DATE not in dtypes:
        cleaned_cols[OPEN_DATE] = F.lit(None).cast("timestamp_ntz")
    elif dtypes[OPEN_DATE] == "string":
        cleaned_cols[OPEN_DATE] = parse_timestamp(F.col(OPEN_DATE))
    else:
        cleaned_cols[OPEN_DATE] = try_cast_column(
            OPEN_DATE, dtypes[OPEN_DATE], "timestamp_ntz"
        )
    return profiles.withColumns(cleaned_cols)


def join_profiles(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join accounts to their profiles and clean the profile columns."""
    return clean_profiles(join_without_broadcast(accounts, profiles, "left"))


def days_since_opening(cutoff: date) -> Column:
    """Return full days from opening to the start of the cutoff day, or 0 if the opening date is later or null."""
    return F.coalesce(full_days_before(F.col(OPEN_DATE), cutoff), F.lit(0))


def unpivot_categories(
    profiles: DataFrame,
    id_cols: Sequence[str],
    extra_dimensions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Unpivot categories into `dimension` and `cohort`, with one row per account and category."""
    dimensions = {
        name: F.col(name) for name in CATEGORIES if name in profiles.columns
    } | dict(extra_dimensions or {})
    return unpivot_variants(
        profiles,
        id_cols,
        [{"dimension": name, "cohort": level} for name, level in dimensions.items()],
    )


def distinct_category_levels(profiles: DataFrame) -> DataFrame:
    return (
        unpivot_categories(profiles, []).distinct().withColumnRenamed("cohort", "level")
    )


def build_long_profile_features(
    profiles: DataFrame, levels: DataFrame, cutoff: date
) -> DataFrame:
    """Return tenure and one-hot indicators, one row per account and feature. Feature names use the raw levels."""
    unpivoted = unpivot_categories(
        profiles.withColumn("_tenure", days_since_opening(cutoff)),
        ["account_id", "_tenure"],
        {"tenure_days": F.lit("")},
    )
    is_tenure = F.col("dimension") == "tenure_days"
    feature_value = F.when(is_tenure, F.col("_tenure")).otherwise(
        (F.col("cohort") == F.col("level")).cast("int")
    )
    return join_lookup(unpivoted, levels, ["dimension"], "left").select(
        "account_id",
        F.concat_ws("_", "dimension", "level").alias("feature"),
        feature_value.cast("long").alias("feature_value"),
    )


@dataclass(frozen=True)
class ProfileVocabulary:
    """The category levels and extra profile columns used as features."""

    levels: Mapping[str, Sequence[str]] = field(default_factory=dict)
    extras: Sequence[str] = ()

    @classmethod
    def fit(cls, profiles: DataFrame, max_levels: int) -> ProfileVocabulary:
        category_cols = [name for name in CATEGORIES if name in profiles.columns]
        level_rows = (
            collect_bounded(
                distinct_category_levels(profiles), max_levels, "category levels"
            )
            if category_cols
            else []
        )
        levels = {
            name: sorted(row.level for row in level_rows if row.dimension == name)
            for name in category_cols
        }
        return cls(
            levels,
            [
                name
                for name in profiles.columns
                if name not in ("account_id", OPEN_DATE, *CATEGORIES)
            ],
        )

    def indicators(self, category: str) -> list[str]:
        """Return the one-hot column names, slugified because Spark resolves Parquet column names case-insensitively."""
        return [
            f"{category}_{slug}" for slug in make_unique_slugs(self.levels[category])
        ]

    def columns(self) -> list[str]:
        return [
            *self.extras,
            "tenure_days",
            *(name for category in self.levels for name in self.indicators(category)),
        ]


def build_profile_features(
    profiles: DataFrame,
    cutoff: date,
    vocabulary: ProfileVocabulary = ProfileVocabulary(),
) -> DataFrame:
    """Return one feature row per account. Vocabulary levels and columns absent from the data are zero-filled."""

    def get_column_or_missing(name: str) -> Column:
        return F.col(quoted(name)) if name in profiles.columns else F.lit(MISSING)

    extra_cols = {
        name: F.coalesce(get_column_or_missing(name).try_cast("double"), F.lit(0.0))
        for name in vocabulary.extras
    }
    level_positions = {
        f"_{name}": F.array_position(F.lit(list(levels)), get_column_or_missing(name))
        for name, levels in vocabulary.levels.items()
        if levels
    }
    one_hot_exprs = (
        f"INT(_{category} = {position}) AS {quoted(name)}"
        for category in vocabulary.levels
        for position, name in enumerate(vocabulary.indicators(category), start=1)
    )
    encoded = profiles.withColumns(
        {**extra_cols, "tenure_days": days_since_opening(cutoff), **level_positions}
    )
    return encoded.selectExpr(
        "account_id", *map(quoted, extra_cols), "tenure_days", *one_hot_exprs
    )
