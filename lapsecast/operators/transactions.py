"""Transaction features: totals, recency, trailing windows and the most frequent types.

Transactions are scanned once into a *summary* with one row per account, side and type. Partial
aggregation reduces a hot key to one row per task, which limits skew. Both the type vocabulary
and all features are then derived from the summary.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from lapsecast.functions.days import DayBitmap, full_days_before
from lapsecast.functions.text import make_unique_slugs, quoted, sql_columns
from lapsecast.operators.joins import join_without_broadcast
from lapsecast.settings import SIDES, Period, Study
from lapsecast.sources import files
from lapsecast.sources.scratch import materialize

# A single task merges all summary rows of an account, so cap the number of types per side.
MAX_SUMMARY_TYPES = 1_000


def to_transaction_legs(transactions: DataFrame, period: Period) -> DataFrame:
    """Unpivot each transaction in the period into an 'out' leg for the payer and an 'in' leg for the payee.

    Adds account_id, side and activity_date. A self-transfer produces both legs.
    """
    passthrough_cols = [
        name
        for name in transactions.columns
        if name not in ("src_account", "dst_account")
    ]
    period_transactions = transactions.filter(period.holds_time("trx_datetime")).select(
        *passthrough_cols,
        F.col("trx_datetime").cast("date").alias("activity_date"),
        F.col("src_account").alias("out"),
        F.col("dst_account").alias("in"),
    )
    legs = period_transactions.unpivot(
        [*passthrough_cols, "activity_date"], list(SIDES), "side", "account_id"
    )
    return legs.filter(F.col("account_id").isNotNull()).select(
        "account_id", "side", "activity_date", *passthrough_cols
    )


def filter_to_population(df: DataFrame, population: DataFrame) -> DataFrame:
    """Filter to the accounts in `population`, which must be unique. Apply after aggregating to avoid skew.

    Uses an inner join because Spark would push a semi join below the aggregate and look up every raw row.
    """
    return join_without_broadcast(df, population.select("account_id"))


def summarize_legs(history_legs: DataFrame, study: Study) -> DataFrame:
    """Aggregate the legs in the study's history by account, side and type. Also supports streaming input."""
    agg_exprs = {
        "txn_rows": "count(*)",
        "last_txn_at": "max(trx_datetime)",
        "amt_variance": "var_pop(trx_amt)",
        "amt_min": "min(trx_amt)",
        "amt_max": "max(trx_amt)",
    }
    for suffix, days in study.lookbacks.items():
        window_filter = (
            f"FILTER (WHERE activity_date >= DATE'{study.window(days).first}')"
        )
        agg_exprs[f"txn_count_{suffix}"] = f"count(trx_amt) {window_filter}"
        agg_exprs[f"amt_sum_{suffix}"] = f"sum(trx_amt) {window_filter}"
    active_days = DayBitmap(study.history).collect("activity_date")
    return history_legs.groupBy("account_id", "side", "trx_type").agg(
        *sql_columns(agg_exprs), *active_days
    )


def rank_types(summary: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` most frequent types per side, breaking ties in code point order."""
    counts = (
        summary.filter(F.col("trx_type").isNotNull())
        .groupBy("side", "trx_type")
        .agg(F.sum("txn_rows").alias("txn_rows"))
    )
    rank = F.row_number().over(
        Window.partitionBy("side").orderBy(F.desc("txn_rows"), "trx_type")
    )
    return counts.select(
        "side", rank.alias("type_rank"), "trx_type", "txn_rows"
    ).filter(F.col("type_rank") <= top_n)


@dataclass(frozen=True)
class TypeVocabulary:
    """The transaction types that get feature columns, per side and in descending order of frequency."""

    types: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def of(cls, ranked_types: Iterable[Row]) -> TypeVocabulary:
        rows = sorted(ranked_types, key=lambda row: row.type_rank)
        return cls(
            {side: [row.trx_type for row in rows if row.side == side] for side in SIDES}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json_atomic(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TypeVocabulary:
        return cls(**files.read_json(spark, path))

    def prefixes(self, side: str) -> dict[str, str]:
        """Map each type to its column name prefix. Colliding slugs are numbered."""
        types = self.types.get(side, ())
        return {
            trx_type: f"{side}_{slug}"
            for trx_type, slug in zip(types, make_unique_slugs(types))
        }

    def columns(self) -> list[str]:
        prefixes = (prefix for side in SIDES for prefix in self.prefixes(side).values())
        return [
            f"{prefix}_{measure}" for prefix in prefixes for measure in ("count", "sum")
        ]

    def slot(self) -> Column:
        """Return the 1-based index of a row's type in its side's vocabulary, or 0 or null if absent."""
        out_types, in_types = (
            F.lit(list(self.types.get(side, ()))).cast("array<string>")
            for side in SIDES
        )
        return F.array_position(
            F.when(F.col("side") == "out", out_types).otherwise(in_types),
            F.col("trx_type"),
        )


def summarize_known_types(
    transactions: DataFrame, study: Study, vocabulary: TypeVocabulary = TypeVocabulary()
) -> DataFrame:
    """Build the summary with out-of-vocabulary types grouped under null, which bounds the rows per account."""
    in_vocabulary = vocabulary.slot() > 0 if vocabulary.columns() else F.lit(False)
    return summarize_legs(
        to_transaction_legs(transactions, study.history).withColumn(
            "trx_type", F.when(in_vocabulary, F.col("trx_type"))
        ),
        study,
    )


def fit_type_vocabulary(
    transactions: DataFrame, population: DataFrame, study: Study
) -> tuple[DataFrame, TypeVocabulary]:
    """Return a summary covering the population and a vocabulary of the population's most frequent types."""
    summary = materialize(
        filter_to_population(
            summarize_legs(to_transaction_legs(transactions, study.history), study),
            population,
        )
    )
    ranked = rank_types(summary, max(study.top_types, MAX_SUMMARY_TYPES + 1)).collect()
    vocabulary = TypeVocabulary.of(
        row for row in ranked if row.type_rank <= study.top_types
    )
    if any(row.type_rank > MAX_SUMMARY_TYPES for row in ranked):
        # With high-cardinality types, a hot account may have millions. Rescan to group the out-of-vocabulary ones.
        summary = summarize_known_types(transactions, study, vocabulary)
    return summary, vocabulary


def total_columns(side: str) -> list[str]:
    measures = ("txn_count", "amt_sum", "amt_mean", "amt_std", "amt_max", "active_days")
    return [f"{side}_{measure}_total" for measure in measures]


def recency_column(side: str) -> str:
    return f"{side}_days_since_last_txn"


def window_columns(side: str, study: Study) -> list[str]:
    measures = ("txn_count", "amt_sum", "amt_mean", "active_days")
    return [
        f"{side}_{measure}_{days}d" for days in study.windows for measure in measures
    ]


def _with_squared_deviations(summary: DataFrame) -> DataFrame:
    """Add each type's sum of squared deviations from the side's mean. Numerically stable for large, similar amounts."""
    side_window = Window.partitionBy("account_id", "side")
    count = F.col("txn_count_total")
    amount = F.col("amt_sum_total")
    mean_diff = F.try_divide(amount, count) - F.try_divide(
        F.sum(amount).over(side_window), F.sum(count).over(side_window)
    )
    return summary.withColumn(
        "squares", count * (F.col("amt_variance") + mean_diff * mean_diff)
    )


def _aggregate_side_features(
    summary: DataFrame, study: Study, vocabulary: TypeVocabulary
) -> DataFrame:
    """Aggregate the summary across types into one row per account and side."""
    type_stats = _with_squared_deviations(summary.repartition("account_id"))
    agg_exprs = {
        "last_txn_at": "max(last_txn_at)",
        "amt_std_total": "IF(min(amt_min) < max(amt_max), sqrt(sum(squares) / (sum(txn_count_total) - 1)), 0)",
        "amt_max_total": "max(amt_max)",
    }
    day_bitmap = DayBitmap(study.history)
    derived_cols = {
        "days_since_last_txn": full_days_before(F.col("last_txn_at"), study.cutoff)
    }
    for suffix, days in study.lookbacks.items():
        agg_exprs[f"txn_count_{suffix}"] = count = f"sum(txn_count_{suffix})"
        agg_exprs[f"amt_sum_{suffix}"] = amount = f"sum(amt_sum_{suffix})"
        agg_exprs[f"amt_mean_{suffix}"] = f"try_divide({amount}, {count})"
        derived_cols[f"active_days_{suffix}"] = day_bitmap.count(study.window(days))

    if num_slots := max(map(len, vocabulary.types.values()), default=0):
        type_stats = type_stats.withColumn("slot", vocabulary.slot())
        for slot in range(1, num_slots + 1):
            agg_exprs[f"type_{slot}_count"] = (
                f"sum(txn_count_total) FILTER (WHERE slot = {slot})"
            )
            agg_exprs[f"type_{slot}_sum"] = (
                f"sum(amt_sum_total) FILTER (WHERE slot = {slot})"
            )
    aggregated = type_stats.groupBy("account_id", "side").agg(
        *sql_columns(agg_exprs), *day_bitmap.union()
    )
    return aggregated.withColumns(derived_cols).drop("last_txn_at", *day_bitmap.columns)


def _side_column_map(
    side: str, study: Study, vocabulary: TypeVocabulary
) -> dict[str, str]:
    """Map a side's feature columns, in output order, to their source columns in `_aggregate_side_features`."""
    core_cols = (
        *total_columns(side),
        recency_column(side),
        *window_columns(side, study),
    )
    column_map = {name: name.removeprefix(f"{side}_") for name in core_cols}
    for slot, prefix in enumerate(vocabulary.prefixes(side).values(), start=1):
        column_map |= {
            f"{prefix}_count": f"type_{slot}_count",
            f"{prefix}_sum": f"type_{slot}_sum",
        }
    return column_map


def with_transaction_features(
    accounts: DataFrame,
    summary: DataFrame,
    study: Study,
    vocabulary: TypeVocabulary = TypeVocabulary(),
) -> DataFrame:
    """Add both sides' features to `accounts`. Nulls default to 0, or to `study.silent_recency` for recency."""
    side_features = _aggregate_side_features(summary, study, vocabulary)
    side_structs = side_features.select(
        "account_id", "side", F.struct(*side_features.columns[2:]).alias("measures")
    )
    pivot_exprs = {
        f"_{side}": f"first(measures) FILTER (WHERE side = '{side}')" for side in SIDES
    }
    pivoted = side_structs.groupBy("account_id").agg(*sql_columns(pivot_exprs))

    fill_values = {recency_column(side): study.silent_recency for side in SIDES}
    feature_exprs = (
        f"coalesce(_{side}.{source}, {fill_values.get(name, 0)}) AS {quoted(name)}"
        for side in SIDES
        for name, source in _side_column_map(side, study, vocabulary).items()
    )
    return join_without_broadcast(accounts, pivoted, "left").selectExpr(
        *map(quoted, accounts.columns), *feature_exprs
    )
