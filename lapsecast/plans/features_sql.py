"""Reference SQL for the jobs in `features`."""

from lapsecast.plans.shared_sql import (
    BALANCES,
    COMPARABLE,
    CONCORDANCE,
    LEGS,
    POPULATION,
    PROFILES,
    SLUG,
    WINDOWS,
    days_between_sql,
)

_BALANCE_STATISTICS = {
    "mean": "avg",
    "std": "stddev_samp",
    "min": "min",
    "max": "max",
    "days": "count",
}


def _transaction_measures(cutoff: str) -> dict[str, str]:
    measures = {}
    for side in ("out", "in"):
        filter_clause = f"FILTER (side = '{side}')"
        measures |= {
            f"{side}_txn_count_total": f"count(trx_amt) {filter_clause}",
            f"{side}_amt_sum_total": f"sum(trx_amt) {filter_clause}",
            f"{side}_amt_mean_total": f"avg(trx_amt) {filter_clause}",
            f"{side}_amt_std_total": f"stddev_samp(trx_amt) {filter_clause}",
            f"{side}_amt_max_total": f"max(trx_amt) {filter_clause}",
            f"{side}_active_days_total": f"count(DISTINCT day) {filter_clause}",
            f"{side}_days_since_last_txn": days_between_sql(
                f"max(trx_datetime) {filter_clause}", cutoff
            ),
        }
        for w in WINDOWS:
            filter_clause = f"FILTER (side = '{side}' AND age < {w})"
            measures |= {
                f"{side}_txn_count_{w}d": f"count(trx_amt) {filter_clause}",
                f"{side}_amt_sum_{w}d": f"sum(trx_amt) {filter_clause}",
                f"{side}_amt_mean_{w}d": f"avg(trx_amt) {filter_clause}",
                f"{side}_active_days_{w}d": f"count(DISTINCT day) {filter_clause}",
            }
    return measures


def _balance_measures() -> dict[str, str]:
    measures = {
        f"bal_{name}_total": f"{agg}(balance)"
        for name, agg in _BALANCE_STATISTICS.items()
    }
    measures["bal_last"] = "avg(balance) FILTER (age = 0)"
    for w in WINDOWS:
        measures |= {
            f"bal_{name}_{w}d": f"{agg}(balance) FILTER (age < {w})"
            for name, agg in _BALANCE_STATISTICS.items()
        }
        measures[f"zero_bal_days_{w}d"] = (
            f"count(*) FILTER (age < {w} AND balance <= 0)"
        )
    return measures


def _derived_measures() -> dict[str, str]:
    measures = {
        f"zero_bal_ratio_{w}d": f"zero_bal_days_{w}d / (bal_days_{w}d + 1e-6)"
        for w in WINDOWS
    }
    for w in WINDOWS:
        measures |= {
            f"total_txn_count_{w}d": f"out_txn_count_{w}d + in_txn_count_{w}d",
            f"in_out_count_ratio_{w}d": f"in_txn_count_{w}d / (out_txn_count_{w}d + 1)",
            f"no_activity_{w}d": f"(total_txn_count_{w}d = 0)::INT",
            f"net_flow_{w}d": f"in_amt_sum_{w}d - out_amt_sum_{w}d",
            f"in_out_amt_ratio_{w}d": f"in_amt_sum_{w}d / nullif(out_amt_sum_{w}d + 1, 0)",
        }
    return measures | {
        "days_since_last_any_txn": "least(out_days_since_last_txn, in_days_since_last_txn)",
        "activity_rate_7_vs_30": "(total_txn_count_7d + 1) / (total_txn_count_30d + 1)",
        "activity_rate_30_vs_90": "(total_txn_count_30d + 1) / (total_txn_count_90d + 1)",
        "bal_last_vs_30d_mean": "bal_last / nullif(bal_mean_30d + 1, 0)",
    }


def _zero_fill_sql(measures: dict[str, str]) -> str:
    return ", ".join(f"coalesce({sql}, 0) AS {name}" for name, sql in measures.items())


def _core_features_sql(cutoff: str) -> str:
    def feature_block_sql(table: str, measures: dict[str, str]) -> str:
        history_sql = f"SELECT *, DATE '{cutoff}' - day AS age FROM {table} WHERE age BETWEEN 0 AND 90"
        join_sql = f"population LEFT JOIN ({history_sql}) USING (account_id)"
        return (
            f"SELECT account_id, {_zero_fill_sql(measures)} FROM {join_sql} GROUP BY 1"
        )

    return f"""
    WITH {LEGS}, {BALANCES}, {PROFILES}
    SELECT *, {_zero_fill_sql(_derived_measures())}
    FROM (SELECT account_id, {days_between_sql("account_open_date", cutoff)} AS tenure_days FROM profiles)
    JOIN ({feature_block_sql("legs", _transaction_measures(cutoff))}) USING (account_id)
    JOIN ({feature_block_sql("balances", _balance_measures())}) USING (account_id)
    """


def _select_features_sql(pattern: str) -> str:
    return f"SELECT account_id, COLUMNS('^({pattern})$') FROM ({CORE_FEATURES})"


def _unpivot_features_sql(features_sql: str) -> str:
    cast_sql = f"SELECT account_id, COLUMNS(* EXCLUDE (account_id))::DOUBLE FROM ({features_sql})"
    return f"UNPIVOT ({cast_sql}) ON COLUMNS(* EXCLUDE (account_id)) INTO NAME feature VALUE x"


CORE_FEATURES = _core_features_sql("2024-03-31")
TXN_TOTALS = _select_features_sql("(out|in)_.*_total")
TXN_RECENCY = _select_features_sql("(out|in)_days_since_last_txn")
TXN_WINDOWS = _select_features_sql(
    r"(out|in)_(txn_count|amt_sum|amt_mean|active_days)_\d+d"
)
BALANCE_TOTALS = _select_features_sql("bal_.*_total")
BALANCE_AT_CUTOFF = _select_features_sql("bal_last")
BALANCE_WINDOWS = _select_features_sql(r"bal_[a-z]+_\d+d")
ZERO_BALANCE = _select_features_sql("zero_bal_.*")
INTERACTION_FEATURES = _select_features_sql(
    "(total_|in_out_|no_activity|net_flow|days_since|activity_rate|bal_last_vs).*"
)
TENURE_DAYS = _select_features_sql("tenure_days")

PROFILE_FEATURES = f"""
WITH {POPULATION}, {PROFILES},
own AS (UNPIVOT (SELECT * EXCLUDE (account_open_date) FROM profiles)
    ON account_type, gender, region INTO NAME category VALUE level)
SELECT account_id, 'tenure_days' AS feature, {days_between_sql("account_open_date", "2024-03-31")}::BIGINT AS feature_value
    FROM profiles
UNION ALL
SELECT account_id, category || '_' || known.level, (own.level = known.level)::BIGINT
FROM own JOIN (SELECT DISTINCT category, level FROM own) known USING (category)
"""

_TOP_TYPES_CTE = f"""top_types AS (
    SELECT side, row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, trx_type)::INT AS type_rank,
        trx_type, {SLUG} AS slug, count(*) AS txn_rows
    FROM history WHERE trx_type IS NOT NULL GROUP BY side, trx_type QUALIFY type_rank <= 12
)"""

TOP_TXN_TYPES = f"WITH {LEGS}, {_TOP_TYPES_CTE} SELECT * FROM top_types"

TXN_TYPE_FEATURES = f"""
WITH {LEGS}, {_TOP_TYPES_CTE}
SELECT account_id, side, trx_type, count(trx_amt) AS txn_count, coalesce(sum(trx_amt), 0) AS amt_sum
FROM (SELECT * FROM population, top_types) LEFT JOIN history USING (account_id, side, trx_type) GROUP BY ALL
"""

_FEATURE_NAMES = (
    "tenure_days",
    *_transaction_measures("2024-03-31"),
    *_balance_measures(),
    *_derived_measures(),
)

ASSEMBLE_MODEL_INPUTS = f"""
SELECT account_id, split, duration_days, event_flag,
    [{", ".join(f"{name}::FLOAT" for name in _FEATURE_NAMES)}] AS features
FROM (SELECT *, 'train' AS split FROM train_labels UNION ALL BY NAME SELECT *, 'test' AS split FROM test_accounts)
JOIN ({CORE_FEATURES}) USING (account_id)
"""

COMPACT_FEATURE_SCHEMA = f"""
SELECT feature, min(x) AS min_value, max(x) AS max_value,
    CASE WHEN NOT regexp_matches(feature, 'days|txn_count|no_activity')
            THEN CASE WHEN max(abs(x)) > 3.4028234663852886e38 THEN 'double' ELSE 'float' END
         WHEN min(x) >= -128 AND max(x) <= 127 THEN 'tinyint'
         WHEN min(x) >= -32768 AND max(x) <= 32767 THEN 'smallint'
         WHEN min(x) >= -2147483648 AND max(x) <= 2147483647 THEN 'int'
         ELSE 'bigint' END AS narrow_type
FROM ({_unpivot_features_sql(CORE_FEATURES)}) GROUP BY feature
"""

FEATURE_DRIFT = f"""
WITH both_cutoffs AS (
    SELECT *, 1 AS sign FROM ({_unpivot_features_sql(CORE_FEATURES)})
    UNION ALL SELECT *, -1 FROM ({_unpivot_features_sql(_core_features_sql("2024-04-30"))})
)
SELECT feature, avg(x) FILTER (sign = 1) AS mean_before, avg(x) FILTER (sign = -1) AS mean_after,
    max(abs(surplus)) / count(*) FILTER (sign = 1) AS ks_distance
FROM (SELECT *, sum(sign) OVER (PARTITION BY feature ORDER BY round(x, 6)) AS surplus FROM both_cutoffs)
GROUP BY feature
"""

FEATURE_CONCORDANCE_SCREEN = f"""
WITH risks AS (SELECT *, round(x, 6) AS risk FROM ({_unpivot_features_sql(CORE_FEATURES)}) JOIN train_labels USING (account_id))
SELECT feature, coalesce(pairs, 0) AS comparable_pairs, c_index
FROM (SELECT DISTINCT feature FROM risks) LEFT JOIN (
    SELECT feature, count(*) AS pairs, {CONCORDANCE} AS c_index
    FROM risks a JOIN risks b USING (feature) WHERE {COMPARABLE} GROUP BY feature
) USING (feature)
"""
