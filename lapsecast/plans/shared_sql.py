"""SQL fragments shared by the `*_sql` modules.

Those modules define each job's expected output under its default settings, using naive DuckDB queries
such as all-pairs joins. Tests compare the jobs against these reference queries; no job runs them.
"""


def is_nan(expr: str) -> str:
    """Build a string-based NaN check, since DuckDB may evaluate `isnan` from Parquet statistics, which omit NaN."""
    return f"(({expr})::VARCHAR LIKE '%nan')"


MODELS = ("cox", "rf", "aft", "h30", "h60", "h90")
HORIZONS = (30, 60, 90)
WINDOWS = (1, 3, 7, 14, 30, 60, 90)

# Each model's percentage weight in the default risk blend.
BLEND_PERCENT = (
    "CASE model WHEN 'cox' THEN 25 WHEN 'rf' THEN 20 WHEN 'aft' THEN 25 ELSE 10 END"
)

POPULATION = "population AS (SELECT account_id FROM train_labels UNION SELECT account_id FROM test_accounts)"

TRANSACTIONS = f"""txns AS (
    SELECT * REPLACE (CASE WHEN NOT {is_nan('trx_amt')} THEN trx_amt END AS trx_amt), trx_datetime::DATE AS day
    FROM wallet_txns
)"""

LEGS = f"""{POPULATION}, {TRANSACTIONS},
all_legs AS (
    SELECT src_account AS account_id, 'out' AS side, * FROM txns
    UNION ALL SELECT dst_account, 'in', * FROM txns
),
legs AS (SELECT * FROM all_legs WHERE account_id IN (FROM population)),
history AS (SELECT * FROM legs WHERE day BETWEEN '2024-01-01' AND '2024-03-31'),
span AS (SELECT * FROM legs WHERE day BETWEEN '2024-01-01' AND '2024-06-30')"""

BALANCES = f"""balances AS (
    SELECT account_id, balance_date AS day, available_balance AS balance
    FROM dayend_balance WHERE NOT {is_nan('available_balance')}
)"""

OPENED_AT = r"""CASE
    WHEN regexp_full_match(account_open_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:[0-5]\d)?')
    AND account_open_date >= '0001' THEN try_cast(account_open_date AS TIMESTAMP) END"""

PROFILE_COLUMNS = f"""coalesce(account_type, 'missing') AS account_type, {OPENED_AT} AS account_open_date,
    coalesce(gender, 'missing') AS gender, coalesce(region, 'missing') AS region"""

PROFILES = f"profiles AS (SELECT account_id, {PROFILE_COLUMNS} FROM population LEFT JOIN kyc USING (account_id))"

SLUG = "trim(regexp_replace(lower(trx_type), '[^\\p{L}\\p{N}]', '_', 'g'), '_')"

LABELLED = (
    "labelled AS (SELECT * FROM prior_oof_scores JOIN train_labels USING (account_id))"
)

VALID_SCORES = f"""valid AS (
    SELECT *, CASE WHEN risk_score >= 0.9 AND surv_prob_30d < 0.9 THEN 'urgent'
                   WHEN surv_prob_90d >= 0.9 THEN 'low' ELSE 'medium' END AS segment
    FROM (SELECT * FROM submitted_scores QUALIFY count(account_id) OVER (PARTITION BY run_date, account_id) = 1)
    WHERE risk_score >= 0 AND NOT {is_nan('risk_score + surv_prob_30d')} AND 1 >= surv_prob_30d
        AND surv_prob_30d >= surv_prob_60d AND surv_prob_60d >= surv_prob_90d AND surv_prob_90d >= 0
),
latest AS (SELECT * FROM valid WHERE run_date = (SELECT max(run_date) FROM submitted_scores))"""

# These expressions expect a self-join of accounts aliased as `a` and `b`.
COMPARABLE = """a.event_flag = 1
    AND (b.duration_days > a.duration_days OR b.duration_days = a.duration_days AND b.event_flag = 0)"""
CONCORDANCE = "avg((a.risk > b.risk)::DOUBLE + (a.risk = b.risk)::DOUBLE / 2)"


def unpivot_risks_sql(table: str, models: tuple[str, ...] = MODELS) -> str:
    """Build a query that unpivots `table` by model, adding `model` and `risk` columns."""
    return " UNION ALL ".join(
        f"SELECT *, '{m}' AS model, risk_{m}::DOUBLE AS risk FROM {table}"
        for m in models
    )


def unpivot_survival_probs_sql(table: str) -> str:
    """Build a query that unpivots `table` by model and horizon, adding `model`, `horizon` and `chance` columns."""
    return " UNION ALL ".join(
        f"SELECT *, '{model}' AS model, {h} AS horizon, prob_{h}_{suffix}::DOUBLE AS chance FROM {table}"
        for h in HORIZONS
        for model, suffix in {
            "cox": "cox",
            "rf": "rf",
            "aft": "aft",
            "horizon_classifier": f"h{h}",
        }.items()
    )


def average_rank_sql(expr: str, partition_by: str = "1") -> str:
    """Build an expression for the ascending rank of `expr` within its partition, averaged over ties."""
    tie_count = f"count(*) OVER (PARTITION BY {partition_by}, {expr})"
    return f"(rank() OVER (PARTITION BY {partition_by} ORDER BY {expr}) + ({tie_count} - 1) / 2)"


def days_between_sql(start_expr: str, end_date: str) -> str:
    return f"greatest(0, floor((epoch(TIMESTAMP '{end_date}') - epoch({start_expr})) / 86400))::INT"
