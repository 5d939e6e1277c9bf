"""Reference SQL for the jobs in `inputs`."""

from lapsecast.plans.shared_sql import (
    BALANCES,
    LEGS,
    OPENED_AT,
    POPULATION,
    PROFILES,
    SLUG,
    TRANSACTIONS,
    is_nan,
)

SCAN_TRANSACTIONS = f"WITH {TRANSACTIONS} SELECT * EXCLUDE (day) FROM txns"

SCAN_BALANCES = f"""
SELECT account_id, balance_date,
    CASE WHEN NOT {is_nan('available_balance')} THEN available_balance END AS available_balance
FROM dayend_balance
"""

BASE_POPULATION = f"WITH {POPULATION} SELECT * FROM population"

POPULATION_PROFILES = f"WITH {POPULATION}, {PROFILES} SELECT * FROM profiles"

HISTORY_TRANSACTIONS = (
    f"{SCAN_TRANSACTIONS} WHERE day BETWEEN '2024-01-01' AND '2024-03-31'"
)

HISTORY_LEGS = f"""
WITH {LEGS}
SELECT account_id, side, day AS activity_date, trx_datetime, trx_type, trx_amt, file_date
FROM all_legs WHERE account_id IS NOT NULL AND day BETWEEN '2024-01-01' AND '2024-03-31'
"""

POPULATION_LEGS = f"{HISTORY_LEGS} AND account_id IN (FROM population)"

TYPE_SLUGS = f"""
SELECT trx_type, {SLUG} AS slug, count(*) AS txn_rows FROM wallet_txns WHERE trx_type IS NOT NULL GROUP BY trx_type
"""

INGEST_TEXT_TRANSACTIONS = r"""
WITH trimmed AS (SELECT *, trim(trx_datetime, ' ') AS t, trim(trx_amt, ' ') AS amount FROM txn_text_feed),
typed AS (
    SELECT line_id, src_account, dst_account,
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:[0-5]\d)?') AND t >= '0001'
             THEN try_cast(t AS TIMESTAMP) END AS trx_datetime,
        trx_type,
        CASE WHEN regexp_full_match(amount, '[+-]?\d+(\.\d+)?') THEN try_cast(amount AS DOUBLE) END AS trx_amt
    FROM trimmed
)
SELECT *, CASE WHEN trx_datetime IS NULL THEN 'bad_time'
               WHEN trx_datetime::DATE BETWEEN '2024-01-01' AND '2024-03-31' THEN 'kept'
               ELSE 'outside_history' END AS status
FROM typed
"""

_NOT_IN_POPULATION = "NOT coalesce({} IN (FROM population), false)"
_QUALITY_RULES = {
    "wallet_txns": {
        "null_account": "src_account IS NULL OR dst_account IS NULL",
        "null_time": "trx_datetime IS NULL",
        "outside_history": "trx_datetime::DATE NOT BETWEEN '2024-01-01' AND '2024-03-31'",
        "missing_amount": f"trx_amt IS NULL OR {is_nan('trx_amt')}",
        "negative_amount": "trx_amt < 0",
        "late": "file_date > trx_datetime::DATE",
        "self_transfer": "src_account = dst_account",
        "not_in_population": f"{_NOT_IN_POPULATION.format('src_account')} AND {_NOT_IN_POPULATION.format('dst_account')}",
        "repeated": "row_number() OVER (PARTITION BY src_account, dst_account, trx_datetime, trx_type, trx_amt) > 1",
    },
    "dayend_balance": {
        "outside_history": "balance_date NOT BETWEEN '2024-01-01' AND '2024-03-31'",
        "missing_balance": f"available_balance IS NULL OR {is_nan('available_balance')}",
        "not_in_population": _NOT_IN_POPULATION.format("account_id"),
        "repeated": "row_number() OVER (PARTITION BY account_id, balance_date) > 1",
    },
    "kyc": {
        "invalid_open_date": f"({OPENED_AT}) IS NULL",
        "opened_after_cutoff": f"({OPENED_AT}) >= '2024-04-01'",
        "not_in_population": _NOT_IN_POPULATION.format("account_id"),
    },
    "train_labels": {
        "also_in_test": "account_id IN (SELECT account_id FROM test_accounts)",
        "censored_early": "event_flag = 0 AND duration_days <= 90",
    },
}

INPUT_QUALITY_REPORT = f"WITH {POPULATION} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) AS rows_total, count(*) FILTER (hit) AS rows_hit
        FROM (SELECT {predicate} AS hit FROM {table})"""
    for table, rules in _QUALITY_RULES.items()
    for rule, predicate in rules.items()
)

POPULATION_COVERAGE = f"""
WITH {LEGS}, {BALANCES}
SELECT account_id,
    account_id IN (SELECT account_id FROM train_labels) AS in_train,
    account_id IN (SELECT account_id FROM test_accounts) AS in_test,
    account_id IN (SELECT account_id FROM kyc) AS has_kyc,
    (SELECT count(*) FROM history h WHERE h.account_id = p.account_id AND side = 'out') AS out_rows,
    (SELECT count(*) FROM history h WHERE h.account_id = p.account_id AND side = 'in') AS in_rows,
    (SELECT count(DISTINCT day) FROM balances b
     WHERE b.account_id = p.account_id AND day BETWEEN '2024-01-01' AND '2024-03-31') AS balance_dates,
    account_id IN (SELECT account_id FROM balances WHERE day = '2024-03-31') AS has_cutoff_balance
FROM population p
"""
