"""Reference SQL for the expected contents of the tables in `accounts` once all files are processed."""

from lapsecast.plans.shared_sql import BALANCES, LEGS

ACCOUNT_TOTALS = f"""
WITH {LEGS}
SELECT account_id, side, count(trx_amt) AS txn_count, coalesce(sum(trx_amt), 0) AS amt_sum,
    coalesce(avg(trx_amt), 0) AS amt_mean,
    coalesce(stddev_samp(trx_amt), 0) AS amt_std, coalesce(max(trx_amt), 0) AS amt_max,
    count(DISTINCT day) AS active_days, max(trx_datetime) AS last_txn_at
FROM span GROUP BY ALL
"""

ACTIVITY_PERIODS = f"""
WITH {LEGS},
days AS (
    SELECT *, coalesce(day - lag(day) OVER (PARTITION BY account_id ORDER BY day) > 30, true) AS starts
    FROM (SELECT DISTINCT account_id, day FROM span)
)
SELECT account_id, min(day) AS first_date, max(day) AS last_date, count(*) AS active_days,
    CASE WHEN max(day) + 30 <= '2024-06-30' THEN max(day) + 30 END AS churn_date
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY account_id ORDER BY day) AS period FROM days) GROUP BY account_id,
    period
"""

LATEST_BALANCE = f"""
WITH {BALANCES}
SELECT account_id, max(day) AS balance_date, avg(balance) FILTER (day = last_day) AS balance,
    count(DISTINCT day) FILTER (b.balance <= 0) AS empty_days, max(day) FILTER (b.balance > 0) AS last_funded_on
FROM (SELECT *, max(day) OVER (PARTITION BY account_id) AS last_day FROM balances) b GROUP BY account_id
"""
