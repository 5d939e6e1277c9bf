"""SQL equivalents of the jobs in `activity`."""

from lapsecast.plans.shared_sql import BALANCES, LEGS, POPULATION, SLUG

TXN_TYPE_SHARES = f"""
WITH {LEGS}
SELECT account_id, side, count(*) AS txn_count,
    avg((slug = 'p2p')::INT) AS share_p2p,
    avg((slug = 'merchant_payment')::INT) AS share_merchant_payment,
    avg((slug = 'bill_payment')::INT) AS share_bill_payment,
    avg((slug = 'cash_in')::INT) AS share_cash_in,
    avg((slug = 'cash_out')::INT) AS share_cash_out,
    avg((slug NOT IN ('p2p', 'merchant_payment', 'bill_payment', 'cash_in', 'cash_out'))::INT) AS share_other
FROM (SELECT *, coalesce({SLUG}, '') AS slug FROM history WHERE trx_amt IS NOT NULL) GROUP BY ALL
"""

TXN_INTENSITY = f"""
WITH {LEGS}
SELECT account_id, side, count(trx_amt) AS txn_count, count(DISTINCT day) AS active_days,
    coalesce(median(trx_amt), 0) AS amt_median, coalesce(txn_count / nullif(active_days, 0), 0) AS txns_per_active_day
FROM (SELECT account_id, unnest(['out', 'in']) AS side FROM population) LEFT JOIN history USING (account_id, side)
GROUP BY account_id, side
"""

BALANCE_RANGE_TREND = f"""
WITH {POPULATION}, {BALANCES},
history AS (
    SELECT *, max(day) OVER (PARTITION BY account_id) AS last_day
        FROM balances WHERE day BETWEEN '2024-01-01' AND '2024-03-31'
)
SELECT account_id, count(balance) AS bal_rows, coalesce(max(balance) - min(balance), 0) AS bal_range,
    CASE WHEN count(DISTINCT day) > 1 AND bal_range > 0
        THEN regr_slope(balance, day - DATE '2024-01-01') ELSE 0 END AS bal_slope,
    max(day) AS last_balance_date, avg(balance) FILTER (day = last_day) AS last_known_balance
FROM population LEFT JOIN history USING (account_id) GROUP BY account_id
"""

ACTIVITY_DECLINE = f"""
WITH {LEGS},
weekly AS (
    SELECT account_id, week, count(day) AS n, lag(count(day)) OVER (PARTITION BY account_id ORDER BY week) AS n_before
    FROM (SELECT account_id, unnest(range(1, 14)) AS week FROM population)
    LEFT JOIN (SELECT *, (day - DATE '2024-01-01') // 7 + 1 AS week FROM history) USING (account_id, week)
    GROUP BY account_id, week
)
SELECT account_id, count(*) FILTER (n > 0)::INT AS active_weeks,
    first(week ORDER BY n DESC, week) FILTER (n > 0)::INT AS peak_week,
    sum((week - 7) * n) / 182 AS weekly_slope,
    (13 - max(week) FILTER (n_before IS NULL OR n >= n_before))::INT AS falling_weeks
FROM weekly GROUP BY account_id
"""

INACTIVITY_WATCHLIST = f"""
WITH {LEGS}
SELECT account_id, max(trx_datetime) FILTER (side = 'out') AS last_out_at,
    max(trx_datetime) FILTER (side = 'in') AS last_in_at,
    (DATE '2024-03-31' - max(day))::INT AS silent_days, max(day) + 30 AS churn_date
FROM history GROUP BY account_id HAVING silent_days BETWEEN 7 AND 29
"""

SILENCE_SPELLS = f"""
WITH {LEGS}
SELECT account_id, day AS last_active_date, day + 30 AS churn_date,
    lead(day) OVER (PARTITION BY account_id ORDER BY day) AS returned_on,
    (coalesce(returned_on, DATE '2024-07-01') - day - 1)::INT AS silent_days
FROM (SELECT DISTINCT account_id, day FROM span) QUALIFY silent_days >= 30
"""

FEATURE_BACKFILL = f"""
WITH {LEGS},
seen AS (
    SELECT cutoff_date, grid.account_id, side, trx_amt, cutoff_date - day AS age
    FROM (SELECT account_id, DATE '2024-03-31' + 7 * unnest(range(14))::INT AS cutoff_date FROM population) grid
    LEFT JOIN legs ON legs.account_id = grid.account_id AND cutoff_date - day BETWEEN 0 AND 90
        AND file_date <= cutoff_date
)
SELECT cutoff_date, account_id,
    count(trx_amt) FILTER (side = 'out' AND age < 7) AS out_txn_count_7d,
    count(trx_amt) FILTER (side = 'out' AND age < 30) AS out_txn_count_30d,
    count(trx_amt) FILTER (side = 'out') AS out_txn_count_total,
    count(trx_amt) FILTER (side = 'in' AND age < 7) AS in_txn_count_7d,
    count(trx_amt) FILTER (side = 'in' AND age < 30) AS in_txn_count_30d,
    count(trx_amt) FILTER (side = 'in') AS in_txn_count_total,
    count(DISTINCT age) FILTER (side = 'out' AND age < 30) AS out_active_days_30d,
    coalesce(sum(trx_amt) FILTER (side = 'out' AND age < 30), 0) AS out_amt_sum_30d,
    coalesce(sum(trx_amt) FILTER (side = 'in' AND age < 30), 0) AS in_amt_sum_30d,
    min(age)::INT AS days_silent
FROM seen GROUP BY ALL
"""

DAILY_ACTIVITY = f"""
WITH {LEGS}
SELECT account_id, side, day AS activity_date, count(*) AS txn_rows, count(trx_amt) AS txn_count,
    coalesce(sum(trx_amt), 0) AS amt_sum, max(trx_amt) AS amt_max, max(trx_datetime) AS last_txn_at,
        max(file_date) AS last_file_date
FROM span GROUP BY ALL
"""
