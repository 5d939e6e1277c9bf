"""Reference SQL for the expected contents of the tables in `monitoring` once all files are processed."""

from lapsecast.plans.shared_sql import TRANSACTIONS, VALID_SCORES

DAILY_TYPE_VOLUME = f"""
WITH {TRANSACTIONS},
distinct_txns AS (
    SELECT * EXCLUDE (file_date), count(*) AS copies, min(file_date) AS first_delivery
    FROM txns WHERE day BETWEEN '2024-01-01' AND '2024-06-30' GROUP BY ALL
)
SELECT day AS activity_date, coalesce(trx_type, 'missing') AS trx_type, count(*) AS txns,
    sum(copies - 1)::BIGINT AS repeats,
    count(*) FILTER (first_delivery > day) AS late_txns, coalesce(sum(trx_amt), 0) AS amt_sum
FROM distinct_txns GROUP BY 1, 2
"""

URGENT_ACCOUNT_RETURNS = f"""
WITH {VALID_SCORES}, {TRANSACTIONS}
SELECT run_date, account_id, count(trx_datetime) AS payments, min(trx_datetime) AS first_payment_at
FROM valid LEFT JOIN txns ON src_account = account_id AND day - run_date BETWEEN 1 AND 30
WHERE segment = 'urgent' GROUP BY ALL
"""
