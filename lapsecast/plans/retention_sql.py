"""Reference SQL for the jobs in `retention`."""

from lapsecast.plans.shared_sql import SLUG, TRANSACTIONS, VALID_SCORES

RISK_SEGMENTS = f"""
WITH {VALID_SCORES}
SELECT run_date, account_id, risk_score, segment,
    CASE segment WHEN 'urgent' THEN 'immediate_offer' WHEN 'medium' THEN 'engagement_campaign'
                 ELSE 'standard_communication' END AS retention_action
FROM valid
"""

SEGMENT_MIGRATION = f"""
WITH {VALID_SCORES},
steps AS (
    SELECT run_date AS from_date, lead(run_date) OVER (ORDER BY run_date) AS to_date
    FROM (SELECT DISTINCT run_date FROM submitted_scores) QUALIFY to_date IS NOT NULL
),
flows AS (
    SELECT from_date, to_date, coalesce(a.segment, 'unscored') AS from_segment,
        coalesce(b.segment, 'unscored') AS to_segment,
        count(*) AS accounts
    FROM (SELECT * FROM steps JOIN valid ON run_date = from_date) a
    FULL JOIN (SELECT * FROM steps JOIN valid ON run_date = to_date) b USING (from_date, to_date, account_id)
        GROUP BY ALL
)
SELECT *, accounts / sum(accounts) OVER (PARTITION BY from_date, from_segment) AS share FROM flows
"""

RETENTION_OFFERS = f"""
WITH {VALID_SCORES}, {TRANSACTIONS},
uses AS (
    SELECT day, {SLUG} AS slug, CASE WHEN slug = 'cash_in' THEN dst_account ELSE src_account END AS account_id,
        CASE slug WHEN 'merchant_payment' THEN 'merchant_cashback' WHEN 'bill_payment' THEN 'bill_reminder'
                  WHEN 'cash_in' THEN 'cash_in_waiver' WHEN 'p2p' THEN 'transfer_incentive' END AS offer
    FROM txns
),
fitting AS (
    SELECT account_id, offer, count(*) AS uses, max(day) AS last_used_on
    FROM latest JOIN uses USING (account_id) WHERE offer IS NOT NULL AND run_date - day BETWEEN 0 AND 90
    GROUP BY account_id, offer HAVING offer IN ('merchant_cashback', 'bill_reminder') OR min(run_date - day) >= 30
)
SELECT account_id, coalesce(offer, 'general') AS offer, segment, coalesce(uses, 0) AS uses, last_used_on
FROM latest LEFT JOIN fitting USING (account_id) WHERE segment <> 'low'
"""

REGIONAL_OUTREACH_LIST = f"""
WITH {VALID_SCORES}
SELECT region, row_number() OVER (PARTITION BY region ORDER BY risk_score DESC, surv_prob_30d,
    account_id)::INT AS outreach_rank,
    account_id, risk_score, surv_prob_30d
FROM (SELECT latest.*, coalesce(region, 'missing') AS region FROM latest LEFT JOIN kyc USING (account_id))
QUALIFY outreach_rank <= 20
"""

SEGMENT_VALUE_AT_RISK = f"""
WITH {VALID_SCORES}, {TRANSACTIONS},
accounts AS (
    SELECT *, (SELECT coalesce(sum(trx_amt), 0)
        FROM txns WHERE src_account = account_id AND run_date - day BETWEEN 0 AND 29) AS volume
    FROM latest
)
SELECT segment, coalesce(account_type, 'missing') AS account_type, count(*) AS accounts,
    sum(1 - surv_prob_30d) AS expected_churn_30d, sum(1 - surv_prob_60d) AS expected_churn_60d,
    sum(1 - surv_prob_90d) AS expected_churn_90d, sum(volume) AS volume_30d,
        sum(volume * (1 - surv_prob_90d)) AS volume_at_risk
FROM accounts LEFT JOIN kyc USING (account_id) GROUP BY 1, 2
"""
