"""Reference SQL for the jobs in `score_files`."""

from lapsecast.plans.shared_sql import VALID_SCORES, is_nan

_IS_INCOMPLETE_CURVE = f"coalesce({is_nan('abs(surv_prob_30d) + abs(surv_prob_60d) + abs(surv_prob_90d)')}, true)"

QUARANTINE_BAD_SCORES = f"""
SELECT run_date, account_id, risk_score, surv_prob_30d, surv_prob_60d, surv_prob_90d,
    CASE WHEN account_id IS NULL THEN 'null_id'
         WHEN NOT known THEN 'unknown_id'
         WHEN copies > 1 THEN 'repeated_id'
         WHEN coalesce({is_nan('risk_score')}, true) OR {_IS_INCOMPLETE_CURVE} THEN 'missing_score'
         WHEN risk_score < 0 THEN 'negative_risk'
         WHEN least(surv_prob_30d, surv_prob_60d, surv_prob_90d) < 0
            OR greatest(surv_prob_30d, surv_prob_60d, surv_prob_90d) > 1 THEN 'prob_range'
         WHEN surv_prob_60d > surv_prob_30d OR surv_prob_90d > surv_prob_60d THEN 'prob_order' END AS reason
FROM (
    SELECT *, count(*) OVER (PARTITION BY run_date, account_id) AS copies,
        account_id IN (SELECT account_id FROM test_accounts) AS known
    FROM submitted_scores
)
WHERE reason IS NOT NULL
"""

REPAIR_SURVIVAL_CURVES = f"""
SELECT run_date, account_id, p30 AS surv_prob_30d, p60 AS surv_prob_60d, p90 AS surv_prob_90d,
    CASE WHEN incomplete THEN 'incomplete'
         WHEN p30 = s.surv_prob_30d AND p60 = s.surv_prob_60d AND p90 = s.surv_prob_90d
             THEN 'unchanged' ELSE 'repaired' END AS status
FROM (
    SELECT *, {_IS_INCOMPLETE_CURVE} AS incomplete,
        CASE WHEN NOT incomplete THEN greatest(0, least(1, surv_prob_30d)) END AS p30,
        CASE WHEN NOT incomplete THEN greatest(0, least(1, surv_prob_30d, surv_prob_60d)) END AS p60,
        CASE WHEN NOT incomplete THEN greatest(0, least(1, surv_prob_30d, surv_prob_60d, surv_prob_90d)) END AS p90
    FROM submitted_scores
) s
"""

PREDICTION_PROFILE = f"""
WITH scores AS (
    SELECT run_date, account_id,
        unnest(['risk_score', 'surv_prob_30d', 'surv_prob_60d', 'surv_prob_90d']) AS score_name,
        unnest([risk_score, surv_prob_30d, surv_prob_60d, surv_prob_90d]) AS score
    FROM submitted_scores
)
SELECT run_date, score_name, count(*) AS rows_total, count(account_id) - count(DISTINCT account_id) AS repeated_ids,
    count(*) - count(x) AS missing_values, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
    stddev_samp(x) AS std_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
        quantile_cont(x, 0.75) AS q75
FROM (SELECT *, CASE WHEN isfinite(score) AND NOT {is_nan('score')} THEN score END AS x FROM scores) GROUP BY ALL
"""

CURRENT_SCORES = f"""
WITH {VALID_SCORES}
SELECT account_id, run_date, risk_score, surv_prob_30d, surv_prob_60d, surv_prob_90d,
    min(run_date) OVER account AS first_run_date, count(*) OVER account AS valid_runs
FROM valid WINDOW account AS (PARTITION BY account_id) QUALIFY run_date = max(run_date) OVER account
"""
