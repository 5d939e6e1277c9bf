"""SQL equivalents of the jobs in `blending`."""

from lapsecast.plans.shared_sql import (
    BLEND_PERCENT,
    unpivot_survival_probs_sql,
    average_rank_sql,
    unpivot_risks_sql,
)

FOLD_AVERAGE = f"""
WITH chances AS (
    SELECT account_id, CASE WHEN model = 'horizon_classifier' THEN 'h' || horizon ELSE model END AS model,
        avg(chance) FILTER (horizon = 30) AS p30, avg(chance) FILTER (horizon = 60) AS p60,
            avg(chance) FILTER (horizon = 90) AS p90
    FROM ({unpivot_survival_probs_sql("prior_test_scores")}) GROUP BY 1, 2
)
SELECT * FROM (SELECT account_id, model, count(*) AS folds, avg(risk) AS risk
    FROM ({unpivot_risks_sql("prior_test_scores")}) GROUP BY ALL)
JOIN chances USING (account_id, model)
"""

RANK_NORMALIZED_RISKS = f"""
SELECT *, {average_rank_sql("risk", "split, model")} / count(*) OVER (PARTITION BY split, model) AS risk_rank
FROM (
    SELECT account_id, 'oof' AS split, model, risk FROM ({unpivot_risks_sql("prior_oof_scores")})
    UNION ALL SELECT account_id, 'test', model, risk FROM ({FOLD_AVERAGE})
)
"""

FIXED_BLEND_SCORES = f"""
WITH blended AS (
    SELECT account_id, sum(place * {BLEND_PERCENT}) AS risk,
        avg(p30) AS p30, avg(p60) AS p60, avg(p90) AS p90
    FROM (SELECT *, {average_rank_sql("risk", "model")} AS place FROM ({FOLD_AVERAGE})) GROUP BY account_id
)
SELECT account_id, {average_rank_sql("risk")} / count(*) OVER () AS risk_score,
    p30 AS surv_prob_30d, least(p30, p60) AS surv_prob_60d, least(p30, p60, p90) AS surv_prob_90d
FROM blended
"""
