"""SQL equivalents of the jobs in `evaluation`."""

from lapsecast.plans.shared_sql import (
    BLEND_PERCENT,
    COMPARABLE,
    CONCORDANCE,
    LABELLED,
    MODELS,
    PROFILE_COLUMNS,
    unpivot_survival_probs_sql,
    average_rank_sql,
    unpivot_risks_sql,
)

_LONG_FORMAT_CTES = f"{LABELLED}, risks AS ({unpivot_risks_sql('labelled')}), chances AS ({unpivot_survival_probs_sql('labelled')})"
_SQUARED_ERROR = "pow((duration_days > horizon)::INT - chance, 2)"


def _concordance_sql(table: str, group_cols: str) -> str:
    """Build SQL for the pair counts and concordance index per group in a table of labelled risks."""
    return f"""
    SELECT {group_cols}, coalesce(n, 0) AS comparable_pairs, coalesce(higher, 0) AS concordant_pairs,
        coalesce(equal, 0) AS tied_pairs, c_index
    FROM (SELECT DISTINCT {group_cols} FROM {table}) LEFT JOIN (
        SELECT {group_cols}, count(*) AS n, count(*) FILTER (a.risk > b.risk) AS higher,
            count(*) FILTER (a.risk = b.risk) AS equal, {CONCORDANCE} AS c_index
        FROM {table} a JOIN {table} b USING ({group_cols}) WHERE {COMPARABLE} GROUP BY ALL
    ) USING ({group_cols})
    """


MODEL_CONCORDANCE = f"WITH {_LONG_FORMAT_CTES} {_concordance_sql('risks', 'model')}"

BRIER_SCORES = f"""
WITH {_LONG_FORMAT_CTES}
SELECT model, count(DISTINCT account_id) AS accounts, avg({_SQUARED_ERROR}) FILTER (horizon = 30) AS brier_30,
    avg({_SQUARED_ERROR}) FILTER (horizon = 60) AS brier_60, avg({_SQUARED_ERROR}) FILTER (horizon = 90) AS brier_90,
    avg({_SQUARED_ERROR}) AS ibs
FROM chances GROUP BY model
"""

CENSORING_WEIGHTED_BRIER = f"""
WITH {_LONG_FORMAT_CTES},
censoring AS (SELECT duration_days AS s, count(*) AS c FROM labelled WHERE event_flag = 0 GROUP BY ALL),
factors AS (SELECT s, m / (m + c) AS factor
    FROM (SELECT *, (SELECT count(*) FROM labelled WHERE duration_days > s) AS m FROM censoring))
SELECT model, horizon, count(*) AS accounts,
    count(*) FILTER (event_flag = 0 AND duration_days <= horizon) AS censored_early,
    avg(CASE WHEN duration_days > horizon THEN pow(1 - chance, 2)
        / coalesce((SELECT product(factor) FROM factors WHERE s <= horizon), 1)
             WHEN event_flag = 1 THEN pow(chance, 2)
                 / coalesce((SELECT product(factor) FROM factors WHERE s < duration_days), 1)
             ELSE 0 END) AS brier
FROM chances GROUP BY model, horizon
"""

CALIBRATION_TABLE = f"""
WITH {_LONG_FORMAT_CTES}
SELECT model, horizon, (1 + 10 * lower // (SELECT count(*) FROM labelled))::INT AS band, count(*) AS accounts,
    count(*) FILTER (event_flag = 0 AND duration_days <= horizon) AS censored_early,
    avg(chance) AS mean_predicted, avg((duration_days > horizon)::INT) AS observed_share
FROM (SELECT *, rank() OVER (PARTITION BY model, horizon ORDER BY chance) - 1 AS lower FROM chances) GROUP BY 1, 2, 3
"""

RISK_DECILE_LIFT = f"""
WITH {_LONG_FORMAT_CTES},
deciles AS (
    SELECT model, (1 + 10 * higher // (SELECT count(*) FROM labelled))::INT AS decile, count(*) AS accounts,
        sum(event_flag)::BIGINT AS events
    FROM (SELECT *, rank() OVER (PARTITION BY model ORDER BY risk DESC) - 1 AS higher FROM risks) GROUP BY 1, 2
)
SELECT *, events / accounts / (SELECT nullif(avg(event_flag), 0) FROM labelled) AS lift,
    sum(events) OVER (PARTITION BY model ORDER BY decile)
        / (SELECT nullif(sum(event_flag), 0) FROM labelled) AS captured_share
FROM deciles
"""

COHORT_MODEL_QUALITY = f"""
WITH {_LONG_FORMAT_CTES},
cohorts AS (
    SELECT account_id, unnest(['account_type', 'gender', 'region']) AS dimension,
        unnest([account_type, gender, region]) AS cohort
    FROM (SELECT account_id, {PROFILE_COLUMNS} FROM labelled LEFT JOIN kyc USING (account_id))
),
cohort_risks AS (SELECT * FROM risks JOIN cohorts USING (account_id) WHERE model IN ('cox', 'rf', 'aft'))
SELECT model, dimension, cohort, count(*) // 3 AS accounts, count(*) FILTER (event_flag = 1) // 3 AS events, c_index,
    avg({_SQUARED_ERROR}) AS ibs
FROM chances JOIN cohorts USING (account_id)
JOIN ({_concordance_sql("cohort_risks", "model, dimension, cohort")}) USING (model, dimension, cohort) GROUP BY ALL
"""

MODEL_AGREEMENT = f"""
WITH ranks AS (
    SELECT account_id, model, {average_rank_sql("risk", "model")} / count(*) OVER (PARTITION BY model) AS r
    FROM ({unpivot_risks_sql("prior_oof_scores")})
)
SELECT a.model AS model_a, b.model AS model_b, nullif(corr(a.r, b.r), 'nan'::DOUBLE) AS rank_correlation,
    avg(abs(a.r - b.r)) AS mean_rank_gap,
    count(*) FILTER (a.r > 0.9 AND b.r > 0.9) AS both_top, count(*) FILTER (a.r > 0.9 OR b.r > 0.9) AS either_top
FROM ranks a JOIN ranks b USING (account_id)
WHERE list_position({list(MODELS)}, a.model) < list_position({list(MODELS)}, b.model) GROUP BY ALL
"""

FOLD_DIAGNOSTICS = f"""
WITH {_LONG_FORMAT_CTES},
blended AS (
    SELECT fold, account_id, duration_days, event_flag, sum(place * {BLEND_PERCENT}) AS risk
    FROM (SELECT *, {average_rank_sql("risk", "fold, model")} AS place FROM risks) GROUP BY ALL
)
SELECT fold, count(*) AS accounts, sum(event_flag)::BIGINT AS events, comparable_pairs, c_index
FROM blended JOIN ({_concordance_sql("blended", "fold")}) USING (fold) GROUP BY ALL
"""

_RANKS_CTE = (
    f"places AS (SELECT *, {average_rank_sql('risk', 'model')} AS place FROM risks)"
)

BLEND_ABLATION = f"""
WITH {_LONG_FORMAT_CTES}, {_RANKS_CTE},
blended AS (
    SELECT left_out, account_id, duration_days, event_flag, sum(place * {BLEND_PERCENT}) AS risk
    FROM places JOIN (SELECT unnest({["none", *MODELS]}) AS left_out) ON model <> left_out GROUP BY ALL
)
SELECT left_out, c_index, max(c_index) FILTER (left_out = 'none') OVER () - c_index AS c_loss
FROM ({_concordance_sql("blended", "left_out")})
"""

COMPOSITE_SCORECARD = f"""
WITH {_LONG_FORMAT_CTES}, {_RANKS_CTE},
sources AS (
    SELECT coalesce(model, 'equal') AS risk_source, account_id, duration_days, event_flag, sum(place) AS risk
    FROM places GROUP BY account_id, duration_days, event_flag, ROLLUP (model)
),
curves AS (
    SELECT coalesce(model, 'equal') AS prob_source, duration_days, horizon,
        min(avg(chance)) OVER (PARTITION BY model, account_id ORDER BY horizon) AS chance
    FROM chances GROUP BY account_id, duration_days, horizon, ROLLUP (model)
),
card AS (
    SELECT risk_source, prob_source, c_index, ibs,
        CASE WHEN c_index IS NOT NULL
            THEN 40 * greatest(0, (c_index - 0.5) / 0.5) + 30 * greatest(0, (0.05 - ibs) / 0.05) END AS score
    FROM ({_concordance_sql("sources", "risk_source")}),
        (SELECT prob_source, avg({_SQUARED_ERROR}) AS ibs FROM curves GROUP BY ALL)
)
SELECT *, row_number() OVER (
    ORDER BY score DESC, c_index DESC, list_position({[*MODELS, "equal"]}, risk_source),
        list_position(['cox', 'rf', 'aft', 'horizon_classifier', 'equal'], prob_source)
) = 1 AS is_best
FROM card
"""
