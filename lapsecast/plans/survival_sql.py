"""Reference SQL for the expected output of the jobs in `survival`."""

from lapsecast.plans.shared_sql import (
    BALANCES,
    LABELLED,
    LEGS,
    POPULATION,
    PROFILES,
    WINDOWS,
    unpivot_risks_sql,
)

CHURN_LABELS = f"""
WITH {LEGS},
days AS (SELECT account_id, day - DATE '2024-03-31' AS d FROM span UNION SELECT account_id, -91 FROM population),
gaps AS (SELECT *, lead(d, 1, 92) OVER (PARTITION BY account_id ORDER BY d) AS following FROM days)
SELECT account_id,
    coalesce(min(greatest(d + 30, 0)) FILTER (following - d > 30 AND following > 0), 91)::DOUBLE AS duration_days,
    bool_or(following - d > 30 AND following > 0)::INT AS event_flag
FROM gaps GROUP BY account_id
"""

LABEL_AGREEMENT = f"""
SELECT given.event_flag AS given_event, derived.event_flag AS derived_event, count(*) AS accounts,
    count(*) FILTER (derived.duration_days = given.duration_days) AS same_duration,
    count(*) FILTER (derived.duration_days < given.duration_days) AS derived_earlier,
    count(*) FILTER (derived.duration_days > given.duration_days) AS derived_later,
    avg(abs(derived.duration_days - given.duration_days)) AS mean_abs_days
FROM train_labels given JOIN ({CHURN_LABELS}) derived USING (account_id) GROUP BY ALL
"""

SURVIVAL_TARGETS = """
SELECT account_id, (duration_days > 30)::INT AS y_30, (duration_days > 60)::INT AS y_60,
    (duration_days > 90)::INT AS y_90,
    greatest(duration_days, 1e-5) AS y_lower,
    CASE WHEN event_flag = 1 THEN y_lower ELSE 'inf'::DOUBLE END AS y_upper,
    CASE WHEN event_flag = 1 THEN y_lower ELSE -y_lower END AS cox_label
FROM train_labels
"""

COHORT_SURVIVAL_CURVES = f"""
WITH {POPULATION}, {PROFILES},
cohorts AS (
    SELECT duration_days, event_flag, unnest(['all', 'account_type', 'gender', 'region', 'opening_year']) AS dimension,
        unnest(['all', account_type, gender, region, coalesce(strftime(account_open_date, '%Y'), 'missing')]) AS cohort
    FROM train_labels JOIN profiles USING (account_id)
),
steps AS (
    SELECT dimension, cohort, duration_days,
        sum(count(*)) OVER (PARTITION BY dimension, cohort ORDER BY duration_days DESC)::BIGINT AS at_risk,
        count(*) FILTER (event_flag = 1) AS events, count(*) FILTER (event_flag = 0) AS censored
    FROM cohorts GROUP BY dimension, cohort, duration_days
)
SELECT *, product(1 - events / at_risk) OVER so_far AS survival, sum(events / at_risk) OVER so_far AS cum_hazard
FROM steps WINDOW so_far AS (PARTITION BY dimension, cohort ORDER BY duration_days)
"""

CHURN_BY_BALANCE_AND_INACTIVITY = f"""
WITH {LEGS}, {BALANCES},
accounts AS (
    SELECT *, (SELECT DATE '2024-03-31' - max(day) FROM history h WHERE h.account_id = t.account_id) AS age,
        (SELECT avg(balance) FROM balances b WHERE b.account_id = t.account_id AND day = '2024-03-31') AS balance
    FROM train_labels t
)
SELECT CASE {" ".join(f"WHEN age < {w} THEN '{w}d'" for w in WINDOWS)} ELSE 'none' END AS recency_band,
    CASE WHEN balance <= 0 THEN 'empty' WHEN balance < 100 THEN 'low' WHEN balance >= 100
        THEN 'funded' ELSE 'unknown' END AS balance_band,
    count(*) AS accounts, sum(event_flag)::BIGINT AS events, avg(event_flag) AS churn_share,
    sum(duration_days) AS exposure_days, sum(event_flag) / nullif(sum(duration_days), 0) AS daily_hazard
FROM accounts GROUP BY ALL
"""

BRESLOW_BASELINE = f"""
WITH {LABELLED},
batches AS (SELECT unnest(['cox', 'rf']) AS model, fold FROM (SELECT DISTINCT fold FROM labelled)),
clipped AS (
    SELECT b.model, b.fold, duration_days, event_flag,
        least(greatest(risk, 1e-8), quantile_cont(risk, 0.999) OVER (PARTITION BY b.model, b.fold)) AS ratio
    FROM batches b JOIN ({unpivot_risks_sql("labelled", ("cox", "rf"))}) r ON r.model = b.model AND r.fold <> b.fold
),
times AS (SELECT model, fold, duration_days AS event_time, count(*) AS events
    FROM clipped WHERE event_flag = 1 GROUP BY ALL),
sets AS (
    SELECT model, fold, event_time, events, count(*) AS at_risk, sum(ratio) AS risk_sum
    FROM times JOIN clipped USING (model, fold) WHERE duration_days >= event_time GROUP BY ALL
)
SELECT *, sum(CASE WHEN risk_sum > 0 THEN events / risk_sum ELSE 0 END) OVER (PARTITION BY model,
    fold ORDER BY event_time) AS cum_hazard
FROM sets
UNION ALL SELECT model, fold, 0, 0, 0, 0, 0 FROM batches ANTI JOIN sets USING (model, fold)
"""

BASELINE_AT_HORIZONS = f"""
SELECT model, fold,
    coalesce(arg_max(cum_hazard, event_time) FILTER (event_time <= 30), 0) AS hazard_30,
    coalesce(arg_max(cum_hazard, event_time) FILTER (event_time <= 60), 0) AS hazard_60,
    coalesce(arg_max(cum_hazard, event_time) FILTER (event_time <= 90), 0) AS hazard_90
FROM ({BRESLOW_BASELINE}) GROUP BY ALL
"""

COX_SURVIVAL_PROBABILITIES = f"""
WITH outputs AS (SELECT *, 'oof' AS split FROM prior_oof_scores UNION ALL BY NAME SELECT *, 'test' AS split
    FROM prior_test_scores),
clipped AS (
    SELECT account_id, split, model, fold,
        least(greatest(risk, 1e-8), quantile_cont(risk, 0.999) OVER (PARTITION BY split, model, fold)) AS clipped_risk
    FROM ({unpivot_risks_sql("outputs", ("cox", "rf"))})
)
SELECT clipped.*, exp(-coalesce(hazard_30, 0) * clipped_risk) AS p30,
    exp(-coalesce(hazard_60, 0) * clipped_risk) AS p60, exp(-coalesce(hazard_90, 0) * clipped_risk) AS p90
FROM clipped LEFT JOIN ({BASELINE_AT_HORIZONS}) USING (model, fold)
"""

EXACT_HAZARD_CLIP = f"""
SELECT account_id, model, fold, risk, quantile_cont(risk, 0.999) OVER (PARTITION BY model, fold) AS cap,
    least(greatest(risk, 1e-8), cap) AS clipped_risk
FROM ({unpivot_risks_sql("prior_test_scores", ("cox", "rf"))})
"""
