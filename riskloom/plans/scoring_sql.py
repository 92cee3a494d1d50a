"""DuckDB SQL for the results of the scoring queries."""

from riskloom.plans.common_sql import FINITE_MONEY, SCORED_HISTORY, SCORES, to_utc

_LABELLED = f"(SELECT * FROM {SCORED_HISTORY} WHERE isFraud IN (0, 1))"

_LABELLED_PER_MODEL = f"""(
    SELECT *, {SCORES} FROM txn_history, scoring_models WHERE isFraud IN (0, 1) AND {FINITE_MONEY}
)"""

_CONFUSION = """count(*) FILTER (margin > 0 AND isFraud = 1) AS tp, count(*) FILTER (margin > 0 AND isFraud = 0) AS fp,
    count(*) FILTER (margin <= 0 AND isFraud = 0) AS tn, count(*) FILTER (margin <= 0 AND isFraud = 1) AS fn"""

HISTORY_SCORES = f"""
SELECT txn_id, step, amount, isFraud AS is_fraud, newbalanceOrig - oldbalanceOrg AS balance_change_orig,
       newbalanceDest - oldbalanceDest AS balance_change_dest, probability, prediction
FROM {SCORED_HISTORY}
"""

UPSERTED_PREDICTIONS = f"""
SELECT txn_id, step, amount, isFraud AS is_fraud, model_id, probability, prediction
FROM (
    SELECT *, {SCORES}
    FROM txn_history
    JOIN scoring_models ON model_id = CASE
        WHEN {to_utc("arrived_at")} >= TIMESTAMP '2024-01-15' THEN (SELECT max(model_id) FROM scoring_models)
        ELSE (SELECT min(model_id) FROM scoring_models) END
    WHERE {FINITE_MONEY}
)
"""

PREDICTION_REPORT = f"""
SELECT {to_utc("event_time")}::DATE AS event_date, type, count(*) AS scored, sum(amount) AS total_amount,
       count(*) FILTER (margin > 0) AS alerts, coalesce(sum(amount) FILTER (margin > 0), 0) AS alert_amount,
       {_CONFUSION}, count(*) FILTER (isFraud IS NULL OR isFraud NOT IN (0, 1)) AS unlabelled
FROM {SCORED_HISTORY}
GROUP BY event_date, type
"""

MODEL_ACCURACY = f"""
SELECT model_id, {_CONFUSION}, (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy,
       tp / nullif(tp + fp, 0) AS fraud_precision, tp / nullif(tp + fn, 0) AS fraud_recall
FROM scoring_models LEFT JOIN {_LABELLED_PER_MODEL} USING (model_id)
GROUP BY model_id
"""

# Compute ROC AUC with the rank-sum formula, assigning tied scores their average rank.
RANKING_QUALITY = f"""
WITH scores AS (SELECT model_id, isFraud, round(margin, 6) AS score FROM {_LABELLED_PER_MODEL}),
ranked AS (
    SELECT model_id, isFraud, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank,
           avg(isFraud) OVER (PARTITION BY model_id ORDER BY score DESC) AS fraud_share
    FROM scores
    WINDOW ascending AS (PARTITION BY model_id ORDER BY score)
)
SELECT model_id, count(*) FILTER (isFraud = 1) AS frauds, count(*) FILTER (isFraud = 0) AS legitimate,
       (sum(mean_rank) FILTER (isFraud = 1) - frauds * (frauds + 1) / 2) / nullif(frauds * legitimate, 0) AS roc_auc,
       avg(fraud_share) FILTER (isFraud = 1) AS average_precision
FROM scoring_models LEFT JOIN ranked USING (model_id)
GROUP BY model_id
"""

THRESHOLD_SWEEP = f"""
SELECT pct::INTEGER AS threshold_pct, count(txn_id) AS alerts, count(*) FILTER (isFraud = 1) AS caught,
       coalesce(sum(amount) FILTER (isFraud = 1), 0) AS caught_amount, caught / nullif(alerts, 0) AS fraud_precision,
       caught / (SELECT nullif(sum(isFraud), 0) FROM {_LABELLED}) AS fraud_recall
FROM range(1, 100) thresholds(pct) LEFT JOIN {_LABELLED} ON probability > pct / 100
GROUP BY pct
"""

CALIBRATION = f"""
SELECT least(floor(10 * probability), 9)::INTEGER AS band, count(*) AS txn_count,
       count(*) FILTER (isFraud = 1) AS frauds, frauds / txn_count AS fraud_rate,
       avg(probability) AS mean_probability, avg((probability - isFraud) ** 2) AS brier
FROM {_LABELLED}
GROUP BY band
"""

FLAG_VS_MODEL = f"""
SELECT upstream_flag, model_alert, count(txn_id) AS txn_count, count(*) FILTER (isFraud = 1) AS frauds,
       coalesce(sum(amount) FILTER (isFraud = 1), 0) AS fraud_amount
FROM (VALUES (false, false), (false, true), (true, false), (true, true)) combinations(upstream_flag, model_alert)
LEFT JOIN {_LABELLED} ON upstream_flag = (isFlaggedFraud IS NOT DISTINCT FROM 1) AND model_alert = (margin > 0)
GROUP BY upstream_flag, model_alert
"""

MODEL_SWITCH_IMPACT = f"""
WITH compared AS (
    SELECT other.model_id, other.isFraud, other.amount, other.prediction - today.prediction AS change
    FROM {_LABELLED_PER_MODEL} other JOIN {_LABELLED} today USING (txn_id)
)
SELECT model_id, count(*) FILTER (change > 0 AND isFraud = 0) AS false_alarms_added,
       count(*) FILTER (change < 0 AND isFraud = 0) AS false_alarms_lost,
       count(*) FILTER (change > 0 AND isFraud = 1) AS frauds_added,
       count(*) FILTER (change < 0 AND isFraud = 1) AS frauds_lost,
       coalesce(sum(amount) FILTER (change > 0 AND isFraud = 1), 0) AS fraud_amount_added,
       coalesce(sum(amount) FILTER (change < 0 AND isFraud = 1), 0) AS fraud_amount_lost
FROM compared
GROUP BY model_id
"""

REVIEW_QUEUE = f"""
WITH candidates AS (
    SELECT *, {to_utc("event_time")}::DATE AS event_date, w_amount * amount AS by_amount,
           w_orig * (newbalanceOrig - oldbalanceOrg) AS by_orig, w_dest * (newbalanceDest - oldbalanceDest) AS by_dest
    FROM {SCORED_HISTORY}
    WHERE event_time IS NOT NULL
)
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY round(margin, 6) DESC, txn_id)::INTEGER AS queue_rank,
       txn_id, nameOrig, nameDest, amount, margin,
       CASE WHEN by_amount >= by_orig AND by_amount >= by_dest THEN 'amount'
            WHEN by_orig >= by_dest THEN 'balance_change_orig' ELSE 'balance_change_dest' END AS top_feature
FROM candidates
QUALIFY queue_rank <= 20
"""

ALERTED_RECEIVERS = f"""
SELECT nameDest, count(*) AS scored, count(*) FILTER (margin > 0) AS alerts,
       sum(amount) FILTER (margin > 0) AS alert_amount, count(DISTINCT nameOrig) FILTER (margin > 0) AS alert_senders,
       min(event_time) FILTER (margin > 0) AS first_alert, max(event_time) FILTER (margin > 0) AS last_alert
FROM {SCORED_HISTORY}
WHERE nameDest IS NOT NULL
GROUP BY nameDest
HAVING alerts > 0
"""
