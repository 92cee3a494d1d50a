"""DuckDB SQL for the final output tables of the streaming queries."""

from riskloom.plans.common_sql import (
    CURRENT_MODEL,
    FIELDS,
    FINITE_MONEY,
    VALID_LINES,
    MARGIN,
    MEAN_FINITE_AMOUNT,
    MESSAGES,
    SCORED_MESSAGES,
    SCORES,
    STEP_START,
    WELL_FORMED_MESSAGES,
    explode_by_role,
    to_utc,
    lookback_features,
)
from riskloom.plans.features_sql import ACCOUNT_PROFILES
from riskloom.schema import MONEY_FIELDS

RAW_MESSAGES = f"SELECT msg_partition, msg_offset, msg_time, msg_value FROM {MESSAGES}"

MESSAGE_HISTORY = f"""
SELECT msg_partition, msg_offset, msg_time, {STEP_START}::DATE AS event_date, {FIELDS} FROM {WELL_FORMED_MESSAGES}
"""

QUARANTINED_MESSAGES = f"""
WITH unscorable AS (
    SELECT *, [{", ".join(MONEY_FIELDS)}] AS money,
           list_position([coalesce(isfinite(value), false) FOR value IN money], false) AS fault
    FROM {MESSAGES}
    WHERE NOT {FINITE_MONEY}
)
SELECT msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value' WHEN malformed THEN 'malformed'
            WHEN money[fault] IS NULL THEN 'missing' ELSE 'not_finite' END AS reason,
       CASE WHEN NOT malformed THEN {list(MONEY_FIELDS)}[fault] END AS bad_field,
       octet_length(msg_value)::INTEGER AS value_bytes
FROM unscorable
"""

MESSAGE_PREDICTIONS = f"""
SELECT msg_partition, msg_offset, step, amount, isFraud AS is_fraud, probability, prediction FROM {SCORED_MESSAGES}
"""

MESSAGE_ALERTS = f"""
SELECT msg_partition, msg_offset, msg_time, step, type, amount, nameOrig, nameDest, probability
FROM {SCORED_MESSAGES}
WHERE probability > 0.5
"""

_MESSAGE_MARGINS = f"(SELECT *, CASE WHEN {FINITE_MONEY} THEN {MARGIN} END AS margin FROM {MESSAGES}, {CURRENT_MODEL})"

RECONCILED_OUTPUTS = f"""
SELECT msg_partition, count(*) AS raw_rows, count(margin) AS prediction_rows,
       count(*) FILTER (margin > 0) AS alert_rows, count(*) FILTER (margin IS NULL) AS reject_rows,
       max(msg_offset) AS last_offset
FROM {_MESSAGE_MARGINS}
GROUP BY msg_partition
"""

PREDICTIONS_BY_ACTIVE_MODEL = f"""
WITH assigned AS (
    SELECT *, coalesce(
        (SELECT max(model_id) FROM scoring_models WHERE deployed_at <= msg_time),
        (SELECT min(model_id) FROM scoring_models)
    ) AS model_id
    FROM {MESSAGES}
    WHERE {FINITE_MONEY}
)
SELECT msg_partition, msg_offset, model_id, probability, prediction
FROM (SELECT *, {SCORES} FROM assigned JOIN scoring_models USING (model_id))
"""

ALERTS_BY_STEP = f"""
SELECT step, count(*) AS scored, count(*) FILTER (margin > 0) AS alerts,
       coalesce(sum(amount) FILTER (margin > 0), 0) AS alert_amount, count(*) FILTER (isFraud = 1) AS frauds,
       count(*) FILTER (margin > 0 AND isFraud = 1) AS caught
FROM (SELECT *, {SCORES} FROM {VALID_LINES}, {CURRENT_MODEL})
GROUP BY step
"""

HOURLY_DASHBOARD = f"""
SELECT date_trunc('hour', {to_utc("msg_time")}) AS hour_start, count(*) AS messages,
       count(*) FILTER (margin IS NULL) AS rejected, count(*) FILTER (margin > 0) AS alerts,
       coalesce(sum(amount) FILTER (margin > 0), 0) AS alert_amount,
       count(margin) FILTER (isFraud IN (0, 1)) AS labelled,
       avg(((margin > 0) = (isFraud = 1))::INTEGER) FILTER (isFraud IN (0, 1)) AS accuracy
FROM {_MESSAGE_MARGINS}
GROUP BY hour_start
"""

HOURLY_SENDER_COUNTS = f"""
SELECT nameOrig, date_trunc('hour', {to_utc("event_time")}) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS txn_count
FROM txn_history
WHERE nameOrig IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
"""

SLIDING_RECEIVER_MEANS = f"""
SELECT nameDest, time_bucket(INTERVAL 30 MINUTES, {to_utc("event_time")}) - to_minutes(back) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS txn_count, avg(amount) AS mean_amount
FROM txn_history, (VALUES (0), (30)) starts(back)
WHERE nameDest IS NOT NULL AND event_time IS NOT NULL AND isfinite(amount)
GROUP BY 1, 2
"""

TRAILING_HOUR_FEATURES = f"""
SELECT txn_id, freq AS orig_freq_1h, mean AS mean_orig_1h FROM {lookback_features("nameOrig", "arrived_at", hours=1)}
"""

ENRICHED_MESSAGES = f"""
WITH profiles AS ({ACCOUNT_PROFILES})
SELECT msg_partition, msg_offset, coalesce(senders.freq, 0) AS orig_freq, coalesce(receivers.freq, 0) AS dest_freq,
       coalesce(senders.mean_amount, 0) AS mean_orig, coalesce(receivers.mean_amount, 0) AS mean_dest
FROM {WELL_FORMED_MESSAGES}
LEFT JOIN profiles senders ON senders.role = 'sender' AND senders.account = nameOrig
LEFT JOIN profiles receivers ON receivers.role = 'receiver' AND receivers.account = nameDest
"""

RUNNING_PROFILES = f"""
WITH payments AS {WELL_FORMED_MESSAGES}
SELECT role, account, count(*) AS freq, {MEAN_FINITE_AMOUNT} AS mean_amount, max(msg_time) AS last_seen
FROM {explode_by_role("payments")}
GROUP BY role, account
"""

LIVE_SPIKES = f"""
WITH live AS (
    SELECT nameOrig, step, count(*) AS txn_count
    FROM {WELL_FORMED_MESSAGES}
    WHERE nameOrig IS NOT NULL AND step IS NOT NULL
    GROUP BY nameOrig, step
)
SELECT nameOrig, step, txn_count, coalesce(past, 0) AS history_rows
FROM live LEFT JOIN (SELECT nameOrig, count(*) AS past FROM txn_history GROUP BY nameOrig) USING (nameOrig)
WHERE txn_count >= 5 AND txn_count * (SELECT count(DISTINCT step) FROM txn_history) >= 10 * history_rows
"""

LATEST_LABELS = """(
    SELECT DISTINCT ON (msg_partition, msg_offset) msg_partition, msg_offset, labelled_at, isFraud AS verdict
    FROM label_events WHERE isFraud IN (0, 1) ORDER BY labelled_at DESC, label_id DESC
)"""

ACCURACY_BY_DAY = f"""
SELECT {to_utc("msg_time")}::DATE AS msg_date, count(*) AS scored, count(*) - count(verdict) AS pending,
       count(*) FILTER (margin > 0 AND verdict = 1) AS tp, count(*) FILTER (margin > 0 AND verdict = 0) AS fp,
       count(*) FILTER (margin <= 0 AND verdict = 0) AS tn, count(*) FILTER (margin <= 0 AND verdict = 1) AS fn,
       (tp + tn) / nullif(count(verdict), 0) AS accuracy,
       tp / nullif(tp + fp, 0) AS fraud_precision, tp / nullif(tp + fn, 0) AS fraud_recall,
       avg(epoch_us(labelled_at) - epoch_us(msg_time)) / 3600e6 AS mean_delay_hours
FROM {SCORED_MESSAGES} LEFT JOIN {LATEST_LABELS} USING (msg_partition, msg_offset)
GROUP BY msg_date
"""
