"""DuckDB SQL for the results of the feature queries."""

from riskloom.plans.common_sql import (
    ENRICHED_HISTORY,
    FINITE_MONEY,
    VALID_LINES,
    MEAN_FINITE_AMOUNT,
    STEP_START,
    TRAINABLE_HISTORY,
    WELL_FORMED_MESSAGES,
    explode_by_role,
    to_utc,
    lookback_features,
)

SENDER_FREQUENCY = "SELECT nameOrig, count(*) AS orig_freq FROM txn_history WHERE nameOrig IS NOT NULL GROUP BY 1"

RECEIVER_FREQUENCY = "SELECT nameDest, count(*) AS dest_freq FROM txn_history WHERE nameDest IS NOT NULL GROUP BY 1"

SENDER_MEAN_AMOUNT = f"""
SELECT nameOrig, {MEAN_FINITE_AMOUNT} AS mean_orig FROM txn_history WHERE nameOrig IS NOT NULL GROUP BY 1
"""

RECEIVER_MEAN_AMOUNT = f"""
SELECT nameDest, {MEAN_FINITE_AMOUNT} AS mean_dest FROM txn_history WHERE nameDest IS NOT NULL GROUP BY 1
"""

ACCOUNT_PROFILES = f"""
SELECT role, account, count(*) AS freq, {MEAN_FINITE_AMOUNT} AS mean_amount FROM {explode_by_role("txn_history")} GROUP BY 1, 2
"""

MERGED_PROFILES = f"""
WITH payments AS (
    SELECT nameOrig, nameDest, amount FROM txn_history
    UNION ALL
    SELECT nullif(nameOrig, ''), nullif(nameDest, ''), amount FROM {VALID_LINES}
)
SELECT role, account, count(*) AS freq, {MEAN_FINITE_AMOUNT} AS mean_amount FROM {explode_by_role("payments")} GROUP BY 1, 2
"""

ACCOUNT_FEATURES = (
    f"SELECT txn_id, orig_freq, dest_freq, mean_orig, mean_dest FROM {ENRICHED_HISTORY}"
)

ACCOUNT_FREQUENCIES = f"SELECT txn_id, orig_freq, dest_freq FROM {ENRICHED_HISTORY}"

ACCOUNT_MEANS = f"SELECT txn_id, amount, mean_orig, mean_dest FROM {ENRICHED_HISTORY}"

BALANCE_CHANGES = """
SELECT txn_id, newbalanceOrig - oldbalanceOrg AS balance_change_orig,
       newbalanceDest - oldbalanceDest AS balance_change_dest
FROM txn_history
"""

SERVING_VECTORS = f"""
SELECT txn_id, [amount, newbalanceOrig - oldbalanceOrg, newbalanceDest - oldbalanceDest] AS features, isFraud
FROM txn_history
WHERE {FINITE_MONEY}
"""

_TYPES = "(SELECT coalesce(list(DISTINCT type ORDER BY type), []) AS levels FROM txn_history WHERE type IS NOT NULL)"
_TYPE_FLAGS = (
    "[(level IS NOT DISTINCT FROM type)::INTEGER FOR level IN levels] AS type_flags"
)

ENCODED_TYPES = f"""
SELECT msg_partition, msg_offset, type, list_position(levels, type) - 1 AS type_index, {_TYPE_FLAGS}
FROM {WELL_FORMED_MESSAGES}, {_TYPES}
"""

FEATURE_TABLE = f"""
SELECT txn_id, step, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest,
       orig_freq, dest_freq, mean_orig, mean_dest, {_TYPE_FLAGS}, isFraud
FROM {TRAINABLE_HISTORY}, {_TYPES}
"""

CALENDAR_FEATURES = f"""
SELECT txn_id, {STEP_START} AS step_start, hour(step_start)::INTEGER AS hour_of_day,
       isodow(step_start)::INTEGER AS day_of_week, isodow(step_start) >= 6 AS is_weekend,
       (step_start::DATE - DATE '2024-01-01' + 1)::INTEGER AS day_no
FROM txn_history
"""

POINT_IN_TIME_FEATURES = f"""
SELECT txn_id, senders.freq AS orig_freq, senders.mean AS mean_orig, senders.idle AS orig_idle_seconds,
       receivers.freq AS dest_freq, receivers.mean AS mean_dest
FROM {lookback_features("nameOrig", "event_time")} senders
JOIN {lookback_features("nameDest", "event_time")} receivers USING (txn_id)
"""

TRAILING_DAY_FEATURES = f"""
SELECT txn_id, senders.freq AS orig_freq_24h, senders.mean AS mean_orig_24h,
       receivers.freq AS dest_freq_24h, receivers.mean AS mean_dest_24h
FROM {lookback_features("nameOrig", "event_time", hours=24)} senders
JOIN {lookback_features("nameDest", "event_time", hours=24)} receivers USING (txn_id)
"""

FREQUENCY_SPIKES = f"""
WITH hourly AS (
    SELECT nameOrig, date_trunc('hour', {to_utc("event_time")}) AS hour_start, count(*) AS txn_count
    FROM txn_history
    WHERE nameOrig IS NOT NULL AND event_time IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, coalesce(sum(txn_count) OVER (
    PARTITION BY nameOrig ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
), 0)::BIGINT AS baseline_count
FROM hourly
QUALIFY txn_count >= 5 AND 24 * txn_count >= 10 * baseline_count
"""
