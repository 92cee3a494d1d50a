"""DuckDB SQL for the results of the exploration queries."""

import itertools

from riskloom.plans.common_sql import (
    ENRICHED_HISTORY,
    FINITE_MONEY,
    TRAINABLE_HISTORY,
    WELL_FORMED_MESSAGES,
    explode_by_role,
    to_utc,
)
from riskloom.schema import FULL_FEATURES, HISTORY_SCHEMA, LABEL, MONEY_FIELDS

FIRST_PAYMENTS = "SELECT * FROM txn_history ORDER BY txn_id LIMIT 2"

HISTORY_SHAPE = """
SELECT count(*) AS total_rows, (SELECT count(*)::INTEGER FROM (DESCRIBE txn_history)) AS total_columns FROM txn_history
"""

COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{field.name}' AS column_name, {number} AS column_no, '{field.dataType.simpleString()}' AS data_type,
               count({field.name}) {f"FILTER (NOT isnan({field.name}))" if field.name in MONEY_FIELDS else ""}
                   AS non_null,
               count(*) AS total_rows, {len(HISTORY_SCHEMA)} AS total_columns
        FROM txn_history"""
    for number, field in enumerate(HISTORY_SCHEMA, start=1)
)

FRAUD_PAYMENTS = "SELECT * FROM txn_history WHERE isFraud = 1"

LABEL_COUNTS = "SELECT isFraud, count(*) AS txn_count FROM txn_history WHERE isFraud IS NOT NULL GROUP BY isFraud"

LABEL_SHARES = f"""
SELECT *, floor(1000 * txn_count / sum(txn_count) OVER () + 0.5) / 10 AS share_pct,
       row_number() OVER (ORDER BY txn_count DESC, isFraud)::INTEGER AS size_rank
FROM ({LABEL_COUNTS})
"""

AMOUNT_SUMMARY = """
SELECT isFraud, count(*) AS amount_count, avg(amount) AS mean_amount, stddev_samp(amount) AS std_amount,
       min(amount) AS min_amount, quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.75) AS p75, max(amount) AS max_amount
FROM txn_history
WHERE isFraud IN (0, 1) AND isfinite(amount)
GROUP BY isFraud
"""

MEANS_BY_LABEL = f"""
SELECT isFraud, avg(step) AS step,
       {", ".join(f"avg({name}) FILTER (isfinite({name})) AS {name}" for name in MONEY_FIELDS)},
       avg(orig_freq) AS orig_freq, avg(dest_freq) AS dest_freq
FROM {ENRICHED_HISTORY}
WHERE isFraud IS NOT NULL
GROUP BY isFraud
"""

ACCOUNT_RANKING = f"""
SELECT role, account, count(*) AS freq,
       row_number() OVER (PARTITION BY role ORDER BY count(*) DESC, account) AS freq_rank
FROM {explode_by_role("txn_history")}
GROUP BY role, account
"""

CORRELATIONS = f"WITH used AS MATERIALIZED {TRAINABLE_HISTORY}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation,
               count(*) AS txn_count
        FROM used""" for a, b in itertools.combinations((*FULL_FEATURES, LABEL), 2)
)

FRAUD_BY_TYPE_AND_HOUR = f"""
SELECT type, hour({to_utc("event_time")})::INTEGER AS hour_of_day, count(*) AS txn_count,
       count(*) FILTER (isFraud = 1) AS frauds, frauds / txn_count AS fraud_rate,
       coalesce(sum(amount) FILTER (isFraud = 1 AND isfinite(amount)), 0) AS fraud_amount
FROM txn_history
WHERE isFraud IN (0, 1)
GROUP BY type, hour_of_day
"""

BALANCE_MISMATCHES = f"""
SELECT type, isFraud, count(*) AS txn_count,
       count(*) FILTER (abs(abs(newbalanceOrig - oldbalanceOrg) - abs(amount)) > 0.005) AS orig_mismatches,
       count(*) FILTER (abs(abs(newbalanceDest - oldbalanceDest) - abs(amount)) > 0.005) AS dest_mismatches,
       count(*) FILTER (oldbalanceOrg > 0 AND newbalanceOrig = 0) AS emptied
FROM txn_history
WHERE {FINITE_MONEY}
GROUP BY type, isFraud
"""

_SERVING_VALUES = """unnest(['amount', 'balance_change_orig', 'balance_change_dest']) AS feature,
    unnest([amount, newbalanceOrig - oldbalanceOrg, newbalanceDest - oldbalanceDest]) AS value"""

FEATURE_DRIFT = f"""
WITH observed AS (
    SELECT false AS live, {_SERVING_VALUES} FROM txn_history WHERE {FINITE_MONEY}
    UNION ALL
    SELECT true, {_SERVING_VALUES} FROM {WELL_FORMED_MESSAGES} WHERE {FINITE_MONEY}
),
sorted AS (SELECT feature, list(value ORDER BY value) AS ascending FROM observed WHERE NOT live GROUP BY feature),
deciles AS (SELECT feature, [ascending[(k * len(ascending) + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM sorted),
banded AS (
    SELECT feature, live, len([cut FOR cut IN cuts IF cut < value]) AS band FROM observed JOIN deciles USING (feature)
),
counted AS (
    SELECT feature, band, count(*) FILTER (NOT live) AS history_rows, count(*) FILTER (live) AS message_rows
    FROM (SELECT feature, unnest(range(10)) AS band FROM deciles) LEFT JOIN banded USING (feature, band)
    GROUP BY feature, band
),
shares AS (
    SELECT *, (history_rows + 1) / (sum(history_rows) OVER (PARTITION BY feature) + 10) AS h,
           (message_rows + 1) / (sum(message_rows) OVER (PARTITION BY feature) + 10) AS m
    FROM counted
)
SELECT feature, band::INTEGER AS band, history_rows, message_rows, (m - h) * ln(m / h) AS drift FROM shares
"""
