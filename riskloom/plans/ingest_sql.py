"""DuckDB SQL for the results of the ingest queries."""

from riskloom.plans.common_sql import (
    CSV_CELLS,
    DECIMAL_CELL,
    DECODED_RECORDS,
    FIELDS,
    VALID_LINES,
    PARSED_LINES,
)

INFERRED_SCHEMAS = f"""
WITH headers AS (SELECT file_id, line_text AS header, cells AS names FROM {CSV_CELLS} WHERE line_no = 1),
columns AS (
    SELECT file_id, header, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no FROM headers
),
observed AS (
    SELECT columns.*, lines.line_no, nullif(lines.cells[column_no], '') AS cell,
           regexp_full_match(cell, '[+-]?[0-9]+') AS whole
    FROM columns
    LEFT JOIN {CSV_CELLS} lines ON lines.file_id = columns.file_id AND lines.line_text <> columns.header
)
SELECT file_id, column_no::INTEGER AS column_no, column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN count(cell) = count(try_cast(cell AS INTEGER)) FILTER (whole) THEN 'int'
            WHEN count(cell) = count(try_cast(cell AS BIGINT)) FILTER (whole) THEN 'bigint'
            WHEN bool_and(cell = 'NaN' OR regexp_full_match(cell, {DECIMAL_CELL})) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(line_no) AS data_rows, count(cell) AS filled_rows
FROM observed
GROUP BY file_id, column_no, column_name
"""

TYPED_LINES = f"SELECT * FROM {VALID_LINES}"

REJECTED_LINES = f"SELECT file_id, line_no, reason, bad_field, line_text FROM {PARSED_LINES} WHERE reason IS NOT NULL"

STRICT_LOAD_REPORT = f"""
SELECT file_id, if(count(reason) > 0, 'failed', 'loaded') AS status,
       count(line_no) AS data_lines, count(reason) AS bad_lines,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       if(count(reason) > 0, 0, count(line_no)) AS loaded_rows,
       if(count(reason) > 0, 0, coalesce(sum(amount), 0)) AS loaded_amount
FROM (SELECT DISTINCT file_id FROM txn_csv_lines) LEFT JOIN {PARSED_LINES} USING (file_id)
GROUP BY file_id
"""

PUBLISHED_PAYMENTS = f"SELECT {FIELDS} FROM {VALID_LINES}"

PAYLOAD_TEXTS = "SELECT topic, msg_partition, msg_offset, try(decode(msg_value)) AS payload FROM txn_messages"

DECODED_MESSAGES = f"SELECT topic, msg_partition, msg_offset, malformed, {FIELDS} FROM {DECODED_RECORDS}"

TRAINING_REJECTION_REASONS = """
WITH checked AS (
    SELECT txn_id, isFraud, list_filter([
        {name: 'step', value: step::DOUBLE}, {name: 'amount', value: amount},
        {name: 'oldbalanceOrg', value: oldbalanceOrg}, {name: 'newbalanceOrig', value: newbalanceOrig},
        {name: 'oldbalanceDest', value: oldbalanceDest}, {name: 'newbalanceDest', value: newbalanceDest},
        {name: 'isFraud', value: isFraud::DOUBLE}
    ], lambda field: field.value IS NULL OR NOT isfinite(field.value)
        OR field.name = 'isFraud' AND field.value NOT IN (0, 1))[1] AS fault
    FROM txn_history
)
SELECT txn_id, fault IS NULL AS is_valid,
       CASE WHEN fault IS NULL THEN NULL WHEN fault.value IS NULL THEN 'missing'
            WHEN isfinite(fault.value) THEN 'bad_label' ELSE 'not_finite' END AS reason,
       fault.name AS bad_field
FROM checked
"""

OFFSET_AUDIT = """
WITH offsets AS (
    SELECT topic, msg_partition, msg_offset, count(*) AS copies,
           coalesce(msg_offset - lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - 1, 0)
               AS gap
    FROM txn_messages
    GROUP BY topic, msg_partition, msg_offset
)
SELECT topic, msg_partition, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
       sum(copies - 1)::BIGINT AS redeliveries, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing_offsets, max(gap) AS longest_gap
FROM offsets
GROUP BY topic, msg_partition
"""

LATENESS_AUDIT = """
WITH lateness AS (
    SELECT isFraud, max(epoch_us(event_time)) OVER (
        ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - epoch_us(event_time) AS micros
    FROM txn_history
    WHERE event_time IS NOT NULL
)
SELECT delay_minutes, count(micros) AS late_rows, count(*) FILTER (isFraud = 1) AS late_frauds,
       count(micros) / (SELECT nullif(count(*), 0) FROM lateness) AS late_share
FROM (VALUES (1), (10), (60), (120), (360), (1440)) delays(delay_minutes)
LEFT JOIN lateness ON micros > delay_minutes * 60000000::BIGINT
GROUP BY delay_minutes
"""

DUPLICATE_PAYMENTS = f"""
SELECT {FIELDS}, event_time, count(*) AS copies, min(txn_id) AS lowest_txn_id,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM txn_history
WHERE event_time IS NOT NULL AND NOT isnan(amount) AND nameOrig IS NOT NULL AND nameDest IS NOT NULL
GROUP BY {FIELDS}, event_time
HAVING copies > 1
"""
