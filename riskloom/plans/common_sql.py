"""DuckDB SQL for inputs shared by several queries. The constants are subqueries and fragments to embed in them."""

FIELDS = """step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig,
    nameDest, oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud"""

FINITE_MONEY = """coalesce(isfinite(amount) AND isfinite(oldbalanceOrg) AND isfinite(newbalanceOrig)
    AND isfinite(oldbalanceDest) AND isfinite(newbalanceDest), false)"""

MEAN_FINITE_AMOUNT = "avg(amount) FILTER (isfinite(amount))"

MARGIN = """(intercept + w_amount * amount + w_orig * (newbalanceOrig - oldbalanceOrg)
    + w_dest * (newbalanceDest - oldbalanceDest))"""

SCORES = f"""{MARGIN} AS margin, 1 / (1 + exp(-{MARGIN})) AS probability, ({MARGIN} > 0)::DOUBLE AS prediction"""

CURRENT_MODEL = "(SELECT * FROM scoring_models ORDER BY model_id DESC LIMIT 1)"

SCORED_HISTORY = (
    f"(SELECT *, {SCORES} FROM txn_history, {CURRENT_MODEL} WHERE {FINITE_MONEY})"
)

ENRICHED_HISTORY = f"""(
    SELECT txn_history.*,
           coalesce(senders.freq, 0) AS orig_freq, coalesce(receivers.freq, 0) AS dest_freq,
           coalesce(senders.mean, 0) AS mean_orig, coalesce(receivers.mean, 0) AS mean_dest
    FROM txn_history
    LEFT JOIN (SELECT nameOrig, count(*) AS freq, {MEAN_FINITE_AMOUNT} AS mean FROM txn_history GROUP BY 1) senders
        USING (nameOrig)
    LEFT JOIN (SELECT nameDest, count(*) AS freq, {MEAN_FINITE_AMOUNT} AS mean FROM txn_history GROUP BY 1) receivers
        USING (nameDest)
)"""

TRAINABLE_HISTORY = f"""(
    SELECT * FROM {ENRICHED_HISTORY} WHERE isFraud IN (0, 1) AND step IS NOT NULL AND {FINITE_MONEY}
)"""

CSV_CELLS = """(
    SELECT *, [
        CASE WHEN regexp_full_match(cell, '".*"') THEN replace(cell[2:-2], repeat('"', 2), '"') ELSE cell END
        FOR cell IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"{2})*"|[^,]*)', 1)
    ] AS cells
    FROM txn_csv_lines
    WHERE line_text <> ''
)"""

DECIMAL_CELL = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

_TEXT_FIELDS = ("type", "nameOrig", "nameDest")
_NUMERIC_TYPES = {
    "step": "INTEGER",
    "amount": "DOUBLE",
    "oldbalanceOrg": "DOUBLE",
    "newbalanceOrig": "DOUBLE",
    "oldbalanceDest": "DOUBLE",
    "newbalanceDest": "DOUBLE",
    "isFraud": "INTEGER",
    "isFlaggedFraud": "INTEGER",
}


def _cell(name: str) -> str:
    return f"coalesce(cells[len(names) + 1 - list_position(list_reverse(names), '{name}')], '')"


def _cast_numeric_cell(name: str) -> str:
    pattern = DECIMAL_CELL if _NUMERIC_TYPES[name] == "DOUBLE" else "' *[+-]?[0-9]+ *'"
    return f"CASE WHEN regexp_full_match({_cell(name)}, {pattern}) THEN try_cast({_cell(name)} AS {_NUMERIC_TYPES[name]}) END"


PARSED_LINES = f"""(
    SELECT *,
           CASE WHEN NOT has_header THEN NULL
                {" ".join(f"WHEN NOT coalesce(isfinite({name}), false) THEN '{name}'" for name in _NUMERIC_TYPES)}
           END AS bad_field,
           CASE WHEN NOT has_header THEN 'bad_header'
                {" ".join(f"WHEN bad_field = '{name}' AND {_cell(name)} = '' THEN 'empty'" for name in _NUMERIC_TYPES)}
                WHEN bad_field IS NOT NULL THEN 'bad_number'
           END AS reason
    FROM (
        SELECT *, coalesce(list_has_all(names, {[*_TEXT_FIELDS, *_NUMERIC_TYPES]}), false) AS has_header,
               {", ".join(f"{_cell(name)} AS {name}" for name in _TEXT_FIELDS)},
               {", ".join(f"{_cast_numeric_cell(name)} AS {name}" for name in _NUMERIC_TYPES)}
        FROM {CSV_CELLS}
        LEFT JOIN (SELECT file_id, cells AS names FROM {CSV_CELLS} WHERE line_no = 1) USING (file_id)
        WHERE line_no <> 1
    )
)"""

VALID_LINES = (
    f"(SELECT file_id, line_no, {FIELDS} FROM {PARSED_LINES} WHERE reason IS NULL)"
)


def _is_valid_json_number(name: str) -> str:
    json_types = (
        "'BIGINT', 'UBIGINT', 'DOUBLE'"
        if _NUMERIC_TYPES[name] == "DOUBLE"
        else "'BIGINT', 'UBIGINT'"
    )
    return f"""(coalesce(json_type(body, '$.{name}'), 'NULL') = 'NULL'
        OR json_type(body, '$.{name}') IN ({json_types}) AND try_cast(body ->> '{name}' AS {_NUMERIC_TYPES[name]}) IS NOT NULL)"""


def _json_field(name: str) -> str:
    return f"CASE WHEN NOT malformed THEN try_cast(body ->> '{name}' AS {_NUMERIC_TYPES.get(name, 'VARCHAR')}) END AS {name}"


DECODED_RECORDS = f"""(
    SELECT * EXCLUDE (body), {", ".join(map(_json_field, [*_TEXT_FIELDS, *_NUMERIC_TYPES]))}
    FROM (
        SELECT *, NOT coalesce(
            json_type(body) = 'OBJECT' AND {" AND ".join(map(_is_valid_json_number, _NUMERIC_TYPES))}, false) AS malformed
        FROM (SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS body FROM txn_messages)
    )
)"""

MESSAGES = f"(SELECT DISTINCT ON (msg_partition, msg_offset) * FROM {DECODED_RECORDS} WHERE topic = 'transactions')"

WELL_FORMED_MESSAGES = f"(SELECT * FROM {MESSAGES} WHERE NOT malformed)"

SCORED_MESSAGES = (
    f"(SELECT *, {SCORES} FROM {MESSAGES}, {CURRENT_MODEL} WHERE {FINITE_MONEY})"
)

STEP_START = "(TIMESTAMP '2024-01-01' + to_hours(step::BIGINT - 1))"


def to_utc(time_expr: str) -> str:
    """Return SQL that converts ``time_expr`` to a naive UTC timestamp, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({time_expr}))"


def explode_by_role(payments: str) -> str:
    """Return SQL for one row per payment and non-null sender or receiver, adding ``role`` and ``account``."""
    return f"""(
        SELECT 'sender' AS role, nameOrig AS account, * FROM {payments} WHERE nameOrig IS NOT NULL
        UNION ALL
        SELECT 'receiver', nameDest, * FROM {payments} WHERE nameDest IS NOT NULL
    )"""


def lookback_features(account: str, time_expr: str, hours: int | None = None) -> str:
    """Return SQL for the account's ``freq``, ``mean`` and ``idle`` seconds as of each stored payment.

    The lookback covers the preceding ``hours``, or all earlier payments if ``hours`` is None.
    """
    frame_bound = "UNBOUNDED" if hours is None else hours * 3_600_000_000
    return f"""(
        SELECT txn_id, coalesce(freq, 0) AS freq, coalesce(mean, 0) AS mean, idle
        FROM txn_history
        LEFT JOIN (
            SELECT txn_id, count(*) OVER earlier AS freq, {MEAN_FINITE_AMOUNT} OVER earlier AS mean,
                   (epoch_us({time_expr}) - max(epoch_us({time_expr})) OVER earlier) // 1000000 AS idle
            FROM txn_history
            WHERE {account} IS NOT NULL AND {time_expr} IS NOT NULL
            WINDOW earlier AS (
                PARTITION BY {account} ORDER BY epoch_us({time_expr}) RANGE BETWEEN {frame_bound} PRECEDING AND 1 PRECEDING
            )
        ) USING (txn_id)
    )"""
