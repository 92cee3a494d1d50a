"""Serialize and deserialize payments as JSON messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.cells import double_cell, int_cell
from riskloom.functions.numbers import all_finite
from riskloom.operators.cleaning import with_first_invalid_field
from riskloom.operators.frames import with_columns_evaluated_once
from riskloom.schema import (
    MESSAGE_KEY,
    MONEY_FIELDS,
    NUMBER_FIELDS,
    ORIGIN_KEY,
    PAYMENT_FIELDS,
    PAYMENT_SCHEMA,
    PAYMENTS_TOPIC,
)

_TYPED_SCHEMA = PAYMENT_SCHEMA.simpleString()
_STRING_SCHEMA = f"struct<{', '.join(f'{name}: string' for name in PAYMENT_FIELDS)}>"
_NON_FINITE_PATTERN = "NaN|-?Infinity"
_MESSAGE_TEXT_SQL = "string(msg_value)"


def encode_payments(payments_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Serialize each payment to ``msg_value``: a UTF-8 JSON object with exactly the eleven fields, numbers unquoted."""
    json_text = F.to_json(F.struct(*PAYMENT_FIELDS), {"ignoreNullFields": "false"})
    # Spark quotes NaN and infinite values, which would make the message malformed.
    unquoted = F.regexp_replace(
        json_text,
        f'(,"(?:{"|".join(MONEY_FIELDS)})":)"({_NON_FINITE_PATTERN})"',
        "$1$2",
    )
    message = F.when(all_finite(*MONEY_FIELDS), json_text).otherwise(unquoted)
    return payments_df.select(
        *passthrough_columns, message.cast("binary").alias("msg_value")
    )


def filter_by_topic(records_df: DataFrame, topic: str = PAYMENTS_TOPIC) -> DataFrame:
    """Return the broker records for a topic, including redeliveries."""
    return records_df.filter(F.col("topic") == topic).drop("topic")


def message_dedup_key(messages_df: DataFrame) -> list[Column]:
    """Return the two-column deduplication key: the source CSV line if present, otherwise partition and offset."""
    if not set(ORIGIN_KEY) <= set(messages_df.columns):
        return [F.col(name) for name in MESSAGE_KEY]
    has_origin = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in ORIGIN_KEY))
    return [
        F.when(has_origin, F.col(origin_col)).otherwise(F.col(message_col))
        for origin_col, message_col in zip(ORIGIN_KEY, MESSAGE_KEY)
    ]


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate stored messages. Only the columns used downstream are shuffled."""
    dedup_key = dict(zip(("_source", "_position"), message_dedup_key(messages_df)))
    return (
        messages_df.withColumns(dedup_key)
        .dropDuplicates(list(dedup_key))
        .drop(*dedup_key)
    )


def message_text() -> Column:
    """Decode the message payload as text, or null if it is not valid UTF-8."""
    return F.expr("try_validate_utf8(string(msg_value))")


def _parse_sql(text_sql: str, non_finite: bool, schema: str = _TYPED_SCHEMA) -> str:
    """Return SQL that parses a message as the middle element of an array, between two sentinels.

    ``from_json`` stops after the first value and ignores trailing text. Here, trailing text either breaks
    the syntax or displaces a sentinel. The sentinels hold the message's own hash, so it cannot forge them.
    """
    return f"""from_json(
        concat('{{"items":[{{"step":', hash(msg_value), '}},', {text_sql}, ',{{"step":', hash(msg_value), '}}]}}'),
        'items array<{schema}>, unparsed string',
        map('columnNameOfCorruptRecord', 'unparsed', 'allowSingleQuotes', 'false',
            'allowNonNumericNumbers', '{non_finite}'))"""


def _with_parsed_payment(records_df: DataFrame, schema: str) -> DataFrame:
    """Add the parsed ``_payment`` struct, null unless the message is a single JSON object matching the schema."""
    return with_columns_evaluated_once(
        records_df, _parsed=F.expr(_parse_sql(_MESSAGE_TEXT_SQL, True, schema))
    ).selectExpr(
        "* EXCEPT (_parsed)",
        f"""CASE WHEN _parsed.unparsed IS NULL AND size(_parsed.items) = 3 AND is_valid_utf8({_MESSAGE_TEXT_SQL})
                 AND get(_parsed.items, 0).step = hash(msg_value) AND get(_parsed.items, 2).step = hash(msg_value)
            THEN get(_parsed.items, 1) END AS _payment""",
    )


def decode_messages(records_df: DataFrame) -> DataFrame:
    """Add ``malformed`` and the eleven payment fields, all null for a malformed message. Never fails on bad input.

    A message is well formed if it is exactly one UTF-8 JSON object whose numeric fields are absent, null or
    numbers of the expected type. Unquoted ``NaN`` and ``Infinity`` count as numbers; quoted values never do.
    """
    parsed_df = _with_parsed_payment(records_df, _TYPED_SCHEMA)

    # Spark also parses the string "NaN" as a number. Reparse the rare messages that have non-finite values with
    # those tokens replaced by 0, so unquoted tokens remain numbers and quoted ones are rejected as strings.
    has_non_finite = " OR ".join(
        f"abs(_payment.{name}) >= double('Infinity')" for name in MONEY_FIELDS
    )
    reparse_sql = _parse_sql(
        f"regexp_replace({_MESSAGE_TEXT_SQL}, '{_NON_FINITE_PATTERN}', '0')",
        non_finite=False,
    )
    malformed = F.expr(
        f"_payment IS NULL OR if({has_non_finite}, {reparse_sql}.unparsed IS NOT NULL, false)"
    )
    return with_columns_evaluated_once(parsed_df, malformed=malformed).selectExpr(
        "* EXCEPT (_payment)",
        *(f"if(malformed, NULL, _payment.{name}) AS {name}" for name in PAYMENT_FIELDS),
    )


def decode_with_quoted_numbers(records_df: DataFrame) -> DataFrame:
    """Decode the eleven payment fields, accepting quoted numbers and dropping malformed messages.

    A quoted number must be a valid CSV value for its field: '+7' is a valid step, but '7.0' is not.
    """
    parsed_df = _with_parsed_payment(records_df, _STRING_SCHEMA).filter(
        "_payment IS NOT NULL"
    )
    flattened_df = parsed_df.selectExpr("* EXCEPT (_payment)", "_payment.*")
    numeric_columns = {
        name: (double_cell if name in MONEY_FIELDS else int_cell)(name)
        for name in NUMBER_FIELDS
    }
    for name, parsed_value in numeric_columns.items():
        flattened_df = flattened_df.filter(F.isnull(name) | parsed_value.isNotNull())
    return flattened_df.withColumns(numeric_columns)


def decode_valid_records(
    records_df: DataFrame, topic: str = PAYMENTS_TOPIC
) -> DataFrame:
    """Decode the records of a topic, dropping malformed messages and keeping redeliveries."""
    return (
        decode_messages(filter_by_topic(records_df, topic))
        .filter("NOT malformed")
        .drop("malformed", "msg_value")
    )


def decode_unique_payments(
    records_df: DataFrame, topic: str = PAYMENTS_TOPIC
) -> DataFrame:
    """Decode and deduplicate payments from stored records, keeping their partition, offset and ``msg_time``."""
    return deduplicate_messages(decode_valid_records(records_df, topic)).select(
        *MESSAGE_KEY, "msg_time", *PAYMENT_FIELDS
    )


def validate_messages(
    records_df: DataFrame,
    topic: str = PAYMENTS_TOPIC,
    required_fields: tuple[str, ...] = MONEY_FIELDS,
) -> DataFrame:
    """Decode every record of a topic and add a rejection ``reason`` for those that cannot be scored.

    The reason is 'no_value', 'malformed', 'missing' or 'not_finite'. For the last two, ``bad_field`` names the
    first invalid field.
    """
    validated_df = with_first_invalid_field(
        decode_messages(filter_by_topic(records_df, topic)), required_fields
    )
    return validated_df.withColumns(
        {
            "reason": F.expr(
                """CASE WHEN coalesce(length(msg_value), 0) = 0 THEN 'no_value'
                        WHEN malformed THEN 'malformed' ELSE reason END"""
            ),
            "bad_field": F.expr("if(malformed, NULL, bad_field)"),
        }
    )
