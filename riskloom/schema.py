"""Schemas, keys and feature names for the payment record and related tables."""

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Field names match the upstream systems, including the inconsistent "Org" and "Orig" suffixes.
PAYMENT_SCHEMA = StructType(
    [
        StructField("step", IntegerType()),
        StructField("type", StringType()),
        StructField("amount", DoubleType()),
        StructField("nameOrig", StringType()),
        StructField("oldbalanceOrg", DoubleType()),
        StructField("newbalanceOrig", DoubleType()),
        StructField("nameDest", StringType()),
        StructField("oldbalanceDest", DoubleType()),
        StructField("newbalanceDest", DoubleType()),
        StructField("isFraud", IntegerType()),
        StructField("isFlaggedFraud", IntegerType()),
    ]
)
PAYMENT_FIELDS = tuple(PAYMENT_SCHEMA.fieldNames())
TEXT_FIELDS = tuple(
    field.name for field in PAYMENT_SCHEMA if field.dataType == StringType()
)
MONEY_FIELDS = tuple(
    field.name for field in PAYMENT_SCHEMA if field.dataType == DoubleType()
)
NUMBER_FIELDS = tuple(name for name in PAYMENT_FIELDS if name not in TEXT_FIELDS)

LABEL = "isFraud"
LEGITIMATE = 0
FRAUD = 1

HISTORY_KEY = ("txn_id",)
HISTORY_SCHEMA = StructType(
    [
        StructField("txn_id", LongType()),
        *PAYMENT_SCHEMA,
        StructField("event_time", TimestampType()),
        StructField("arrived_at", TimestampType()),
    ]
)

# Lineage columns of the stored history: 'csv' with file ID and line number, or 'topic' with partition and offset.
SOURCE_KEY = ("source", "source_id", "source_pos")
SOURCED_HISTORY_SCHEMA = StructType(
    [
        StructField("source", StringType()),
        StructField("source_id", LongType()),
        StructField("source_pos", LongType()),
        *HISTORY_SCHEMA,
    ]
)

LINE_KEY = ("file_id", "line_no")
LINE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

PAYMENTS_TOPIC = "transactions"
MESSAGE_KEY = ("msg_partition", "msg_offset")
RECORD_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("msg_partition", LongType()),
        StructField("msg_offset", LongType()),
        StructField("msg_time", TimestampType()),
        StructField("msg_value", BinaryType()),
    ]
)

# Record headers that identify the source CSV line, used to deduplicate messages republished at another offset.
ORIGIN_KEY = ("origin", "line_no")

LABEL_EVENT_SCHEMA = StructType(
    [
        StructField("label_id", LongType()),
        StructField("msg_partition", LongType()),
        StructField("msg_offset", LongType()),
        StructField("labelled_at", TimestampType()),
        StructField("isFraud", IntegerType()),
    ]
)

CONSUMER_LOG_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("msg_partition", LongType()),
        StructField("msg_offset", LongType()),
        StructField("received_at", TimestampType()),
        StructField("stored_at", TimestampType()),
    ]
)

PREDICTION_SCHEMA = StructType(
    [
        StructField("msg_partition", LongType()),
        StructField("msg_offset", LongType()),
        StructField("step", IntegerType()),
        StructField("amount", DoubleType()),
        StructField("is_fraud", IntegerType()),
        StructField("model_id", LongType()),
        StructField("probability", DoubleType()),
        StructField("prediction", DoubleType()),
        StructField("stored_at", TimestampType()),
    ]
)

REGISTRY_SCHEMA = StructType(
    [
        StructField("model_id", LongType()),
        StructField("deployed_at", TimestampType()),
        StructField("intercept", DoubleType()),
        StructField("w_amount", DoubleType()),
        StructField("w_orig", DoubleType()),
        StructField("w_dest", DoubleType()),
    ]
)


class Role(NamedTuple):
    """Account and feature column names for one side of a payment (sender or receiver)."""

    name: str
    account: str
    freq: str
    mean: str
    idle: str


SENDER = Role("sender", "nameOrig", "orig_freq", "mean_orig", "orig_idle_seconds")
RECEIVER = Role("receiver", "nameDest", "dest_freq", "mean_dest", "dest_idle_seconds")
ROLES = (SENDER, RECEIVER)

OWN_FEATURES = ("step", *MONEY_FIELDS)
ACCOUNT_FEATURES = (SENDER.freq, RECEIVER.freq, SENDER.mean, RECEIVER.mean)
FULL_FEATURES = (*OWN_FEATURES, *ACCOUNT_FEATURES)
# Each change is the first balance minus the second.
BALANCE_CHANGES = {
    "balance_change_orig": ("newbalanceOrig", "oldbalanceOrg"),
    "balance_change_dest": ("newbalanceDest", "oldbalanceDest"),
}
SERVING_FEATURES = ("amount", *BALANCE_CHANGES)
