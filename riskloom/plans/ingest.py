"""Queries that ingest and validate payments from CSV exports and messages."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.ingest import (
    load_history,
    load_valid_files,
    publish_exports,
    quarantine_untrainable_payments,
)
from riskloom.operators.audits import (
    audit_lateness,
    audit_offsets,
    find_duplicate_payments,
)
from riskloom.operators.csv_lines import (
    select_rejected_lines,
    select_valid_lines,
    infer_schemas,
    parse_lines,
)
from riskloom.operators.messages import decode_messages, encode_payments, message_text
from riskloom.schema import HISTORY_KEY, MESSAGE_KEY, PAYMENT_FIELDS
from riskloom.sources.datasets import read_csv_lines, read_history, read_records
from riskloom.sources.topics import FileTopic
from riskloom.workspace import new_run_path, materialize_parquet


def csv_scan_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each CSV export from all of its lines."""
    return infer_schemas(read_csv_lines(spark, data_dir))


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid CSV lines into typed payments, regardless of each file's column order."""
    return select_valid_lines(parse_lines(read_csv_lines(spark, data_dir)))


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine CSV lines that fail to parse, with the rejection reason and the invalid field."""
    return materialize_parquet(
        select_rejected_lines(parse_lines(read_csv_lines(spark, data_dir))),
        new_run_path(spark, "bad-lines"),
    )


def csv_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into a date-partitioned history table, assigning each payment a stable ID."""
    history = load_history(
        read_csv_lines(spark, data_dir), new_run_path(spark, "history-load")
    )
    return history.read().drop("event_time", "arrived_at")


def csv_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only exports with no invalid lines, and report each file's load totals or first invalid line."""
    return load_valid_files(
        read_csv_lines(spark, data_dir), new_run_path(spark, "strict-load")
    )


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid CSV lines as JSON messages and return the topic's decoded contents."""
    run_dir = new_run_path(spark, "publisher")
    topic = FileTopic(spark, f"{run_dir}/topic")
    publish_exports(read_csv_lines(spark, data_dir), topic, run_dir)
    return decode_messages(topic.read()).select(*PAYMENT_FIELDS)


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored payment as a JSON message for republishing."""
    return encode_payments(read_history(spark, data_dir), *HISTORY_KEY)


def payload_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each broker record's payload to a string for inspection, or null if it is not valid UTF-8."""
    return read_records(spark, data_dir).select(
        "topic", *MESSAGE_KEY, message_text().alias("payload")
    )


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deserialize each broker record into flat columns and flag malformed records."""
    return decode_messages(read_records(spark, data_dir)).select(
        "topic", *MESSAGE_KEY, "malformed", *PAYMENT_FIELDS
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history to valid and rejected tables, and return each payment's status and rejection reason."""
    valid, rejected = quarantine_untrainable_payments(
        read_history(spark, data_dir), new_run_path(spark, "cleaning")
    )
    return valid.selectExpr("txn_id", "true AS is_valid").unionByName(
        rejected.selectExpr("txn_id", "false AS is_valid", "reason", "bad_field"),
        allowMissingColumns=True,
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries and offset gaps in the consumed records, per topic and partition."""
    return audit_offsets(read_records(spark, data_dir))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments and fraud cases that each candidate watermark delay would drop."""
    return audit_lateness(read_history(spark, data_dir))


def repeated_payment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments, which inflate account frequencies and may indicate double charges."""
    return find_duplicate_payments(read_history(spark, data_dir))
