"""Monitoring for the live scorer: dashboard metrics, latency and output reconciliation."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.models.logistic import LogisticModel
from riskloom.operators.latency import latency_by_partition
from riskloom.operators.messages import (
    deduplicate_messages,
    message_dedup_key,
    filter_by_topic,
    validate_messages,
)
from riskloom.operators.reports import hourly_dashboard
from riskloom.schema import LABEL, MESSAGE_KEY, ORIGIN_KEY, PAYMENTS_TOPIC
from riskloom.sources.tables import UpsertTable
from riskloom.streaming.consumer import consume_into_aggregate
from riskloom.streaming.runner import StreamJob
from riskloom.streaming.scoring import (
    ALERTS,
    PREDICTIONS,
    RAW,
    REJECTS,
    get_output_table,
)


def maintain_dashboard(
    records: DataFrame,
    model: LogisticModel,
    job: StreamJob,
    topic: str = PAYMENTS_TOPIC,
) -> UpsertTable:
    """Incrementally update the hourly dashboard. State is one row per hour."""
    table = job.keyed_table("dashboard", ["hour_start"])
    scored = model.transform(validate_messages(records, topic))
    consume_into_aggregate(
        job,
        scored,
        ["msg_time", "amount", LABEL, "prediction"],
        hourly_dashboard,
        table.write,
    )
    return table


def _read_output_messages(
    job: StreamJob, outputs: Iterable[str], *columns: str
) -> DataFrame:
    """Union the message key and ``columns`` from the given output tables, tagging each row with its ``output``."""
    tables = (
        get_output_table(job, output)
        .read()
        .select(*MESSAGE_KEY, *columns, F.lit(output).alias("output"))
        for output in outputs
    )
    return reduce(DataFrame.unionByName, tables)


def reconcile_outputs(job: StreamJob) -> DataFrame:
    """Count the rows in the scorer's tables per partition. Raw rows must equal predictions plus rejects."""
    count_columns = {
        RAW: "raw_rows",
        PREDICTIONS: "prediction_rows",
        ALERTS: "alert_rows",
        REJECTS: "reject_rows",
    }
    return (
        _read_output_messages(job, count_columns)
        .groupBy("msg_partition")
        .agg(
            *(
                F.expr(f"count_if(output = '{output}') AS {name}")
                for output, name in count_columns.items()
            ),
            F.expr(f"max(msg_offset) FILTER (WHERE output = '{RAW}') AS last_offset"),
        )
    )


def compute_scorer_latency(
    records: DataFrame, job: StreamJob, topic: str = PAYMENTS_TOPIC
) -> DataFrame:
    """Compute end-to-end latency and backlog per partition. Safe to call while the scorer is running."""
    stored = _read_output_messages(job, [PREDICTIONS, REJECTS], "stored_at")
    messages = filter_by_topic(records, topic).dropDuplicates(list(MESSAGE_KEY))
    if set(ORIGIN_KEY) <= set(messages.columns):
        # Deduplicate lines published at multiple offsets, preferring the copy that the scorer processed, if any.
        preferred_copy = F.max(F.struct("stored_at", *MESSAGE_KEY, "msg_time")).alias(
            "taken"
        )
        by_dedup_key = messages.join(stored, list(MESSAGE_KEY), "left").groupBy(
            *message_dedup_key(messages)
        )
        messages = by_dedup_key.agg(preferred_copy).select("taken.*").drop("stored_at")
    return latency_by_partition(
        messages, stored.withColumn("rejected", F.col("output") == REJECTS)
    )


def compute_latency_from_log(
    records: DataFrame, attempt_log: DataFrame, topic: str = PAYMENTS_TOPIC
) -> DataFrame:
    """Compute latency and backlog per partition for an external scorer, from its attempt log.

    Latency is measured to the first successful write. Log entries for offsets missing from the topic are ignored.
    The log does not record what was written, so a message counts as rejected if it fails validation.
    """
    stored = (
        filter_by_topic(attempt_log, topic)
        .groupBy(*MESSAGE_KEY)
        .agg(F.min("stored_at").alias("stored_at"))
    )
    messages = validate_messages(records, topic).withColumn(
        "rejected", F.col("reason").isNotNull()
    )
    return latency_by_partition(deduplicate_messages(messages), stored)
