"""Streaming account features: enrichment from stored profiles and incrementally updated aggregates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clock import HOUR_SECONDS
from riskloom.operators.accounts import (
    ACCOUNT_KEY,
    Profiles,
    account_totals,
    attach_profiles_to_batch,
    build_role_profile,
)
from riskloom.operators.joins import prune_to_batch_keys
from riskloom.operators.timeline import (
    SPIKE_FACTOR,
    SPIKE_MIN_PAYMENTS,
    trailing_features,
)
from riskloom.schema import HISTORY_KEY, MESSAGE_KEY, RECEIVER, SENDER
from riskloom.sources.files import StoragePath
from riskloom.sources.tables import BatchAppendTable, UpsertTable
from riskloom.streaming.consumer import consume_deduplicated, consume_into_aggregate
from riskloom.streaming.runner import StreamJob


def enrich_with_profiles(
    payments: DataFrame, profiles: Profiles, job: StreamJob
) -> BatchAppendTable:
    """Enrich each decoded message with its stored sender and receiver profiles, and append it to a table."""
    table = job.table("enriched")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(attach_profiles_to_batch(batch, profiles, MESSAGE_KEY), batch_id)

    consume_deduplicated(job, payments, payments.columns, write_batch)
    return table


def maintain_profiles(payments: DataFrame, job: StreamJob) -> UpsertTable:
    """Maintain running totals and ``last_seen`` per account. Each batch upserts only the accounts that changed."""
    table = job.keyed_table("profiles", ACCOUNT_KEY)
    columns = [SENDER.account, RECEIVER.account, "amount", "msg_time"]
    last_seen = F.max("msg_time").alias("last_seen")
    consume_into_aggregate(
        job,
        payments,
        columns,
        lambda accepted: account_totals(accepted, last_seen),
        table.write,
    )
    return table


@dataclass(frozen=True)
class SenderBaseline:
    """Historical sender activity: ``history_rows`` per sender, and the number of ``hours`` that had payments."""

    senders: DataFrame
    hours: int

    @classmethod
    def measure(cls, history: DataFrame) -> Self:
        senders = build_role_profile(history, SENDER).selectExpr(
            SENDER.account, f"{SENDER.freq} AS history_rows"
        )
        return cls(senders, history.agg(F.count_distinct("step")).first()[0])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            spark.read.parquet(path),
            (StoragePath(spark, path) / "_hours.json").read_json(),
        )

    def save(self, path: str) -> None:
        self.senders.sortWithinPartitions(SENDER.account).write.parquet(path)
        (StoragePath(self.senders.sparkSession, path) / "_hours.json").write_json(
            self.hours
        )


def detect_spikes(
    payments: DataFrame,
    baseline: SenderBaseline,
    job: StreamJob,
    factor: int = SPIKE_FACTOR,
    min_payments: int = SPIKE_MIN_PAYMENTS,
) -> UpsertTable:
    """Upsert the steps in which a sender's payment count reaches ``factor`` times its historical hourly average.

    Counts only increase, so a spike never needs retracting. Only senders with at least ``min_payments`` in a step
    are looked up in the baseline.
    """
    key = [SENDER.account, "step"]
    table = job.keyed_table("spikes", key)

    def find_spike_candidates(accepted: DataFrame) -> DataFrame:
        return (
            accepted.groupBy(*key)
            .agg(F.count("*").alias("txn_count"))
            .filter(f"txn_count >= {min_payments}")
        )

    def write_batch(candidates: DataFrame, batch_id: int) -> None:
        sender_history = prune_to_batch_keys(
            baseline.senders, candidates, [SENDER.account]
        )
        with_baseline = candidates.join(sender_history, SENDER.account, "left").fillna(
            0, ["history_rows"]
        )
        table.write(
            with_baseline.filter(
                f"txn_count * {baseline.hours} >= {factor} * history_rows"
            ),
            batch_id,
        )

    consume_into_aggregate(
        job, payments.dropna(subset=key), key, find_spike_candidates, write_batch
    )
    return table


class SenderRollingWindows:
    """Per-sender frequency and mean amount over rolling windows (in seconds), for time-ordered payments.

    State is a table of the payments in the longest window rather than one entry per sender, so a hot key with a
    third of the traffic is still distributed across tasks.
    """

    def __init__(
        self,
        job: StreamJob,
        id_columns: Sequence[str],
        time_column: str,
        spans: Mapping[str, int],
    ):
        self._recent = job.carry_over_table("recent_payments")
        self._row_id = id_columns
        self._time = time_column
        self._spans = spans

    def features(
        self, batch: DataFrame, batch_id: int, strict: bool = True
    ) -> DataFrame:
        """Compute features per row id for the next batch, and store the payments that later windows may need.

        If ``strict``, a payment older than one in an earlier batch raises an error. Otherwise its features use the
        earlier payments still in state, and results of earlier batches are not updated to include it.
        """
        time_micros = F.unix_micros(self._time)
        payments = batch.select(
            *self._row_id,
            SENDER.account,
            "amount",
            self._time,
            F.lit(True).alias("is_new"),
        )
        if batch_id > 0:
            payments = payments.unionByName(
                self._recent.read_batch(batch_id - 1).withColumn("is_new", F.lit(False))
            )
        latest_micros, out_of_order = payments.agg(
            F.zeroifnull(F.max(time_micros)),
            F.expr(
                f"min({self._time}) FILTER (WHERE is_new) < max({self._time}) FILTER (WHERE NOT is_new)"
            ),
        ).first()
        if out_of_order and strict:
            raise ValueError(
                f"Batch {batch_id} holds payments that arrived before those of an earlier batch."
            )

        retention_cutoff = latest_micros - max(self._spans.values()) * 1_000_000
        self._recent.write(
            payments.filter(time_micros >= retention_cutoff).drop("is_new"), batch_id
        )
        features_df = trailing_features(
            payments, [*self._row_id, "is_new"], self._spans, self._time, [SENDER]
        )
        return features_df.filter("is_new").drop("is_new")


def append_trailing_features(
    payments: DataFrame,
    job: StreamJob,
    span_name: str = "1h",
    span_seconds: int = HOUR_SECONDS,
) -> BatchAppendTable:
    """Append each payment's id with its sender's frequency and mean amount over the window before its arrival.

    Payments must arrive in ``arrived_at`` order.
    """
    table = job.table("trailing_features")
    windows = SenderRollingWindows(
        job, HISTORY_KEY, "arrived_at", {span_name: span_seconds}
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(windows.features(batch, batch_id), batch_id)

    job.run(
        payments.select(*HISTORY_KEY, SENDER.account, "amount", "arrived_at"),
        write_batch,
    )
    return table
