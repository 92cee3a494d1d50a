"""Unified payment history table built from CSV exports and topic messages, usable by any job that reads history."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.ingest import load_with_txn_ids
from riskloom.schema import (
    LINE_KEY,
    MESSAGE_KEY,
    PAYMENTS_TOPIC,
    SOURCE_KEY,
    SOURCED_HISTORY_SCHEMA,
)
from riskloom.sources.sinks import Sink
from riskloom.sources.tables import BatchAppendTable
from riskloom.streaming.runner import StreamJob
from riskloom.streaming.scoring import (
    HISTORY,
    REJECTS,
    TxnIdSink,
    Route,
    run_archiver,
    selection,
    build_table_routes,
)


@dataclass(frozen=True)
class _SourceSink:
    """Sink that writes each batch to its source's history partition, then copies it to the mirror, if any."""

    history: "PaymentHistory"
    source: str
    key: tuple[str, str]

    def write(self, df: DataFrame, batch_id: int) -> None:
        table = BatchAppendTable(
            self.history.spark,
            f"{self.history.path}/source={self.source}",
            ["event_date"],
        )
        renamed_df = df.withColumnsRenamed(
            dict(zip(self.key, SOURCE_KEY[1:], strict=True))
        )
        table.write(
            renamed_df.select(*SOURCED_HISTORY_SCHEMA.names[1:], "event_date"), batch_id
        )
        if self.history.mirror:
            written_df = table.read_batch(batch_id).withColumn(
                "source", F.lit(self.source)
            )
            self.history.mirror.write(
                written_df.select(*SOURCED_HISTORY_SCHEMA.names), batch_id
            )


@dataclass(frozen=True)
class PaymentHistory:
    """Parquet table at ``<folder>/history``, partitioned by source and date, that CSV and topic loads append to.

    Each payment has a stable ``txn_id``: positive for a CSV line, negative for a message. ``event_time`` is the
    start of its step and ``arrived_at`` is its ingestion time. Loads are idempotent, resumable and can run
    concurrently. Rows are also replicated to an optional ``mirror`` that upserts by ``txn_id``, such as Cassandra.
    """

    spark: SparkSession
    folder: str
    mirror: Sink | None = None

    @property
    def path(self) -> str:
        return f"{self.folder}/history"

    def load_exports(self, lines: DataFrame) -> None:
        """Append the valid lines of new CSV files. Invalid lines are quarantined under ``folder``."""
        load_with_txn_ids(lines, self.folder, _SourceSink(self, "csv", LINE_KEY))

    def load_messages(
        self,
        records: DataFrame,
        topic: str = PAYMENTS_TOPIC,
        interval: str | None = None,
    ) -> None:
        """Deduplicate and append a stream's messages. Malformed messages are quarantined under ``folder``."""
        job = StreamJob(self.spark, f"{self.folder}/consumer", interval)
        (rejects_route,) = build_table_routes(job, [REJECTS])
        routes = [
            Route(
                selection(HISTORY),
                TxnIdSink(job, _SourceSink(self, "topic", MESSAGE_KEY)),
            ),
            Route(
                rejects_route.selection._replace(condition="malformed"),
                rejects_route.sink,
            ),
        ]
        run_archiver(records, job, routes, topic)

    def read(self) -> DataFrame:
        """Read all stored payments, including their source."""
        return (
            self.spark.read.schema(SOURCED_HISTORY_SCHEMA)
            .parquet(self.path)
            .select(*SOURCED_HISTORY_SCHEMA.names)
        )
