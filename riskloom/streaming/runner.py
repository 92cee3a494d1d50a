"""Run a streaming query that writes to multiple tables under a single checkpoint."""

import logging
import math
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.joins import estimate_total_bytes
from riskloom.session import planned_parallelism
from riskloom.sources.files import StoragePath
from riskloom.sources.tables import BatchAppendTable, BatchStateTable, UpsertTable
from riskloom.workspace import cached

log = logging.getLogger(__name__)

BatchWriter = Callable[[DataFrame, int], None]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"
_BYTES_PER_TASK = 16 * 1024 * 1024
# Queries started from different threads must not pick up each other's temporary settings.
_STREAM_START_LOCK = threading.Lock()

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# Keep state off-heap with changelog checkpointing. Cached batches are read too few times to justify compression.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
# On a mounted file system, renames are atomic and Hadoop already writes checksums. Spark's own safeguards
# would spawn several processes per checkpoint file and double the duration of a small batch.
_MOUNTED_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job whose checkpoint and tables share one directory. Reruns resume from the checkpoint.

    With a trigger ``interval`` such as '10 seconds', the query runs until stopped. Without one, it processes all
    available data and terminates. The optional ``feed`` callback receives each batch id before that batch starts,
    and may add data to the source.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    feed: Callable[[int], None] | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/_checkpoint"

    def table(self, name: str, partition_by: Sequence[str] = ()) -> BatchAppendTable:
        """Return a table that the stream appends to."""
        return BatchAppendTable(self.spark, self._table_path(name), partition_by)

    def keyed_table(self, name: str, key: Sequence[str]) -> UpsertTable:
        """Return a table that the stream upserts into."""
        return UpsertTable(self.spark, self._table_path(name), key)

    def carry_over_table(self, name: str) -> BatchStateTable:
        """Return a state table that passes rows from one batch to the next."""
        return BatchStateTable(self.spark, self._table_path(name))

    def _table_path(self, name: str) -> str:
        path = f"{self.folder}/{name}"
        if (
            StoragePath(self.spark, path).exists()
            and not StoragePath(self.spark, self.checkpoint).exists()
        ):
            raise FileNotFoundError(
                f"{path} exists, but its checkpoint {self.checkpoint} is gone. A new stream would number its "
                "batches from 0 again and take them for stored. Restore the checkpoint or use a new folder."
            )
        return path

    def run(
        self,
        stream: DataFrame,
        write_batch: BatchWriter,
        output_mode: str = "append",
        beside: StreamingQuery | None = None,
        **options,
    ) -> None:
        """Start a query with ``started`` and block until it terminates or the concurrent query ``beside`` fails."""
        with self.started(stream, write_batch, output_mode, **options) as query:
            if self.feed and not self.interval:
                query.processAllAvailable()
                return
            while not query.awaitTermination(1):
                if beside and (error := beside.exception()):
                    raise error

    @contextmanager
    def started(
        self,
        stream: DataFrame,
        write_batch: BatchWriter,
        output_mode: str = "append",
        closes_windows: bool = False,
        refine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Iterator[StreamingQuery]:
        """Run a query within a ``with`` block, passing each batch to ``write_batch`` after computing and caching it.

        ``refine`` applies batch-only transformations before caching. ``closes_windows`` enables no-data
        micro-batches, so a batch also runs when only the watermark has advanced.
        """
        aqe_conf = {_AQE_ENABLED_KEY: self.spark.conf.get(_AQE_ENABLED_KEY)}

        def process_batch(packed: DataFrame, batch_id: int) -> None:
            unpacked = packed.select("row.*")
            with cached(refine(unpacked) if refine else unpacked) as batch:
                # Estimating the size evaluates the whole batch, so state is committed even if every write is skipped.
                size_bytes = estimate_total_bytes(batch)
                log.info(
                    "Batch %d of %s has %d bytes.", batch_id, self.folder, size_bytes
                )
                # Spark disables AQE for stateful streams; restore the setting, as the writes are batch queries.
                with _temporary_conf(batch.sparkSession, aqe_conf):
                    write_batch(
                        batch.coalesce(math.ceil(max(size_bytes, 1) / _BYTES_PER_TASK)),
                        batch_id,
                    )
            if self.feed:
                self.feed(batch_id + 1)

        if self.feed:
            self.feed(0)
        should_poll = self.interval or self.feed
        trigger = (
            {"processingTime": self.interval or "0 seconds"}
            if should_poll
            else {"availableNow": True}
        )
        # Packing rows into a struct hides the stateful operators' output partitioning. Otherwise Spark misses the
        # cached batch on the second side of a self-join and re-executes those operators.
        packed = stream.select(F.struct("*").alias("row"))
        writer = (
            packed.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .trigger(**trigger)
        )
        with _STREAM_START_LOCK, _temporary_conf(
            self.spark,
            {
                **self._unset_defaults(),
                _NO_DATA_BATCHES_KEY: str(closes_windows).lower(),
            },
        ):
            query = writer.option("checkpointLocation", self.checkpoint).start()
        try:
            yield query
        finally:
            query.stop()

    def _unset_defaults(self) -> dict[str, str]:
        """Return the streaming defaults for config keys that the session has not set explicitly."""
        defaults = {
            **_STREAM_DEFAULTS,
            "spark.sql.shuffle.partitions": str(planned_parallelism(self.spark)),
        }
        if StoragePath(self.spark, self.checkpoint).is_mounted():
            defaults.update(_MOUNTED_CHECKPOINT_DEFAULTS)
        return {
            name: value
            for name, value in defaults.items()
            if self.spark.conf.get(name, None) is None
        }


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block. Queries started inside it retain the overrides."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
