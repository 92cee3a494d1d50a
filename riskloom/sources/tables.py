"""Parquet tables with idempotent batch writes, so a restarted job neither loses nor duplicates rows.

Spark's ``foreachBatch`` may replay a batch, and a plain append can fail partway through. Each batch is therefore
written to a staging directory and then renamed to ``batch_id=<n>``, and committed batches are skipped. The result
is an ordinary partitioned Parquet directory. Like a streaming checkpoint, it requires one writer at a time and a
file system with atomic renames. Committed rows are never overwritten.
"""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from riskloom.sources.files import StoragePath

_BATCH_PREFIX = "batch_id="
_MANIFEST = "_manifest.json"


class BatchAppendTable:
    """An append-only table of numbered batches, each committed atomically."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = StoragePath(spark, path)
        self.partition_by = tuple(partition_by)

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        batch_dirs = (
            name for name in self.path.names() if name.startswith(_BATCH_PREFIX)
        )
        return sorted(int(name.removeprefix(_BATCH_PREFIX)) for name in batch_dirs)

    def next_batch_id(self) -> int:
        return max(self.batch_ids(), default=-1) + 1

    def previous(self, batch_id: int) -> int | None:
        """Return the last committed batch ID before ``batch_id``, or None if there is none.

        Streaming batch IDs are consecutive, so checking ``batch_id - 1`` first usually avoids a directory listing.
        """
        if self.folder(batch_id - 1).exists():
            return batch_id - 1
        return max((bid for bid in self.batch_ids() if bid < batch_id), default=None)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed."""
        if not self.folder(batch_id).exists():
            self._commit(df, batch_id)

    def write_delivery(
        self, build_batch: Callable[[int], DataFrame], delivery: str
    ) -> None:
        """Build and commit the next batch, using ``delivery`` as an idempotency key.

        Intended for independent writers that run one at a time and cannot track batch IDs themselves.
        """
        start_marker = (
            self.path
            / "_deliveries"
            / f"{hashlib.sha256(delivery.encode()).hexdigest()}.json"
        )
        batch_id = self.next_batch_id()
        if not start_marker.exists():
            start_marker.write_json(batch_id)
        if all(
            self._manifest(bid).get("delivery") != delivery
            for bid in range(start_marker.read_json(), batch_id)
        ):
            self._commit(build_batch(batch_id), batch_id, delivery=delivery)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.read_with_origin().drop("batch_id")

    def read_batch(self, *batch_ids: int) -> DataFrame:
        """Read one or more committed batches."""
        return self._scan(batch_ids).drop("batch_id")

    def read_with_origin(self) -> DataFrame:
        """Read the rows of every committed batch, including the ``batch_id`` column."""
        return self._read_folders([str(self.path)], self._stored_ids()[-1])

    def folder(self, batch_id: int) -> StoragePath:
        """Return the partition directory of a batch."""
        return self.path / f"{_BATCH_PREFIX}{batch_id}"

    def _manifest(self, batch_id: int) -> dict:
        return (self.folder(batch_id) / _MANIFEST).read_json()

    def _stored_ids(self) -> list[int]:
        if batch_ids := self.batch_ids():
            return batch_ids
        raise FileNotFoundError(f"Nothing has been written to {self.path}.")

    def _commit(self, df: DataFrame, batch_id: int, **metadata) -> None:
        if self.partition_by:
            # Rebalance to write one file per partition value, not one per value and task; AQE splits skewed values.
            df = df.hint("rebalance", *self.partition_by)
        staging_path = self.path.attempt()
        df.write.partitionBy(*self.partition_by).parquet(str(staging_path))
        (staging_path / _MANIFEST).write_json(
            {"schema": df.schema.jsonValue(), **metadata}
        )
        staging_path.move_to(self.folder(batch_id))

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        return self._read_folders(
            [f"{self.path}/{_BATCH_PREFIX}{batch_id}" for batch_id in batch_ids],
            batch_ids[-1],
        )

    def _read_folders(self, paths: Sequence[str], schema_batch_id: int) -> DataFrame:
        schema = StructType.fromJson(self._manifest(schema_batch_id)["schema"]).add(
            "batch_id", LongType()
        )
        reader = self.spark.read.schema(schema).option("basePath", str(self.path))
        return reader.parquet(*paths).select(*schema.names)


class UpsertTable(BatchAppendTable):
    """A merge-on-read table in which each batch upserts rows by key.

    Writes store only the changed rows, and reads return the latest row per key. Once the deltas are at least as
    large as the last snapshot and span ``snapshot_after`` batches, a write compacts the table into a new
    snapshot, and earlier batches are no longer read. This limits both read and write amplification to a small
    factor.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        snapshot_after: int = 50,
    ):
        super().__init__(spark, path)
        self.key = tuple(key)
        self.snapshot_after = snapshot_after

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch unless it is already committed. The batch must have one row per key."""
        if self.folder(batch_id).exists():
            return
        if (previous_id := self.previous(batch_id)) is None:
            self._commit(df, batch_id, snapshot=batch_id, earlier_bytes=0)
            return

        manifest = self._manifest(previous_id)
        snapshot_id = manifest["snapshot"]
        live_bytes = manifest["earlier_bytes"] + self.folder(previous_id).size()
        if (
            batch_id - snapshot_id > self.snapshot_after
            and live_bytes >= 2 * self.folder(snapshot_id).size()
        ):
            versions_df = self._scan(self._live_ids()).unionByName(
                df.withColumn("batch_id", F.lit(batch_id))
            )
            self._commit(
                self._newest(versions_df), batch_id, snapshot=batch_id, earlier_bytes=0
            )
        else:
            self._commit(df, batch_id, snapshot=snapshot_id, earlier_bytes=live_bytes)

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows as the next batch. Repeating the call with the same rows is idempotent."""
        self.write(df, self.next_batch_id())

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        live_ids = self._live_ids()
        return (
            self.read_batch(live_ids[0])
            if len(live_ids) == 1
            else self._newest(self._scan(live_ids))
        )

    def read_before(
        self, batch_id: int, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame | None:
        """Read the table as it was before ``batch_id``, even if that batch has since been committed.

        Returns None if there is no earlier batch. ``key_filter`` selects the required keys before the shuffle.
        """
        if (previous_id := self.previous(batch_id)) is None:
            return None
        ids_since_snapshot = range(
            self._manifest(previous_id)["snapshot"], previous_id + 1
        )
        versions_df = self._scan(
            [bid for bid in ids_since_snapshot if self.folder(bid).exists()]
        )
        return self._newest(key_filter(versions_df) if key_filter else versions_df)

    def _live_ids(self) -> list[int]:
        stored_ids = self._stored_ids()
        return stored_ids[
            stored_ids.index(self._manifest(stored_ids[-1])["snapshot"]) :
        ]

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        columns = [name for name in versions_df.columns if name != "batch_id"]
        latest_exprs = (
            F.max_by(name, "batch_id").alias(name)
            for name in columns
            if name not in self.key
        )
        return versions_df.groupBy(*self.key).agg(*latest_exprs).select(*columns)


class BatchStateTable(BatchAppendTable):
    """State persisted between micro-batches, such as the rows of a window that is still open."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._written_here: list[int] = []

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Commit a batch, retaining only the last two written by this instance. A replay reads the earlier one."""
        if self.folder(batch_id).exists():
            return
        self._commit(df, batch_id)
        self._written_here.append(batch_id)
        while len(self._written_here) > 2:
            self.folder(self._written_here.pop(0)).remove()
