"""Replay stored rows through a streaming job in their original arrival order, e.g. for a backfill."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import planned_parallelism
from riskloom.sources.datasets import stream_parquet
from riskloom.sources.files import StoragePath
from riskloom.streaming.runner import StreamJob

REPLAY_BATCHES = 3
_SLICE_MANIFEST = "_slices.json"


def _write_ordered_slices(
    df: DataFrame, order_by: Sequence[str], output_dir: StoragePath, num_batches: int
) -> None:
    """Range-partition the rows into one directory per slice, and write a manifest listing the slices in order."""
    num_files = max(df.rdd.getNumPartitions(), num_batches)
    files_per_slice = min(
        num_files // num_batches, planned_parallelism(df.sparkSession)
    )
    partitioned = df.repartitionByRange(num_files, *order_by)
    partitioned.withColumn(
        "slice", F.expr(f"spark_partition_id() DIV {files_per_slice}")
    ).write.parquet(str(output_dir), partitionBy="slice")
    slice_ids = sorted(
        int(name.removeprefix("slice="))
        for name in output_dir.names()
        if name.startswith("slice=")
    )
    if not slice_ids:
        df.limit(0).write.parquet(str(output_dir / "slice=0"))
    (output_dir / _SLICE_MANIFEST).write_json(
        [f"slice={slice_id}" for slice_id in slice_ids or [0]]
    )


def replay_in_order(
    df: DataFrame,
    order_by: Sequence[str],
    job: StreamJob,
    num_batches: int = REPLAY_BATCHES,
) -> tuple[DataFrame, StreamJob]:
    """Return a stream of the rows and a job that consumes it in ``num_batches`` batches, or more for large inputs.

    Before each batch, the next slice is moved into the stream's source directory. This takes one rename per batch,
    regardless of file count. An interrupted replay resumes with the slices it has already written.
    """
    replay_dir = StoragePath(job.spark, f"{job.folder}/replay")
    staging_dir = replay_dir / "waiting"
    source_dir = replay_dir / "delivered"
    if not staging_dir.exists():
        _write_ordered_slices(
            df, order_by, attempt_dir := replay_dir.attempt(), num_batches
        )
        source_dir.make_folder()
        attempt_dir.move_to(staging_dir)
    slices = (staging_dir / _SLICE_MANIFEST).read_json()

    def publish_slice(batch_id: int) -> None:
        if batch_id < len(slices) and (staging_dir / slices[batch_id]).exists():
            (staging_dir / slices[batch_id]).move_to(source_dir / slices[batch_id])

    return stream_parquet(
        job.spark, str(source_dir), df.schema, bounded=False
    ), replace(job, feed=publish_slice)
