"""Exactly-once consumption of a topic, regardless of how late a message is redelivered.

Seen offsets are tracked on shared storage as one bitmap per partition and block of 32,768 offsets. This costs at
most one bit per offset and almost nothing for contiguous ranges, so the state never has to expire. Each batch reads
only the blocks that contain its offsets.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import MAX_BROADCAST_BYTES
from riskloom.operators.messages import message_dedup_key
from riskloom.session import run_concurrently
from riskloom.sources.datasets import stream_parquet
from riskloom.sources.tables import UpsertTable
from riskloom.streaming.runner import BatchWriter, StreamJob
from riskloom.workspace import cached

_POLL_INTERVAL = "200 milliseconds"
_BLOCK_BITS = 15
_BITMAP_BYTES = 2**_BLOCK_BITS // 8
_BLOCK_KEY = ["_source", "_block"]
_BITMAP_BYTE_EXPR = "int(conv(hex(substring(_seen, int(_bit DIV 8) + 1, 1)), 16, 10))"
_UNSEEN_CONDITION = f"_seen IS NULL OR getbit({_BITMAP_BYTE_EXPR}, int(_bit % 8)) = 0"


def _write_deduplicated_batch(
    seen: UpsertTable, write_batch: BatchWriter, batch: DataFrame, batch_id: int
) -> None:
    """Write the messages that were not in any earlier batch, and mark them as seen.

    The two writes may finish in either order, because a retried batch reads only the state of earlier batches.
    """

    def write_and_mark_seen(
        new_messages: DataFrame, prior_bitmaps: DataFrame | None = None
    ) -> None:
        bitmaps = new_messages.groupBy(*_BLOCK_KEY).agg(
            F.bitmap_construct_agg("_bit").alias("_seen")
        )
        if prior_bitmaps is not None:
            bitmaps = (
                bitmaps.unionByName(prior_bitmaps)
                .groupBy(*_BLOCK_KEY)
                .agg(F.bitmap_or_agg("_seen").alias("_seen"))
            )
        write_messages = partial(
            write_batch, new_messages.drop(*_BLOCK_KEY, "_bit"), batch_id
        )
        run_concurrently(
            batch.sparkSession, write_messages, partial(seen.write, bitmaps, batch_id)
        )

    if seen.previous(batch_id) is None:
        write_and_mark_seen(batch)
        return

    batch_blocks = batch.select(*_BLOCK_KEY).distinct()
    block_count, min_block, max_block = batch_blocks.agg(
        F.count("*"), F.min("_block"), F.max("_block")
    ).first()

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return (
            F.broadcast(df)
            if block_count * _BITMAP_BYTES <= MAX_BROADCAST_BYTES
            else df
        )

    def prune_to_batch_blocks(df: DataFrame) -> DataFrame:
        return df.filter(F.col("_block").between(min_block, max_block)).join(
            maybe_broadcast(batch_blocks), _BLOCK_KEY, "left_semi"
        )

    prior_bitmaps = seen.read_before(batch_id, prune_to_batch_blocks)
    with cached(
        batch.join(maybe_broadcast(prior_bitmaps), _BLOCK_KEY, "left")
        .filter(_UNSEEN_CONDITION)
        .drop("_seen"),
        eager=True,
    ) as unseen:
        write_and_mark_seen(unseen, prior_bitmaps)


def consume_deduplicated(
    job: StreamJob,
    messages: DataFrame,
    columns: Sequence[Column | str],
    write_batch: BatchWriter,
    **options,
) -> None:
    """Deduplicate a message stream and pass the selected columns to ``write_batch``."""
    source, position = message_dedup_key(messages)
    bitmap_columns = F.shiftright(position, _BLOCK_BITS).alias(
        "_block"
    ), position.bitwiseAND(2**_BLOCK_BITS - 1).alias("_bit")
    job.run(
        messages.select(source.alias("_source"), *bitmap_columns, *columns),
        partial(
            _write_deduplicated_batch,
            job.keyed_table("seen_offsets", _BLOCK_KEY),
            write_batch,
        ),
        # Duplicates within a batch are combined map-side, so they are never all shuffled to one task.
        refine=lambda batch: batch.dropDuplicates([*_BLOCK_KEY, "_bit"]),
        **options,
    )


def consume_into_aggregate(
    job: StreamJob,
    messages: DataFrame,
    columns: Sequence[Column | str],
    aggregate: Callable[[DataFrame], DataFrame],
    write_changes: BatchWriter,
) -> None:
    """Maintain an aggregate over deduplicated messages and pass the updated groups to ``write_changes``.

    Duplicates must be removed before they reach Spark's state store. One query therefore writes the selected
    columns of new messages to a table, and a second, concurrent query streams from that table and aggregates it.
    """
    accepted = job.table("accepted")
    accepted.path.make_folder()
    aggregated = aggregate(
        stream_parquet(job.spark, str(accepted.path), messages.select(*columns).schema)
    )
    aggregate_job = StreamJob(
        job.spark, f"{job.folder}/aggregate", job.interval or _POLL_INTERVAL
    )
    with aggregate_job.started(aggregated, write_changes, "update") as aggregate_query:
        consume_deduplicated(
            job, messages, columns, accepted.write, beside=aggregate_query
        )
        aggregate_query.processAllAvailable()
