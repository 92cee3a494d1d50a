"""Tests that map_rows limits Arrow batch size and releases memory when a task finishes."""

import re
from pathlib import Path

import pyarrow as pa

from riskloom.llm.batches import SLICE_BYTES, map_rows

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_large_partition_is_split_into_bounded_batches(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes], "rows": [batch.num_rows]})

    texts_df = (
        spark.newSession()
        .range(0, 2000, numPartitions=1)
        .selectExpr("repeat('word ', 2000) AS text")
    )
    batch_stats = (
        map_rows(texts_df, iter, "text string")
        .mapInArrow(get_batch_sizes, "size long, rows long")
        .collect()
    )
    assert sum(batch.rows for batch in batch_stats) == 2000
    assert max(batch.size for batch in batch_stats) <= SLICE_BYTES


def test_preserves_session_batch_size_limit(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "1000")
    assert map_rows(session.range(3), iter, "id long").count() == 3
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "1000"


def test_task_releases_freed_memory_to_os(spark, monkeypatch):
    def get_rss_mb():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            // 1024
        )

    def allocate_arrays(_):
        arrays = [pa.repeat(value, 128 * 1024) for value in range(200)]
        yield get_rss_mb(), len(arrays)

    df = spark.range(1)
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda _, task, schema: list(task(iter([])))
    )
    (batch,) = map_rows(df, allocate_arrays, "peak_mb long, taken_mb long")
    (memory_stats,) = batch.to_pylist()
    assert get_rss_mb() < memory_stats["peak_mb"] - 0.8 * memory_stats["taken_mb"]
