"""Apply Python functions to partitions in Arrow batches of bounded size.

Executors and their Python workers are reused across tasks, and their allocators retain freed memory. Unless it is
released, every stage of a job would run on top of the peak memory usage of the stages before it.
"""

import ctypes
import math
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Spark includes the row that exceeds the limit in the batch. Leave headroom so the batch still fits in one slice.
_BATCH_BYTES = SLICE_BYTES * 15 // 16
_OUTPUT_ROWS = 1024


def sanitize_text(col_name: str) -> Column:
    """Make a text column safe for Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name), F.lit(""))).alias(col_name)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of roughly ``target_bytes`` or less."""
    for batch in batches:
        rows_per_slice = max(
            1,
            math.ceil(batch.num_rows / max(1, math.ceil(batch.nbytes / target_bytes))),
        )
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply a generator function to each partition's Arrow batches, then release unused memory.

    By default Spark buffers up to 64 MB per batch, both off-heap and in Python. If the session has no explicit
    limit, this sets it to about one slice. The setting is not restored, because Spark reads it only at execution time.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, _BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply a function to each group, releasing unused memory after each call. Intended for large groups."""

    def process_group(group: pa.Table) -> pa.Table:
        result = func(group)
        _release_memory()
        return result

    return df.groupBy(key).applyInArrow(process_group, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply a generator function to each partition's rows as tuples, using Arrow batches for serialization."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*rows, strict=True)], arrow_schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for result in func(
            row for batch in slice_batches(batches) for row in iter_rows(batch)
        ):
            buffer.append(result)
            buffer_size += sum(
                len(value) for value in result if isinstance(value, (str, bytes, list))
            )
            if len(buffer) >= _OUTPUT_ROWS or buffer_size >= SLICE_BYTES:
                yield to_batch(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield to_batch(buffer)

    return map_batches(df, process_partition, spark_schema)
