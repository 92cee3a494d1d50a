"""Ranks and running totals over groups too large for one task.

A window runs in at most one task per group, which scales poorly for a whole table or a few large groups. Here the
rows are range partitioned by sort order. Each range is processed independently and then offset by the totals of
the preceding ranges. Those totals are broadcast, as their row count is at most the number of ranges plus groups.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.session import exceeds_cores, shuffle_partitions
from riskloom.workspace import materialize

# monotonically_increasing_id() stores the partition ID in the upper bits and the row position in the lower 33 bits.
_POSITION_BITS = 33


def _range_partition(
    rows: DataFrame, order_by: Sequence[Column | str], num_partitions: int = 1
) -> DataFrame:
    """Range partition and sort rows, adding the partition ID as ``_range`` and the index within it as ``_position``.

    ``num_partitions`` applies only if it exceeds the core count. Range boundaries are sampled and differ between
    evaluations, so the result is materialized before use.
    """
    partition_args = (
        [num_partitions] if exceeds_cores(rows.sparkSession, num_partitions) else []
    )
    indexed_df = (
        rows.repartitionByRange(*partition_args, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_id", F.monotonically_increasing_id())
        .selectExpr(
            "* EXCEPT (_id)",
            f"int(shiftright(_id, {_POSITION_BITS})) AS _range",
            f"_id & {2**_POSITION_BITS - 1} AS _position",
        )
    )
    return materialize(indexed_df, "ranges")


def _preceding_rows_window(partition_by: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def rank_rows(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group. Assumes a small number of groups with non-null keys."""
    partitioned_df = _range_partition(rows, [*by, *order_by])
    offsets_df = (
        partitioned_df.groupBy(*by, "_range")
        .agg(F.count("*").alias("_rows"), F.min("_position").alias("_first"))
        .withColumn(
            "_before", F.sum("_rows").over(_preceding_rows_window(by, "_range"))
        )
    )
    return partitioned_df.join(F.broadcast(offsets_df), [*by, "_range"]).select(
        *rows.columns,
        F.expr("coalesce(_before, 0) + _position - _first + 1").alias(name),
    )


def with_preceding_sums(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    num_partitions: int = 1,
) -> DataFrame:
    """Add ``<column>_before``: the sum over the preceding rows in the group, or 0 for the first row."""
    return _with_running_aggregate(
        rows,
        by,
        order_by,
        columns,
        F.sum,
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
        num_partitions,
    )


def with_preceding_maxima(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    num_partitions: int = 1,
) -> DataFrame:
    """Add ``<column>_before``: the maximum over the preceding rows in the group, or null for the first row."""
    return _with_running_aggregate(
        rows, by, order_by, columns, F.max, F.greatest, num_partitions
    )


def _with_running_aggregate(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    num_partitions: int,
) -> DataFrame:
    partitioned_df = _range_partition(rows, [*by, *order_by], num_partitions)
    range_key = [*by, "_range"]
    offsets_df = (
        partitioned_df.groupBy(*range_key)
        .agg(*(aggregate(name).alias(name) for name in columns))
        .select(
            *range_key,
            *(
                aggregate(name)
                .over(_preceding_rows_window(by, "_range"))
                .alias(f"_{name}")
                for name in columns
            ),
        )
    )
    # Only a group that starts in an earlier range needs an offset, and each range has at most one such group.
    offsets_df = offsets_df.dropna("all", subset=[f"_{name}" for name in columns])
    range_window = _preceding_rows_window(range_key, "_position")
    # Assign each range to its own partition. Hash partitioning would give some tasks several ranges and others none.
    repartitioned_df = partitioned_df.repartitionById(
        max(num_partitions, shuffle_partitions(rows.sparkSession)), "_range"
    )
    return repartitioned_df.join(F.broadcast(offsets_df), range_key, "left").select(
        *rows.columns,
        *(
            combine(F.col(f"_{name}"), aggregate(name).over(range_window)).alias(
                f"{name}_before"
            )
            for name in columns
        ),
    )
