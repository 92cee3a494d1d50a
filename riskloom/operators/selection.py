"""Exact order statistics without sorting or shuffling the rows.

A histogram locates the bucket containing the k-th smallest value. That bucket is then refined with finer
histograms until it contains a single value. Each pass is a scan with a small aggregate and is unaffected by skew,
even if a third of the rows share one value. Two or three passes are enough for a billion rows.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.operators.frames import collect_bounded, create_small_dataframe

_BUCKETS_PER_STEP = 4096
_MAX_HISTOGRAM_ROWS = 2_000_000

Number = int | float


class OrderStatistics(NamedTuple):
    """The size of each group and the value at each requested ``(group, rank)``."""

    sizes: dict[Hashable, int]
    values: dict[tuple[Hashable, int], Number]


class _Bucket(NamedTuple):
    """A histogram bucket covering values ``low`` to ``high`` and ranks ``first`` to ``last`` within its group."""

    group: Hashable
    low: Number
    high: Number
    first: int
    last: int

    def settles(self, rank: int) -> bool:
        return self.low == self.high or rank in (self.first, self.last)

    @property
    def parts(self) -> float:
        """The number of sub-buckets. Buckets with few rows use full resolution, as their histograms stay small."""
        return (
            2.0**53
            if self.last - self.first < _BUCKETS_PER_STEP
            else float(_BUCKETS_PER_STEP)
        )


def compute_order_statistics(
    df: DataFrame,
    group: Column,
    value: Column,
    get_target_ranks: Callable[
        [Mapping[Hashable, int]], Iterable[tuple[Hashable, int]]
    ],
) -> OrderStatistics:
    """Find values by one-based ascending rank within each of a small number of non-null groups.

    ``value`` must be a finite double or a uniformly distributed bigint such as a hash. ``get_target_ranks``
    receives the size of each group and returns the ``(group, rank)`` pairs to find.
    """
    values = df.select(group.alias("group"), value.alias("value"))
    histogram = _collect_histogram(
        values.withColumn("part", _initial_bucket_id(values)), "group"
    )
    buckets = {
        group: _build_ranked_buckets(group, histogram_rows, first=1)
        for group, histogram_rows in histogram.items()
    }
    sizes = {group: group_buckets[-1].last for group, group_buckets in buckets.items()}
    target_buckets = {
        (group, rank): _find_bucket_by_rank(buckets[group], rank)
        for group, rank in get_target_ranks(sizes)
    }

    while unresolved := {
        target: bucket
        for target, bucket in target_buckets.items()
        if not bucket.settles(target[1])
    }:
        refined = _refine_buckets(values, list(set(unresolved.values())))
        target_buckets.update(
            {
                target: _find_bucket_by_rank(refined[bucket], target[1])
                for target, bucket in unresolved.items()
            }
        )

    target_values = {
        target: bucket.low if target[1] == bucket.first else bucket.high
        for target, bucket in target_buckets.items()
    }
    return OrderStatistics(sizes, target_values)


def _initial_bucket_id(values: DataFrame) -> Column:
    """Return a bucket id that needs no column statistics: the top bits for hashes, or a log scale for amounts."""
    if dict(values.dtypes)["value"] == "bigint":
        return F.expr("shiftright(value, 54)")
    return F.expr(
        "if(value = 0, 0, sign(value) * floor(32 * (log2(abs(value)) + 1100)))"
    )


def _refine_buckets(
    values: DataFrame, buckets: list[_Bucket]
) -> dict[_Bucket, list[_Bucket]]:
    dtypes = dict(values.dtypes)
    bounds = create_small_dataframe(
        values.sparkSession,
        (
            (index, bucket.group, bucket.low, bucket.high, bucket.parts)
            for index, bucket in enumerate(buckets)
        ),
        f"bucket int, group {dtypes['group']}, low {dtypes['value']}, high {dtypes['value']}, parts double",
    )
    bucketed_values = (
        values.join(F.broadcast(bounds), "group")
        .filter("value BETWEEN low AND high")
        .selectExpr(
            "bucket", "value", "floor((value - low) / (high - low) * parts) AS part"
        )
    )
    return {
        buckets[index]: _build_ranked_buckets(
            buckets[index].group, histogram_rows, buckets[index].first
        )
        for index, histogram_rows in _collect_histogram(
            bucketed_values, "bucket"
        ).items()
    }


def _collect_histogram(values: DataFrame, key: str) -> dict[Hashable, list[Row]]:
    bucket_stats = (
        values.groupBy(key, "part")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("size"),
        )
        .drop("part")
    )
    histogram = defaultdict(list)
    for row in collect_bounded(bucket_stats, _MAX_HISTOGRAM_ROWS, "histogram buckets"):
        histogram[row[key]].append(row)
    return histogram


def _build_ranked_buckets(
    group: Hashable, histogram_rows: list[Row], first: int
) -> list[_Bucket]:
    buckets = []
    for _, low, high, size in sorted(histogram_rows):
        buckets.append(_Bucket(group, low, high, first, first + size - 1))
        first += size
    return buckets


def _find_bucket_by_rank(buckets: list[_Bucket], rank: int) -> _Bucket:
    return buckets[bisect_left(buckets, rank, key=lambda bucket: bucket.last)]
