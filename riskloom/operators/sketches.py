"""Approximate aggregations using fixed-size sketches.

Each scan task produces a sketch, and merging them all in one task would be a bottleneck on a large table. They are
merged in two stages instead: first within buckets of partitions, then across the buckets.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.clock import utc_date
from riskloom.operators.accounts import explode_by_role
from riskloom.schema import ROLES

_NUM_MERGE_BUCKETS = 256

# A KLL sketch of size k has a rank error below 3/k with 99% confidence. Tripling the size makes the chance of
# exceeding the requested error negligible.
_KLL_SIZE_TIMES_ERROR = 9
_KLL_MAX_SIZE = 65535

# 2^14 registers give a distinct count with a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

# A frequent-items sketch with m counters has an error of at most 3.5/m of the row count, regardless of row order.
_COUNTERS_TIMES_ERROR = 3.5


def _merge_bucket_id() -> Column:
    return (F.spark_partition_id() % _NUM_MERGE_BUCKETS).alias("_lane")


def approximate_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    quantiles: Mapping[int, float],
    key_column: str,
    rank_error: float,
) -> DataFrame:
    """Estimate quantiles per group, with each quantile's key in ``key_column`` and the exact ``row_count``."""
    sketch_size = math.ceil(_KLL_SIZE_TIMES_ERROR / rank_error)
    if sketch_size > _KLL_MAX_SIZE:
        raise ValueError(
            f"No sketch reaches a rank error of {rank_error}; use exact order statistics."
        )
    return (
        df.groupBy(*group_by, _merge_bucket_id())
        .agg(
            F.kll_sketch_agg_double(column, sketch_size).alias("sketch"),
            F.count(column).alias("row_count"),
        )
        .groupBy(*group_by)
        .agg(
            F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
            F.sum("row_count").alias("row_count"),
        )
        .filter("row_count > 0")
        .select(
            *group_by,
            "row_count",
            F.posexplode(
                F.kll_sketch_get_quantile_double(
                    "sketch", F.lit(list(quantiles.values()))
                )
            ),
        )
        .select(
            *group_by,
            F.get(F.lit(list(quantiles)), "pos").alias(key_column),
            "row_count",
            F.col("col").alias(column),
        )
    )


def estimate_active_accounts(payments: DataFrame, days: int = 7) -> DataFrame:
    """Count payments per UTC date and estimate distinct senders and receivers for the day and its trailing window."""
    groups = {f"{role.name}s": role.account for role in ROLES}
    # HLL sketches ignore the empty string, which is a valid account name here, so hash the names first.
    sketches = (
        F.expr(
            f"hll_sketch_agg(if({account} IS NULL, NULL, xxhash64({account})), {_HLL_LOG_REGISTERS}) AS {group}"
        )
        for group, account in groups.items()
    )
    daily = (
        payments.filter("event_time IS NOT NULL")
        .groupBy(utc_date("event_time").alias("day"), _merge_bucket_id())
        .agg(F.count("*").alias("txn_count"), *sketches)
        .groupBy("day")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            *(F.hll_union_agg(group).alias(group) for group in groups),
        )
    )
    return (
        daily.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age")
        .groupBy(F.date_add("day", "age").alias("event_date"))
        .agg(
            F.expr("max(txn_count) FILTER (WHERE age = 0) AS txn_count"),
            *(
                F.expr(
                    f"max(hll_sketch_estimate({group})) FILTER (WHERE age = 0) AS {group}"
                )
                for group in groups
            ),
            *(
                F.expr(
                    f"hll_sketch_estimate(hll_union_agg({group})) AS {group}_{days}d"
                )
                for group in groups
            ),
        )
        .filter("txn_count IS NOT NULL")
    )


def find_heavy_hitter_accounts(
    payments: DataFrame, min_share: float = 0.003, tolerance: float = 0.001
) -> DataFrame:
    """Find all accounts with at least ``min_share`` of a role's payments, and none below ``min_share - tolerance``."""
    num_counters = math.ceil(_COUNTERS_TIMES_ERROR / (tolerance / 2))
    max_candidates = math.ceil(1 / (min_share - tolerance))
    return (
        explode_by_role(payments)
        .groupBy("role", _merge_bucket_id())
        .agg(
            F.expr(f"approx_top_k_accumulate(account, {num_counters}) AS sketch"),
            F.count("*").alias("role_rows"),
        )
        .groupBy("role")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("role_rows").alias("role_rows"),
        )
        .selectExpr(
            "role",
            f"inline(approx_top_k_estimate(sketch, {max_candidates})) AS (account, freq_estimate)",
            "role_rows",
        )
        .filter(
            F.col("freq_estimate") >= F.col("role_rows") * (min_share - tolerance / 2)
        )
    )


@dataclass(frozen=True)
class FrequencySketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005) stored as a table of ``depth * width`` counters.

    It never underestimates. It overestimates by more than e/width of the row count with probability e^-depth.
    """

    counters: DataFrame
    depth: int
    width: int

    @classmethod
    def build(
        cls, df: DataFrame, column: str, depth: int = 5, width: int = 2**16
    ) -> Self:
        cells = F.array(
            *(cls._cell(column, hash_index, width) for hash_index in range(depth))
        )
        counters = (
            df.dropna(subset=[column])
            .select(F.explode(cells).alias("cell"))
            .groupBy("cell")
            .count()
        )
        return cls(counters, depth, width)

    @staticmethod
    def _cell(column: str, hash_index: int, width: int) -> Column:
        return F.expr(
            f"{hash_index * width} + pmod(xxhash64({hash_index}, `{column}`), {width})"
        )

    def with_estimate(
        self, df: DataFrame, column: str, output_column: str
    ) -> DataFrame:
        """Add each value's estimated frequency, or 0 for null. The input is not shuffled and may be a stream."""
        joined = df
        for hash_index in range(self.depth):
            counters = F.broadcast(self.counters.toDF("_cell", f"_count{hash_index}"))
            joined = joined.withColumn(
                "_cell", self._cell(column, hash_index, self.width)
            ).join(counters, "_cell", "left")
        counts_sql = ", ".join(
            f"coalesce(_count{hash_index}, 0)" for hash_index in range(self.depth)
        )
        return joined.select(
            *df.columns,
            F.expr(
                f"if(`{column}` IS NULL, 0, array_min(array({counts_sql}))) AS {output_column}"
            ),
        )
