"""Many-to-one joins that handle skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Here one side is
usually an aggregate on the join key, which does not qualify, so hot keys are salted explicitly.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from riskloom.session import exceeds_cores, shuffle_partitions
from riskloom.workspace import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Approximate row count at which a key is considered hot.
HOT_KEY_ROWS = 50_000
# Salt enough of the most frequent keys that any unsalted key has less than this share of a shuffle partition's rows.
_UNSALTED_SHARE = 1 / 8
_SAMPLED_ROWS_PER_HOT_KEY = 50
_ROWS_PER_SALT = 1_000
_SALTS_PER_PARTITION = 8
# Maximum number of keys pushed down to the Parquet reader for data skipping on sorted tables.
_MAX_PUSHDOWN_KEYS = 500


def max_hot_keys(spark: SparkSession) -> int:
    """Return the maximum number of key values that can each have enough rows to overload a task."""
    return math.ceil(shuffle_partitions(spark) / _UNSALTED_SHARE)


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task. They affect only partitioning, never results.

    Keys are stored as 64-bit hashes, so the set stays small regardless of key length. Null counts as a key.
    """

    estimated_rows: Mapping[int, float]

    @classmethod
    def find_each(
        cls, df: DataFrame, *keys: Sequence[str], min_rows: int = HOT_KEY_ROWS
    ) -> list[Self]:
        """Estimate the hot values of each (possibly composite) key from a small sample, in a single scan."""
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
        top_keys_df = (
            df.sample(fraction=fraction, seed=0)
            .select(
                F.posexplode(F.array(*(F.xxhash64(*key) for key in keys))).alias(
                    "key", "hash"
                )
            )
            .groupBy("key", "hash")
            .count()
            .filter(f"count >= {min_rows * fraction}")
            .orderBy(F.desc("count"))
            .limit(len(keys) * max_hot_keys(df.sparkSession))
        )
        estimates = [{} for _ in keys]
        for key_index, key_hash, sample_count in top_keys_df.collect():
            estimates[key_index][key_hash] = sample_count / fraction
        return list(map(cls, estimates))

    @classmethod
    def find(
        cls, df: DataFrame, key: Sequence[str], min_rows: int = HOT_KEY_ROWS
    ) -> Self:
        """Estimate the hot values of one key."""
        return cls.find_each(df, key, min_rows=min_rows)[0]

    def __bool__(self) -> bool:
        return bool(self.estimated_rows)

    def holds(self, key: Sequence[str]) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return F.expr(_key_hash_in_sql(key, self.estimated_rows))

    def salts(self, key: Sequence[str], most: int) -> Column:
        """Return the number of salt buckets for a row's key: scaled by row count up to ``most`` if hot, else 1."""
        hashes_by_num_salts = defaultdict(list)
        for key_hash, row_count in self.estimated_rows.items():
            # Round up to a power of four to limit the number of CASE branches.
            hashes_by_num_salts[
                min(
                    most,
                    4 ** max(1, math.ceil(math.log(row_count / _ROWS_PER_SALT, 4))),
                )
            ].append(key_hash)
        cases = " ".join(
            f"WHEN {_key_hash_in_sql(key, hashes)} THEN {num_salts}"
            for num_salts, hashes in hashes_by_num_salts.items()
        )
        return F.when(self.holds(key), F.expr(f"CASE {cases} END")).otherwise(1)


def _key_hash_in_sql(key: Sequence[str], hashes: Iterable[int]) -> str:
    return f"xxhash64({', '.join(f'`{name}`' for name in key)}) IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"


def join_with_min_partitions(
    left_df: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    min_partitions: int,
    how: str = "inner",
) -> DataFrame:
    """Join two DataFrames, using at least ``min_partitions`` partitions if that exceeds the core count.

    Spark would otherwise coalesce partitions by compressed size, leaving a task millions of narrow rows to sort.
    """
    spark = left_df.sparkSession
    if exceeds_cores(spark, min_partitions):
        left_df, right_df = (
            df.repartition(max(min_partitions, shuffle_partitions(spark)), *key)
            for df in (left_df, right_df)
        )
    return left_df.join(right_df, list(key), how)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    hot_keys: HotKeys,
    id_columns: Sequence[str],
    min_partitions: int = 1,
) -> DataFrame:
    """Left join to a lookup table with one row per key, salting hot keys by row ID to spread them across tasks."""
    if not hot_keys:
        return join_with_min_partitions(df, lookup_df, key, min_partitions, "left")
    num_salts = hot_keys.salts(
        key, most=_SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    )
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*id_columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_with_min_partitions(
        salted_df, replicated_df, [*key, "_salt"], min_partitions, "left"
    ).drop("_salt")


def _value_bytes_sql(value: str, data_type: DataType) -> str:
    """Return SQL that estimates the in-memory size of a value in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"8 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8",
                *(
                    _value_bytes_sql(f"{value}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({value}, 16L, (size, item) -> size + {_value_bytes_sql('item', data_type.elementType)}), 8)"
    return "8"


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    return F.expr(
        " + ".join(
            [
                "0L",
                *(
                    _value_bytes_sql(f"`{field.name}`", field.dataType)
                    for field in df.schema
                ),
            ]
        )
    )


def estimate_total_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame in bytes. Triggers a Spark job that evaluates it."""
    return df.agg(F.zeroifnull(F.sum(estimate_row_bytes(df)))).collect()[0][0]


def fits_broadcast(df: DataFrame, limit: int = MAX_BROADCAST_BYTES) -> bool:
    """Scan a DataFrame to check whether it is small enough to broadcast."""
    return estimate_total_bytes(df) <= limit


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    id_columns: Sequence[str],
    limit: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join to a lookup table with one row per key: broadcast it if small, otherwise use a salted shuffle join."""
    if fits_broadcast(lookup_df, limit):
        return df.join(F.broadcast(lookup_df), list(key), "left")
    return salted_lookup_join(df, lookup_df, key, HotKeys.find(df, key), id_columns)


def prune_to_batch_keys(
    table_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    limit: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Filter a large table to the rows that can match a batch, so that joining them never shuffles the full table.

    Small key sets are pushed down as a scan filter. Larger ones are broadcast as hashes in chunks of about
    ``limit`` bytes, with one scan per chunk.
    """
    keys_df = batch_df.select(*key).dropna()
    # An approximate count avoids shuffling the keys and only affects the choice of pruning strategy.
    key_count = keys_df.agg(F.approx_count_distinct(F.xxhash64(*key))).first()[0]
    if key_count <= _MAX_PUSHDOWN_KEYS and len(key) == 1:
        return table_df.filter(
            F.col(*key).isin([value for (value,) in keys_df.distinct().collect()])
        )

    key_hashes_df = keys_df.select(F.xxhash64(*key).alias("_wanted")).distinct()
    num_chunks = math.ceil(8 * key_count / limit)

    def semi_join(hashes_df: DataFrame) -> DataFrame:
        return table_df.join(
            F.broadcast(hashes_df), F.xxhash64(*key) == F.col("_wanted"), "left_semi"
        )

    if num_chunks <= 1:
        return semi_join(key_hashes_df)
    matched_dfs = (
        semi_join(key_hashes_df.filter(f"pmod(_wanted, {num_chunks}) = {chunk}"))
        for chunk in range(num_chunks)
    )
    return reduce(DataFrame.union, (materialize(df, "narrowed") for df in matched_dfs))
