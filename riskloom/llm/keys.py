"""Helpers for joining results back to their source rows, without shuffling document text where possible."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.joins import fits_broadcast, lookup_join
from riskloom.workspace import materialize

BROADCAST_SETTING = "spark.riskloom.llm.broadcastBytes"
_BROADCAST_BYTES = 16 * 1024 * 1024


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_BROADCAST_BYTES)))


def row_key(row_id: Column | str, *content_cols: Column | str) -> Column:
    """Build a composite key from a row's ``id`` and a content hash, so that ids may be null or duplicated."""
    id_col = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.struct(
        id_col.alias("id"), F.xxhash64(*map(F.xxhash64, content_cols)).alias("content")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's measured size is within the broadcast threshold."""
    return (
        F.broadcast(df)
        if fits_broadcast(df, get_broadcast_threshold(df.sparkSession))
        else df
    )


def left_join_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join to a materialized lookup table on a key that is not skewed."""
    return df.join(broadcast_if_small(lookup), key, "left")


def left_join_skewed(
    df: DataFrame, lookup: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left join to a materialized lookup table on a possibly skewed key. Hot keys are salted by ``row_id``."""
    return lookup_join(
        df, lookup, [key], [row_id], get_broadcast_threshold(df.sparkSession)
    )


def anti_join(df: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``df``, unchanged, whose key is not in the ``key`` column of ``excluded``."""
    key_alias = "key".ljust(max(map(len, df.columns)) + 1, "_")
    excluded_keys = materialize(excluded.select("key"), "rejected").toDF(key_alias)
    return df.join(
        broadcast_if_small(excluded_keys), key == F.col(key_alias), "left_anti"
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, restoring duplicates that an aggregation collapsed."""
    return df.withColumn(
        count_col, F.explode(F.sequence(F.lit(1), F.col(count_col)))
    ).drop(count_col)
