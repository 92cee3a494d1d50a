"""Scratch space on the cluster's shared storage."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import is_local

SHARED_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    configured_dir = (
        spark.conf.get(SHARED_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_KEY} to a folder that all executors share."
        )
    return _get_local_temp_dir()


@functools.cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="riskloom-")


def new_run_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/riskloom/{prefix}-{uuid.uuid4().hex}"


def materialize_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write rows to shared storage to truncate their lineage. Unlike a cache, the result survives executor loss."""
    return materialize_parquet(rows, new_run_path(rows.sparkSession, prefix))


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block.

    If ``eager``, populate the cache first so that concurrent actions do not each compute the rows.
    """
    rows.persist()
    try:
        if eager:
            rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
