"""Spark session setup, default tuning and parallelism helpers."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Sorting account names dominates join cost, so let AQE use a shuffled hash join when partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "riskloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and connector packages are left to ``spark-submit``.

    These settings do not affect results, so every job also runs on an externally created session.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return True if Spark is running in local mode, with all tasks in one JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def planned_parallelism(spark: SparkSession) -> int:
    """Return the number of concurrent tasks to plan for, allowing for executors that have not registered yet."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, shuffle_partitions(spark))


def exceeds_cores(spark: SparkSession, num_tasks: int) -> bool:
    """Return True if there are more tasks than cores. AQE coalesces a modest shuffle to about one task per core."""
    return num_tasks > spark.sparkContext.defaultParallelism


def run_concurrently(spark: SparkSession, *actions: Callable[[], None]) -> None:
    """Run independent Spark actions concurrently in the caller's job group, raising any failure after all finish."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
