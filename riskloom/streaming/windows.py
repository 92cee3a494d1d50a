"""Streaming window aggregations of account activity, either updated incrementally or emitted once when final."""

from pyspark.sql import DataFrame

from riskloom.operators.windows import windowed_activity
from riskloom.sources.tables import BatchAppendTable, UpsertTable
from riskloom.streaming.runner import StreamJob

WATERMARK_DELAY = "2 hours"


def keep_windows_current(
    payments: DataFrame,
    account: str,
    job: StreamJob,
    size: str = "1 hour",
    slide: str | None = None,
    wait: str | None = None,
    with_mean: bool = True,
) -> UpsertTable:
    """Upsert every window that a batch updates.

    By default there is no watermark, so late payments always count and state retains a small row per window on the
    executors' disks. With a watermark delay ``wait``, windows are evicted from state that long after they end.
    """
    table = job.keyed_table("windows", [account, "window_start"])
    job.run(
        windowed_activity(payments, account, size, slide, wait, with_mean),
        table.write,
        "update",
    )
    return table


def append_closed_windows(
    payments: DataFrame,
    account: str,
    job: StreamJob,
    size: str = "1 hour",
    wait: str = WATERMARK_DELAY,
) -> BatchAppendTable:
    """Append each window once the watermark passes its end, and evict its state. Later arrivals for it are dropped."""
    table = job.table("closed_windows")
    job.run(
        windowed_activity(payments, account, size, wait=wait),
        table.write,
        closes_windows=True,
    )
    return table
