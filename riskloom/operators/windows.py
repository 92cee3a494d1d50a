"""Event-time window aggregations of account activity, for batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.clock import DAY_SECONDS
from riskloom.functions.numbers import finite_or_null

# Spark's watermark starts at 1970 and treats earlier events as late, so shift timestamps forward about 2,000 years.
_WATERMARK_SHIFT_SECONDS = 2000 * 366 * DAY_SECONDS


def windowed_activity(
    payments: DataFrame,
    account: str,
    window_duration: str = "1 hour",
    slide_duration: str | None = None,
    wait: str | None = None,
    with_mean: bool = True,
) -> DataFrame:
    """Compute the payment count and, optionally, the mean of finite amounts per account and UTC window.

    Windows are tumbling unless ``slide_duration`` is set. On a stream, ``wait`` is the watermark delay: a window
    closes once an event that long after its end has been seen. Without it, late payments are never dropped.
    """
    events, shift = (
        payments.filter(f"{account} IS NOT NULL AND event_time IS NOT NULL"),
        "0",
    )

    def shift_timestamp(time_column: str, sign: str) -> str:
        return f"timestamp_micros(unix_micros({time_column}) {sign} {shift})"

    if wait is not None:
        slide_micros = f"bigint(cast(INTERVAL '{slide_duration or window_duration}' * 1000000 AS INTERVAL SECOND))"
        shift = f"({_WATERMARK_SHIFT_SECONDS * 1_000_000} DIV {slide_micros} * {slide_micros})"
        events = events.withColumn(
            "event_time", F.expr(shift_timestamp("event_time", "+"))
        ).withWatermark("event_time", wait)
    measures = {"txn_count": F.count("*")} | (
        {"mean_amount": F.avg(finite_or_null("amount"))} if with_mean else {}
    )
    bounds = (
        f"{shift_timestamp(f'window.{bound}', '-')} AS window_{bound}"
        for bound in ("start", "end")
    )
    return (
        events.groupBy(account, F.window("event_time", window_duration, slide_duration))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .selectExpr(account, *bounds, *measures)
    )
