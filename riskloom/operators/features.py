"""Row-level features derived from a single payment."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.clock import (
    DAY_SECONDS,
    STEP_ORIGIN,
    day_of_week,
    epoch_day,
    hour_of_day,
    step_start,
    utc_date,
)
from riskloom.schema import BALANCE_CHANGES, PAYMENT_FIELDS

_SATURDAY = 6


def with_balance_changes(payments_df: DataFrame) -> DataFrame:
    """Add the balance change (new minus old) of the origin and destination accounts."""
    return payments_df.withColumns(
        {name: F.col(new) - F.col(old) for name, (new, old) in BALANCE_CHANGES.items()}
    )


def history_columns(origin: datetime = STEP_ORIGIN) -> list[Column | str]:
    """Return the history table columns: the step's UTC date, the payment fields and the step start (``event_time``)."""
    start = step_start(origin=origin)
    return [
        utc_date(start).alias("event_date"),
        *PAYMENT_FIELDS,
        start.alias("event_time"),
    ]


def with_calendar_features(
    payments_df: DataFrame, origin: datetime = STEP_ORIGIN
) -> DataFrame:
    """Add ``step_start`` and its UTC hour, weekday, weekend flag and day number (the origin date is day 1)."""
    weekday = day_of_week("step_start")
    day_before_origin = int(origin.timestamp()) // DAY_SECONDS - 1
    return payments_df.withColumn("step_start", step_start(origin=origin)).withColumns(
        {
            "hour_of_day": hour_of_day("step_start"),
            "day_of_week": weekday,
            "is_weekend": weekday >= _SATURDAY,
            "day_no": epoch_day("step_start") - day_before_origin,
        }
    )
