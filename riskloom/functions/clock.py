"""UTC date and time expressions, computed from epoch seconds to be independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
STEPS_PER_WEEK = 7 * 24

# Start time of step 1. Each step is one hour.
STEP_ORIGIN = datetime(2024, 1, 1, tzinfo=UTC)

# 1970-01-01 was a Thursday, three days after a Monday.
_EPOCH_WEEKDAY = 3


def step_start(step: str = "step", origin: datetime = STEP_ORIGIN) -> Column:
    """Return the start timestamp of a step. Steps below 1 count backwards from the origin."""
    return F.expr(
        f"timestamp_seconds({int(origin.timestamp())} + (bigint(`{step}`) - 1) * {HOUR_SECONDS})"
    )


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / HOUR_SECONDS)


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of whole days since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(epoch_hour(timestamp) * HOUR_SECONDS)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.pmod(epoch_hour(timestamp), 24).cast("int")


def day_of_week(timestamp: Column | str) -> Column:
    """Return the UTC weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.pmod(epoch_day(timestamp) + _EPOCH_WEEKDAY, 7) + 1


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(epoch_day(timestamp))
