"""Event time and date functions. Dates are in UTC regardless of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def event_time(epoch_seconds: Column) -> Column:
    """Convert device-reported epoch seconds to a timestamp, or null if outside the years 1 to 9999."""
    return F.timestamp_seconds(
        F.when(
            epoch_seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), epoch_seconds
        )
    )


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` between the epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the UTC hour."""
    return F.timestamp_seconds(period_number(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def utc_midnight(day: date) -> Column:
    """Return the start of the UTC day as a constant timestamp, suitable for predicate pushdown."""
    return F.timestamp_seconds(
        F.lit(int(datetime.combine(day, time(), UTC).timestamp()))
    )


def date_key(day: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return F.replace(day.cast("string"), F.lit("-"))


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")
