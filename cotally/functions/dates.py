"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def period_index(timestamp: Column | str, length: timedelta) -> Column:
    """Return the index of the timestamp's fixed-length period, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_microseconds(length))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return F.trunc(utc_date(timestamp), "week")


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at which a date starts in UTC."""
    return F.timestamp_micros(
        F.unix_date(date).cast("long") * to_microseconds(timedelta(days=1))
    )


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_microseconds(duration))
