"""Arithmetic on UTC `timestamp_ntz` values, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: date | datetime) -> Column:
    """Return a UTC timestamp literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def epoch() -> Column:
    """Return the Unix epoch as a timestamp literal."""
    return timestamp_literal(date(1970, 1, 1))


def to_utc_time(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC `timestamp_ntz`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch())


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from `start` to `end`, rounded towards negative infinity."""
    return F.floor((end - start).cast("decimal(18,6)")).cast("long")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing `timestamp`, counted from the Unix epoch."""
    return F.floor(seconds_between(epoch(), timestamp) / width.total_seconds())


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the start of its hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )
