"""Arithmetic on wall-clock timestamps (`timestamp_ntz`), independent of the session time zone.

`date_trunc`, `timestampdiff`, `unix_micros` and `date_format` first convert to the session time
zone, which shifts timestamps in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr, lit, unix_micros, window

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal that can be added to a timestamp."""
    return expr(interval_sql(duration))


def interval_sql(duration: timedelta) -> str:
    """Return the SQL text of an interval literal."""
    return f"INTERVAL {to_micros(duration)} MICROSECONDS"


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal. Dates are interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a `timestamp` to a `timestamp_ntz` in UTC."""
    return timestamp_ntz_literal(EPOCH) + unix_micros(timestamp) * interval(
        timedelta(microseconds=1)
    )


def periods_between(start: Column, end: Column, duration: timedelta) -> Column:
    """Count whole periods of `duration` between two timestamps; negative if `end` is earlier."""
    return call_function("div", end - start, interval(duration))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return periods_between(start, end, timedelta(microseconds=1))


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    return micros_between(timestamp_ntz_literal(EPOCH), timestamp)


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the midnight-aligned window containing `timestamp`.

    This uses Spark's tumbling window: rows with a null timestamp are dropped, and only one
    window expression is allowed per projection.
    """
    return window(timestamp, f"{to_micros(duration)} microseconds").start


def event_day() -> Column:
    """Return the date of `event_ts`, aliased as `event_day`."""
    return col("event_ts").cast("date").alias("event_day")
