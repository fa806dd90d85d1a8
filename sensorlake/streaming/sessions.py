"""Sessionize readings per device. A late reading can extend or merge sessions.

Stored sessions are split at midnight, so each belongs to a single day partition even if the device
has been active for a year. They are merged across day boundaries on read.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from sensorlake.functions.clock import HOUR, event_day, interval_sql, period_start
from sensorlake.functions.measures import finite_or_null
from sensorlake.operators.selection import filter_with_device_and_time
from sensorlake.streaming.folding import IncrementalAggregation, weighted_mean_sql

_SESSION = {
    "device_id": "string",
    "start_ts": "timestamp_ntz",
    "last_ts": "timestamp_ntz",
    "readings": "bigint",
    "temperatures": "bigint",
    "avg_temperature": "double",
}


def sessions(gap: timedelta = HOUR) -> IncrementalAggregation:
    """Group consecutive readings at most `gap` apart into sessions, including open sessions.

    Readings in the same time bucket of length `gap` always share a session, so they are
    pre-aggregated. This leaves a few rows per device and day to sort, regardless of input volume.
    """
    daily_merge_sql = _merge_intervals_sql("device_id, day", gap)

    def summarize(readings: DataFrame) -> DataFrame:
        bucket_stats = (
            filter_with_device_and_time(readings)
            .groupBy(
                "device_id", event_day().alias("day"), period_start("event_ts", gap)
            )
            .agg(
                F.min("event_ts").alias("start_ts"),
                F.max("event_ts").alias("last_ts"),
                count("*").alias("readings"),
                count(finite_or_null("temperature")).alias("temperatures"),
                avg(finite_or_null("temperature")).alias("avg_temperature"),
            )
        )
        return readings.sparkSession.sql(daily_merge_sql, parts=bucket_stats)

    return IncrementalAggregation(
        _SESSION,
        "start_ts",
        summarize,
        daily_merge_sql,
        _merge_intervals_sql("device_id", gap),
    )


def _merge_intervals_sql(group_key: str, gap: timedelta) -> str:
    """Build SQL that merges each group's intervals if they overlap or are at most `gap` apart."""
    return f"""
        SELECT device_id, min(start_ts) AS start_ts, max(last_ts) AS last_ts,
            sum(readings) AS readings, sum(temperatures) AS temperatures,
            {weighted_mean_sql("avg_temperature", "temperatures")}
        FROM (
            SELECT *, count_if(start_ts > reached + {interval_sql(gap)})
                OVER (PARTITION BY {group_key} ORDER BY start_ts) AS session
            FROM (
                SELECT *, max(last_ts) OVER (PARTITION BY {group_key} ORDER BY start_ts
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
                FROM {{parts}}))
        GROUP BY {group_key}, session"""
