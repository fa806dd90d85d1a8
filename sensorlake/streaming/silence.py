"""Detect when devices stop sending messages and when they resume."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.clock import HOUR, interval_sql, period_start
from sensorlake.operators import parsing
from sensorlake.streaming.folding import IncrementalAggregation

_DEVICE_ACTIVITY = {
    "device_id": "string",
    "period_start": "timestamp_ntz",
    "first_seen": "timestamp_ntz",
    "last_seen": "timestamp_ntz",
}


def silences(timeout: timedelta = 2 * HOUR) -> IncrementalAggregation:
    """Aggregate messages into one row per inactivity gap: `last_seen`, `back_at` (null if ongoing).

    A gap must exceed `timeout`, so it cannot fit inside a time bucket of that length. Only the first
    and last arrival per bucket are stored, and messages may arrive out of order. The latest arrival
    of any message serves as the current time; rejected messages advance it but belong to no device.
    """

    def summarize(messages: DataFrame) -> DataFrame:
        bucket_start = period_start("logged_at", timeout).alias("period_start")
        arrival_bounds = F.min("logged_at").alias("first_seen"), F.max(
            "logged_at"
        ).alias("last_seen")
        return (
            parsing.parse_messages(messages)
            .groupBy("device_id", bucket_start)
            .agg(*arrival_bounds)
        )

    combine_sql = """
        SELECT device_id, period_start, min(first_seen) AS first_seen, max(last_seen) AS last_seen
        FROM {parts} GROUP BY ALL"""
    finalize_sql = f"""
        SELECT device_id, last_seen, back_at
        FROM (
            SELECT *, lead(first_seen) OVER (PARTITION BY device_id ORDER BY first_seen) AS back_at
            FROM {{parts}} WHERE device_id IS NOT NULL)
        WHERE coalesce(back_at, (SELECT max(last_seen) FROM {{parts}}))
            > last_seen + {interval_sql(timeout)}"""
    return IncrementalAggregation(
        _DEVICE_ACTIVITY, "period_start", summarize, combine_sql, finalize_sql
    )
