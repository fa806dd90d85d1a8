"""Statistics per device and event-time window. Late readings always update their window."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.clock import HOUR, interval, period_start
from sensorlake.functions.measures import finite_or_null, is_finite
from sensorlake.operators import parsing
from sensorlake.operators.selection import filter_finite_temperature
from sensorlake.schema import READING
from sensorlake.sources.checkpoints import BatchId, Checkpoint
from sensorlake.sources.day_table import DayTable
from sensorlake.sources.scratch import cached
from sensorlake.streaming.folding import (
    AggregateView,
    IncrementalAggregation,
    weighted_mean_sql,
)

LATE_READING = {"log_offset": "bigint", "logged_at": "timestamp_ntz", **READING}

_TEMPERATURE_STATS = {
    "readings": "bigint",
    "avg_temperature": "double",
    "min_temperature": "double",
    "max_temperature": "double",
}
_WINDOW = {"device_id": "string", "window_start": "timestamp_ntz"}


def tumbling_windows(window_duration: timedelta = HOUR) -> IncrementalAggregation:
    """Aggregate temperature and humidity per tumbling window, over readings where both are finite."""

    def summarize(readings: DataFrame) -> DataFrame:
        with_finite_humidity = readings.where(is_finite("humidity"))
        return _aggregate_window_stats(
            with_finite_humidity,
            window_duration,
            "window_start",
            avg("humidity").alias("avg_humidity"),
        )

    schema = {**_WINDOW, **_TEMPERATURE_STATS, "avg_humidity": "double"}
    combine_sql = _merge_window_stats_sql(
        "window_start", weighted_mean_sql("avg_humidity", "readings")
    )
    return IncrementalAggregation(schema, "window_start", summarize, combine_sql)


def sliding_windows(
    slide_duration: timedelta = HOUR, slides_per_window: int = 3
) -> IncrementalAggregation:
    """Aggregate temperature statistics over sliding windows.

    Readings are pre-aggregated per slide, so only partial aggregates are exploded into windows.
    """
    combine_sql = _merge_window_stats_sql("window_start")

    def summarize(readings: DataFrame) -> DataFrame:
        exploded_stats = (
            _aggregate_window_stats(readings, slide_duration, "slide_start")
            .withColumn("back", explode(lit(list(range(slides_per_window)))))
            .withColumn(
                "window_start",
                col("slide_start") - col("back") * interval(slide_duration),
            )
        )
        return readings.sparkSession.sql(combine_sql, parts=exploded_stats)

    return IncrementalAggregation(
        {**_WINDOW, **_TEMPERATURE_STATS}, "window_start", summarize, combine_sql
    )


def hourly_rollup(refreshed: bool = True) -> IncrementalAggregation:
    """Define the hourly dashboard aggregation. If `refreshed` is true, flag the hours it updates."""

    def summarize(readings: DataFrame) -> DataFrame:
        return _aggregate_window_stats(
            readings, HOUR, "hour_start", lit(refreshed).alias("refreshed")
        )

    key_schema = {"device_id": "string", "hour_start": "timestamp_ntz"}
    schema = {**key_schema, **_TEMPERATURE_STATS, "refreshed": "boolean"}
    combine_sql = _merge_window_stats_sql(
        "hour_start", "bool_or(refreshed) AS refreshed"
    )
    return IncrementalAggregation(schema, "hour_start", summarize, combine_sql)


def build_hourly_rollup(
    history: DataFrame, rollup: AggregateView, batch: BatchId
) -> None:
    """Backfill a new dashboard table from stored readings, for `hourly_rollup` to keep up to date."""
    hourly_stats = hourly_rollup(refreshed=False).summarize(history)
    rollup.parts.append(rollup.parts.clustered(hourly_stats), batch)


def fleet_windows() -> IncrementalAggregation:
    """Aggregate fleet-wide counts and mean on-time temperature for `start_windows_with_grace`."""

    def summarize(readings: DataFrame) -> DataFrame:
        is_late = col("is_late")
        on_time_temperature = when(~is_late, finite_or_null("temperature"))
        return readings.groupBy("window_start").agg(
            count_if(~is_late).alias("on_time"),
            count_if(is_late).alias("late"),
            count(on_time_temperature).alias("temperatures"),
            avg(on_time_temperature).alias("avg_temperature"),
        )

    schema = {
        "window_start": "timestamp_ntz",
        "on_time": "bigint",
        "late": "bigint",
        "temperatures": "bigint",
        "avg_temperature": "double",
    }
    combine_sql = f"""
        SELECT window_start, sum(on_time) AS on_time, sum(late) AS late,
            sum(temperatures) AS temperatures, {weighted_mean_sql("avg_temperature", "temperatures")}
        FROM {{parts}} GROUP BY window_start"""
    return IncrementalAggregation(schema, "window_start", summarize, combine_sql)


def start_windows_with_grace(
    messages: DataFrame,
    windows: AggregateView,
    late_readings: DayTable,
    checkpoint: Checkpoint,
    window_duration: timedelta = timedelta(minutes=5),
    grace_period: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Maintain `fleet_windows`, finalizing each window's mean after a grace period.

    Readings that arrive after it are written to `late_readings`. Lateness is based on each
    message's own arrival time rather than a watermark, so clock skew on one device can't mark
    the whole fleet as late, and replays are deterministic.
    """

    def write_batch(readings: DataFrame, batch: BatchId) -> None:
        with cached(readings):
            windows.add(readings, batch)
            late_readings.append(readings.where("is_late"), batch)

    deadline = col("window_start") + interval(window_duration + grace_period)
    flagged_readings = (
        parsing.parse_valid_readings(messages)
        .withColumn("window_start", period_start("event_ts", window_duration))
        .withColumn("is_late", col("logged_at") > deadline)
    )
    return checkpoint.for_each_batch(flagged_readings, write_batch)


def _aggregate_window_stats(
    readings: DataFrame,
    window_duration: timedelta,
    start_column: str,
    *extra_aggs: Column,
) -> DataFrame:
    return (
        filter_finite_temperature(readings)
        .groupBy(
            "device_id", period_start("event_ts", window_duration).alias(start_column)
        )
        .agg(
            count("*").alias("readings"),
            avg("temperature").alias("avg_temperature"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            *extra_aggs,
        )
    )


def _merge_window_stats_sql(start_column: str, *extra_aggs: str) -> str:
    agg_exprs = [
        "sum(readings) AS readings",
        weighted_mean_sql("avg_temperature", "readings"),
        "min(min_temperature) AS min_temperature",
        "max(max_temperature) AS max_temperature",
        *extra_aggs,
    ]
    return f"SELECT device_id, {start_column}, {', '.join(agg_exprs)} FROM {{parts}} GROUP BY ALL"
