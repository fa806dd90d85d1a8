"""Message delivery metrics: arrival lag, out-of-order readings, redeliveries and clock skew."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, zeroifnull

from sensorlake.functions.clock import (
    DAY,
    HOUR,
    interval,
    to_micros,
    micros_between,
    period_start,
)
from sensorlake.operators import parsing
from sensorlake.operators.joins import null_safe_join
from sensorlake.operators.ordered import OrderedGroups, highest
from sensorlake.operators.ranks import percentile, with_value_counts, with_ranks
from sensorlake.schema import READING_KEY, READING
from sensorlake.sources.scratch import materialize

_HORIZONS = {
    "second": timedelta(seconds=1),
    "minute": timedelta(minutes=1),
    "hour": HOUR,
    "day": DAY,
}


def lag_by_hour(messages: DataFrame) -> DataFrame:
    """Compute the exact median, p99 and maximum lag (arrival minus event time) per hour."""
    hour_start = period_start("logged_at", HOUR).alias("hour_start")
    lags = materialize(
        parsing.parse_valid_readings(messages).select(hour_start, _arrival_lag())
    )
    return (
        _rank_lags(lags, "hour_start")
        .groupBy("hour_start")
        .agg(
            F.sum("copies").alias("readings"),
            F.sum(when(col("lag") < 0, col("copies")).otherwise(0)).alias("ahead"),
            percentile("lag", 50).alias("median_lag_us"),
            percentile("lag", 99).alias("p99_lag_us"),
            F.max("lag").alias("max_lag_us"),
        )
    )


def estimate_clock_offsets(
    messages: DataFrame, tolerance: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Compute each device's minimum and median lag, and label its `clock` ahead, behind or right.

    A clock is ahead if most readings arrive more than `tolerance` before their event time. Network
    delay can also cause a long lag, so a clock is behind only if every lag exceeds `tolerance`.
    """
    clock_status = (
        when(col("median_lag_us") < -to_micros(tolerance), "ahead")
        .when(col("min_lag_us") > to_micros(tolerance), "behind")
        .otherwise("right")
    )
    lags = materialize(
        parsing.parse_valid_readings(messages).select("device_id", _arrival_lag())
    )
    return (
        _rank_lags(lags, "device_id")
        .groupBy("device_id")
        .agg(
            F.sum("copies").alias("readings"),
            F.min("lag").alias("min_lag_us"),
            percentile("lag", 50).alias("median_lag_us"),
        )
        .withColumn("clock", clock_status)
    )


def estimate_event_times(
    messages: DataFrame, tolerance: timedelta = 30 * DAY
) -> DataFrame:
    """Return the readings whose absolute lag exceeds `tolerance`, each with an `estimated_ts`.

    The estimate is the arrival time minus the median lag of the device's in-tolerance readings,
    or the arrival time itself if there are none.
    """
    readings = materialize(
        parsing.parse_valid_readings(messages).select("*", _arrival_lag())
    )
    exceeds_tolerance = F.abs("lag") > to_micros(tolerance)
    median_lags = (
        _rank_lags(
            readings.where(~exceeds_tolerance).select("device_id", "lag"), "device_id"
        )
        .groupBy("device_id")
        .agg(percentile("lag", 50).alias("usual_lag"))
    )
    expected_lag = zeroifnull("usual_lag") * interval(timedelta(microseconds=1))
    return null_safe_join(
        readings.where(exceeds_tolerance), median_lags, ["device_id"], "left"
    ).select(
        "log_offset", *READING, (col("logged_at") - expected_lag).alias("estimated_ts")
    )


def out_of_order_stats_by_device(messages: DataFrame) -> DataFrame:
    """Measure how often and how far readings trail their device's latest event time so far."""
    readings = parsing.parse_valid_readings(messages)
    arrivals = materialize(readings.select("device_id", "log_offset", "event_ts"))
    groups = OrderedGroups.of(arrivals, ["device_id"], ["log_offset"])
    event_ts = col("event_ts")
    latest_ts = col("newest")
    return (
        groups.with_running(arrivals, newest=highest(event_ts))
        .withColumn(
            "lateness",
            when(event_ts < latest_ts, micros_between(event_ts, latest_ts)).otherwise(
                0
            ),
        )
        .groupBy("device_id")
        .agg(
            count("*").alias("readings"),
            count_if(col("lateness") > 0).alias("out_of_order"),
            count_if(col("lateness") > to_micros(HOUR)).alias("over_one_hour"),
            F.max("lateness").alias("max_lateness_us"),
        )
    )


def summarize_redeliveries(messages: DataFrame) -> DataFrame:
    """Summarize redelivered readings, bucketed by the delay between first and last arrival.

    The `within` bucket is `second`, `minute`, `hour`, `day` or `longer`. `repeats` counts the
    deliveries after the first.
    """
    delay = col("spread")
    horizon_labels = (
        when(delay <= to_micros(horizon), name) for name, horizon in _HORIZONS.items()
    )
    return (
        parsing.parse_valid_readings(messages)
        .groupBy(*READING_KEY)
        .agg(
            (count("*") - 1).alias("repeats"),
            micros_between(F.min("logged_at"), F.max("logged_at")).alias("spread"),
        )
        .where("repeats > 0")
        .groupBy(coalesce(*horizon_labels, lit("longer")).alias("within"))
        .agg(
            count("*").alias("readings"),
            F.sum("repeats").alias("repeats"),
            F.max(delay).alias("max_delay_us"),
        )
    )


def _arrival_lag() -> Column:
    return micros_between(col("event_ts"), col("logged_at")).alias("lag")


def _rank_lags(lags: DataFrame, key: str) -> DataFrame:
    """Rank `lag` within each group. Materialize `lags` first, as it is scanned several times."""
    groups = OrderedGroups.of(lags, [key], ["lag"])
    return with_ranks(with_value_counts(lags, groups), groups)
