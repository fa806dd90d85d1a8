"""Filters that select readings for analysis. The stored table doesn't guarantee valid values."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sensorlake.functions.clock import (
    EPOCH,
    epoch_micros,
    event_day,
    interval,
    timestamp_ntz_literal,
)
from sensorlake.functions.measures import is_finite, temperature_in_range

# Limits the predicate size in `build_time_range_filter` when bad clocks produce scattered dates.
_MAX_SKIPPED_GAPS = 16


def filter_with_device_and_time(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null device ID and event time."""
    return readings.where("device_id IS NOT NULL AND event_ts IS NOT NULL")


def filter_finite_temperature(readings: DataFrame) -> DataFrame:
    """Keep readings with a device ID, an event time and a finite temperature, plausible or not."""
    return filter_with_device_and_time(readings).where(is_finite("temperature"))


def filter_plausible_temperature(readings: DataFrame) -> DataFrame:
    """Keep readings with a device ID, an event time and a temperature in the valid sensor range."""
    return filter_with_device_and_time(readings).where(temperature_in_range())


def build_time_range_filter(readings: DataFrame) -> Column:
    """Build an `event_ts` filter that covers each day from its first reading to its last.

    It uses range predicates so that scans can skip files. Computing the ranges runs a job that
    collects two numbers per calendar day.
    """

    def micros_to_timestamp(micros: int) -> Column:
        return timestamp_ntz_literal(EPOCH) + interval(timedelta(microseconds=micros))

    event_ts = col("event_ts")
    bounds = epoch_micros(F.min(event_ts)), epoch_micros(F.max(event_ts))
    daily_bounds = (
        readings.where(event_ts.isNotNull())
        .groupBy(event_day())
        .agg(*bounds)
        .drop("event_day")
    )
    if not (ranges := sorted(daily_bounds.collect())):
        return lit(False)
    predicate = event_ts.between(
        micros_to_timestamp(ranges[0][0]), micros_to_timestamp(ranges[-1][1])
    )
    gaps = [(gap_start, gap_end) for (_, gap_start), (gap_end, _) in pairwise(ranges)]
    for gap_start, gap_end in sorted(gaps, key=lambda gap: gap[0] - gap[1])[
        :_MAX_SKIPPED_GAPS
    ]:
        predicate &= (event_ts <= micros_to_timestamp(gap_start)) | (
            event_ts >= micros_to_timestamp(gap_end)
        )
    return predicate
