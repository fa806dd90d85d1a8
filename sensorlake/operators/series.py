"""Per-device temperature series: rolling and time-weighted stats, resampling and downsampling."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from sensorlake.functions.clock import (
    DAY,
    HOUR,
    interval,
    to_micros,
    micros_between,
    period_start,
    periods_between,
)
from sensorlake.functions.measures import earliest_peak
from sensorlake.operators.ordered import OrderedGroups, WindowFrame, highest, total
from sensorlake.operators.selection import filter_finite_temperature
from sensorlake.operators.timeline import Timeline

_ONE_MICROSECOND = timedelta(microseconds=1)


def rolling_temperature(readings: DataFrame, length: timedelta = HOUR) -> DataFrame:
    """Compute count, mean and max over the trailing `length` (inclusive) at each event time.

    A sliding window frame is recomputed for every row, which is quadratic for a high-volume device.
    Instead, time is split into periods of that length. Each window is then a prefix of the current
    period plus a suffix of the previous one, and both are running aggregates.
    """
    df = filter_finite_temperature(readings).select(
        "device_id", "event_ts", "temperature"
    )
    groups = OrderedGroups.of(
        _with_window_expiry_rows(df, length), ["device_id", "period"], ["event_ts"]
    )
    metrics = {"count": lit(1), "sum": col("temperature"), "max": col("temperature")}
    if groups.crowded:
        aggregates = (expr(f"{name}(temperature) AS {name}") for name in metrics)
        df = df.groupBy("device_id", "event_ts").agg(*aggregates)
        metrics = {name: col(name) for name in metrics}

    is_expiry = col("echo")
    window_parts = (
        ("before", is_expiry, WindowFrame.FROM_HERE),
        ("own", ~is_expiry, WindowFrame.SO_FAR),
    )
    partial_aggs = {
        f"{name}_{period}": (highest if name == "max" else total)(
            when(condition, value), frame
        )
        for period, condition, frame in window_parts
        for name, value in metrics.items()
    }
    expanded = _with_window_expiry_rows(df, length)
    # Shuffle first, or Spark would compute the six aggregate inputs early and shuffle them too.
    windowed = groups.with_running(
        groups.gathered(expanded), expanded, **partial_aggs
    ).where(~is_expiry)
    count = zeroifnull("count_before") + col("count_own")
    return groups.first_of_ties(windowed).select(
        "device_id",
        "event_ts",
        count.alias("readings"),
        ((zeroifnull("sum_before") + col("sum_own")) / count).alias("avg_temperature"),
        greatest("max_before", "max_own").alias("max_temperature"),
    )


def time_weighted_daily_mean(
    readings: DataFrame, max_hold: timedelta = HOUR
) -> DataFrame:
    """Compute each device's time-weighted daily mean temperature and the duration covered.

    A value is carried forward to the next point, for at most `max_hold`, and may span several days.
    """
    start = col("event_ts")
    end = col("end")
    midnight = col("midnight")
    extra_days = periods_between(midnight, end - interval(_ONE_MICROSECOND), DAY)
    duration_us = micros_between(
        greatest(start, midnight), least(end, midnight + interval(DAY))
    )
    return (
        Timeline(readings)
        .segments()
        .withColumn("end", least("next_ts", start + interval(max_hold)))
        .withColumn("midnight", period_start(start, DAY))
        .withColumn("later", explode(sequence(lit(0), extra_days)))
        .withColumn("midnight", midnight + col("later") * interval(DAY))
        .withColumn("held", duration_us)
        .groupBy("device_id", midnight.cast("date").alias("event_day"))
        .agg(
            F.sum("held").alias("covered_us"),
            (F.sum(col("held") * col("temperature")) / F.sum("held")).alias(
                "avg_temperature"
            ),
        )
    )


def resample_to_grid(
    readings: DataFrame, step: timedelta = HOUR / 4, max_gap: timedelta = 2 * HOUR
) -> DataFrame:
    """Resample to a regular grid, interpolating linearly between points at most `max_gap` apart.

    Each point generates the grid timestamps from its own (inclusive) to the next one's (exclusive).
    """
    start = col("event_ts")
    grid_ts = col("grid_ts")
    temperature = col("temperature")
    steps_to_next = periods_between(
        grid_ts, col("next_ts") - interval(_ONE_MICROSECOND), step
    )
    steps = when(col("gap") <= to_micros(max_gap), steps_to_next).otherwise(0)
    fraction = micros_between(start, grid_ts) / col("gap")
    interpolated = temperature + (col("next_temperature") - temperature) * fraction
    return (
        Timeline(readings)
        .segments()
        .withColumn("gap", micros_between(start, col("next_ts")))
        .withColumn("grid_ts", period_start(start, step))
        .withColumn("later", explode(sequence(lit(0), steps)))
        .withColumn("grid_ts", grid_ts + col("later") * interval(step))
        .where(grid_ts >= start)
        .select(
            "device_id",
            grid_ts,
            when(grid_ts > start, interpolated)
            .otherwise(temperature)
            .alias("temperature"),
            (grid_ts > start).alias("interpolated"),
        )
    )


def downsample(readings: DataFrame, bucket: timedelta = 6 * HOUR) -> DataFrame:
    """Return each bucket's first, last, min and max reading (M4 downsampling for line charts)."""
    by_time = struct("event_ts", "temperature")
    aggregates = {
        "first": F.min(by_time),
        "last": F.max(by_time),
        "min": F.min(struct("temperature", "event_ts")),
        "max": earliest_peak(),
    }
    columns = []
    for name, reading in aggregates.items():
        columns.append(reading.event_ts.alias(f"{name}_ts"))
        columns.append(reading.temperature.alias(f"{name}_temperature"))
    return (
        filter_finite_temperature(readings)
        .groupBy("device_id", period_start("event_ts", bucket).alias("bucket_start"))
        .agg(*columns)
    )


def _with_window_expiry_rows(df: DataFrame, length: timedelta) -> DataFrame:
    """Emit each row plus a copy, flagged `echo`, at the end of the last window containing it."""
    event_ts = col("event_ts")
    return (
        df.withColumn("echo", explode(lit([False, True])))
        .withColumn(
            "event_ts",
            when(col("echo"), event_ts + interval(length)).otherwise(event_ts),
        )
        .withColumn("period", period_start(event_ts, length))
    )
