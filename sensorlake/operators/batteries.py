"""Forecast battery life from the battery level reported by newer firmware."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lag, max_by, regr_slope, when

from sensorlake.functions.clock import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    period_start,
)
from sensorlake.operators.ordered import assign_run_number

# Drain rates below this many percentage points per day are treated as rounding noise.
_EPSILON = 1e-9


def forecast_battery_life(
    readings: DataFrame, swap_threshold: float = 10.0
) -> DataFrame:
    """Return each device's latest `battery` level, `drain_per_day` and `days_left` at that rate.

    Readings are first downsampled to the latest valid level (0 to 100) per arrival hour.
    An increase of more than `swap_threshold` is counted in `swaps`. The drain rate comes from a
    linear regression over the hourly levels since the last swap, and is null if there is only one.
    """
    level = col("battery")
    hour = col("hour_start")
    device_window = Window.partitionBy("device_id").orderBy(hour)
    drain_rate = col("drain_per_day")
    return (
        readings.where(level.between(0, 100))
        .groupBy("device_id", period_start("logged_at", HOUR).alias("hour_start"))
        .agg(max_by(level, "log_offset").alias("battery"))
        .withColumn(
            "cell",
            assign_run_number(
                level <= lag(level).over(device_window) + swap_threshold, device_window
            ),
        )
        .withColumn(
            "day",
            micros_between(first(hour).over(device_window), hour) / to_micros(DAY),
        )
        .withColumn("last_cell", F.max("cell").over(Window.partitionBy("device_id")))
        .where("cell = last_cell")
        .groupBy("device_id")
        .agg(
            F.max(hour).alias("last_hour"),
            max_by(level, hour).alias("battery"),
            (F.max("cell") - 1).alias("swaps"),
            (0.0 - regr_slope(level, "day")).alias("drain_per_day"),
        )
        .withColumn("days_left", when(drain_rate > _EPSILON, level / drain_rate))
    )
