"""Condensation and comfort metrics derived from temperature and humidity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_count, bit_or, col, count, expr, log, when

from sensorlake.functions.clock import event_day
from sensorlake.functions.measures import measurable_or_null
from sensorlake.operators.selection import filter_with_device_and_time

# Coefficients of the Magnus formula over water (Alduchov and Eskridge, 1996).
_MAGNUS_FACTOR = 17.625
_MAGNUS_DEGREES = 243.04


def dew_point(temperature: Column, humidity: Column) -> Column:
    """Compute the dew point from temperature (degrees Celsius) and relative humidity (percent)."""
    gamma = log(humidity / 100) + _MAGNUS_FACTOR * temperature / (
        _MAGNUS_DEGREES + temperature
    )
    return _MAGNUS_DEGREES * gamma / (_MAGNUS_FACTOR - gamma)


def compute_daily_dew_points(
    readings: DataFrame, muggy_threshold: float = 20.0
) -> DataFrame:
    """Aggregate dew points per device and day, where temperature and humidity are measurable.

    `min_margin` is the smallest dew point depression (air temperature minus dew point).
    `muggy_hours` counts the clock hours in which the dew point reached `muggy_threshold`.
    """
    dew_point_col = col("dew_point")
    hour_bit = expr("shiftleft(1, hour(event_ts))")
    muggy_hours = bit_count(
        bit_or(when(dew_point_col >= muggy_threshold, hour_bit).otherwise(0))
    )
    return (
        filter_with_device_and_time(readings)
        .where(
            measurable_or_null("temperature").isNotNull()
            & measurable_or_null("humidity").isNotNull()
        )
        .withColumn("dew_point", dew_point(col("temperature"), col("humidity")))
        .groupBy("device_id", event_day())
        .agg(
            count("*").alias("readings"),
            avg(dew_point_col).alias("avg_dew_point"),
            F.max(dew_point_col).alias("max_dew_point"),
            F.min(col("temperature") - dew_point_col).alias("min_margin"),
            muggy_hours.alias("muggy_hours"),
        )
    )
