"""Hourly metrics per device, used as features by the sensor fault models.

Readings are aggregated first, so a device's window partition has at most one row per hour
regardless of its event volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    when,
)

from sensorlake.functions.clock import HOUR, to_micros, micros_between, period_start
from sensorlake.functions.measures import measurable_or_null, temperature_in_range
from sensorlake.operators.selection import filter_with_device_and_time


def compute_hourly_metrics(readings: DataFrame) -> DataFrame:
    """Aggregate readings to one row per device and `hour_start`, omitting hours with no readings.

    `temperature` and `humidity` are the means of the measurable values. `lost` counts the
    `readings` missing a measurement, and `extreme` those with an out-of-range temperature. `swing`
    is the temperature range over this hour and the previous observed hour, or null if it covers a
    single timestamp. `pause` is the gap in hours before this hour's first reading.
    """
    temperature = measurable_or_null("temperature")
    humidity = measurable_or_null("humidity")
    hourly_df = (
        filter_with_device_and_time(readings)
        .groupBy("device_id", period_start("event_ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("readings"),
            avg(temperature).alias("temperature"),
            avg(humidity).alias("humidity"),
            count_if(temperature.isNull() | humidity.isNull()).alias("lost"),
            count_if(temperature.isNotNull() & ~temperature_in_range()).alias(
                "extreme"
            ),
            F.min(temperature).alias("coldest"),
            F.max(temperature).alias("warmest"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )

    def lag(name: str) -> Column:
        return F.lag(name).over(Window.partitionBy("device_id").orderBy("hour_start"))

    is_comparable = lag("warmest").isNotNull() | (col("first_ts") < col("last_ts"))
    temperature_range = greatest("warmest", lag("warmest")) - least(
        "coldest", lag("coldest")
    )
    return hourly_df.withColumns(
        {
            "swing": when(isnotnull("warmest") & is_comparable, temperature_range),
            "pause": micros_between(lag("last_ts"), col("first_ts")) / to_micros(HOUR),
        }
    ).drop("coldest", "warmest", "first_ts", "last_ts")
