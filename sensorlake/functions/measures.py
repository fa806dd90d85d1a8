"""Predicates and aggregates for temperature and humidity, which may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_divide, when

# Expected ranges for working sensors (inclusive), in degrees Celsius and percent.
TEMPERATURE_RANGE = (15.0, 35.0)
HUMIDITY_RANGE = (40.0, 80.0)
# Physical sensor limits. Values outside them are sentinels, and 0.0 indicates a missing value.
SENSOR_LIMITS = {"temperature": (-60.0, 125.0), "humidity": (0.0, 100.0)}


def is_finite(col_name: str) -> Column:
    """Return false for NaN (which Spark orders above infinity) and infinities, and null for null."""
    value = col(col_name)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(col_name: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(col_name), col(col_name))


def measurable_or_null(col_name: str) -> Column:
    """Replace zeros and values outside the sensor limits with null."""
    value = col(col_name)
    return when(value.between(*SENSOR_LIMITS[col_name]) & (value != 0), value)


def temperature_in_range() -> Column:
    """Check whether `temperature` is in the expected range for a working sensor."""
    return col("temperature").between(*TEMPERATURE_RANGE)


def humidity_in_range() -> Column:
    """Check whether `humidity` is in the expected range for a working sensor."""
    return col("humidity").between(*HUMIDITY_RANGE)


def is_false_or_null(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~condition.eqNullSafe(True)


def weighted_mean(mean_col: str, weight_col: str) -> Column:
    """Aggregate partial means weighted by their counts. Return null if there are no values."""
    return try_divide(F.sum(col(mean_col) * col(weight_col)), F.sum(weight_col)).alias(
        mean_col
    )


def earliest_peak() -> Column:
    """Aggregate to the maximum `temperature` and the earliest `event_ts` at which it occurred."""
    return F.min(struct((-col("temperature")).alias("rank"), "event_ts", "temperature"))
