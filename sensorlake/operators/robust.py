"""Per-device statistics that are robust to spikes, sentinel values and coerced zeros."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from sensorlake.functions.measures import is_finite
from sensorlake.operators.joins import null_safe_join
from sensorlake.operators.ordered import OrderedGroups
from sensorlake.operators.ranks import median_contribution, with_median, with_ranks
from sensorlake.operators.selection import filter_finite_temperature
from sensorlake.schema import conform_to_schema
from sensorlake.sources.scratch import materialize

# The median absolute deviation of a standard normal distribution.
_NORMAL_MAD = 0.6745
_CLIPPED_MEAN_SCHEMA = {
    "device_id": "string",
    "readings": "bigint",
    "kept": "bigint",
    "rounds": "int",
    "clipped_mean": "double",
}


def find_temperature_outliers(readings: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Find readings whose absolute modified z-score (exact median and MAD) exceeds `threshold`."""
    finite_readings = filter_finite_temperature(readings)
    score = try_divide(_NORMAL_MAD * (col("temperature") - col("median")), "spread")
    return (
        null_safe_join(
            finite_readings,
            materialize(compute_median_and_mad(finite_readings)),
            ["device_id"],
        )
        .select(
            "device_id", "event_ts", "temperature", "record_id", score.alias("score")
        )
        .where(F.abs("score") > threshold)
    )


def compute_median_and_mad(readings: DataFrame) -> DataFrame:
    """Compute each device's exact `median` temperature and median absolute deviation (`spread`)."""
    counts = _count_temperatures(readings)
    by_temperature = OrderedGroups.of(counts, ["device_id"], ["temperature"])
    abs_deviation = F.abs(col("temperature") - col("median"))
    deviations = with_median(counts, by_temperature).withColumn(
        "distance", abs_deviation
    )
    if by_temperature.slicing:
        deviations = materialize(
            deviations.select("device_id", "median", "distance", "copies")
        )
    return (
        with_ranks(deviations, by_temperature.reordered(deviations, ["distance"]))
        .groupBy("device_id")
        .agg(
            F.max("median").alias("median"),
            F.sum(median_contribution("distance")).alias("spread"),
        )
    )


def compute_sigma_clipped_means(
    readings: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute each device's mean temperature, sigma-clipping outliers until convergence.

    The retained values are always a range of a device's distinct temperatures. Each iteration is
    one join and one aggregation of their counts, limited to devices that have not yet converged.
    """
    counts = _count_temperatures(readings)
    bounds = counts.groupBy("device_id").agg(
        F.sum("copies").alias("readings"),
        lit(0).alias("rounds"),
        lit(-math.inf).alias("low"),
        lit(math.inf).alias("high"),
        min_by("temperature", F.abs("temperature")).alias("origin"),
    )
    mean = col("clipped_mean")
    margin = num_stddevs * col("deviation")
    converged = []
    low = greatest("coldest", mean - margin)
    high = least("warmest", mean + margin)
    has_outliers = expr("coldest < warmest AND (low > coldest OR high < warmest)")
    while True:
        retained = null_safe_join(counts, bounds, ["device_id"]).where(
            "temperature BETWEEN low AND high"
        )
        state = materialize(
            _compute_clipping_stats(retained).withColumns({"low": low, "high": high})
        )
        converged.append(
            conform_to_schema(state.where(~has_outliers), _CLIPPED_MEAN_SCHEMA)
        )
        bounds = state.where(has_outliers).select(
            "device_id",
            "readings",
            (col("rounds") + 1).alias("rounds"),
            least("low", "warmest").alias("low"),
            greatest("high", "coldest").alias("high"),
            least(greatest("origin", "low"), "high").alias("origin"),
        )
        if bounds.isEmpty():
            return reduce(DataFrame.union, converged)


def _count_temperatures(readings: DataFrame) -> DataFrame:
    """Count `copies` per device and finite temperature: a few thousand rows even for a hot key."""
    return materialize(
        readings.where(isnotnull("device_id") & is_finite("temperature"))
        .groupBy("device_id", "temperature")
        .agg(F.count("*").alias("copies"))
    )


def _compute_clipping_stats(counts: DataFrame) -> DataFrame:
    """Compute each device's mean, standard deviation and range.

    Sums use offsets from an `origin` within the range of values. Very large or small values are
    scaled first, because their squares would overflow or underflow.
    """
    value = col("temperature")
    weight = col("copies")
    count = F.sum("copies")

    def compute_moments(scale: float) -> Column:
        offset = value * scale - col("origin") * scale
        mean_offset = F.sum(weight * offset) / count
        sum_of_squares = greatest(
            F.sum(weight * offset**2) - count * mean_offset**2, lit(0)
        )
        stddev = sqrt(sum_of_squares / greatest(count - 1, lit(1))) / scale
        mean = (col("origin") * scale + mean_offset) / scale
        return struct(mean.alias("clipped_mean"), stddev.alias("deviation"))

    max_magnitude = F.max(F.abs(value))
    scaled_moments = when(max_magnitude > 2.0**400, compute_moments(2.0**-600))
    scaled_moments = scaled_moments.when(
        max_magnitude < 2.0**-400, compute_moments(2.0**600)
    )
    stats = counts.groupBy("device_id", "readings", "rounds", "origin").agg(
        count.alias("kept"),
        F.min(value).alias("coldest"),
        F.max(value).alias("warmest"),
        scaled_moments.otherwise(compute_moments(1.0)).alias("moments"),
    )
    return stats.select("*", "moments.*").drop("moments")
