"""Batch reporting jobs over the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import (
    correlation,
    fleet,
    moisture,
    quality,
    robust,
    series,
    sketches,
    smoothing,
    summaries,
    trends,
)
from sensorlake.plans.workspace import Workspace
from sensorlake.sources.datasets import READINGS


def preview_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary rows. The scan stops once the limit is reached."""
    return READINGS.read(spark, data_dir).limit(10)


def count_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total row count."""
    return summaries.count_readings(READINGS.read(spark, data_dir))


def avg_temperature_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature per device.

    Duplicates, coerced zeros and NaN are all included, as in SQL. See `clipped_mean_by_device` for
    a robust alternative.
    """
    return summaries.average_by_device(READINGS.read(spark, data_dir)).drop("readings")


def daily_rollup_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard rollup table of metrics per device and day, including totals.

    `grain` distinguishes total rows from groups whose device or day is null in the source data.
    """
    table = Workspace(spark).table("daily_rollup", summaries.DAILY_ROLLUP)
    table.append(summaries.daily_rollup(READINGS.read(spark, data_dir)))
    return table.read()


def hottest_devices_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten devices by peak temperature for each day.

    Out-of-range peaks are included, since both a hot room and a broken sensor need investigating.
    """
    return summaries.hottest_devices_per_day(READINGS.read(spark, data_dir))


def climate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of temperature and humidity for a heat map."""
    return summaries.climate_histogram(READINGS.read(spark, data_dir))


def dew_point_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dew point and the margin to condensation per device and day."""
    return moisture.compute_daily_dew_points(READINGS.read(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's null, distinct, default and non-finite values.

    The table enforces no value constraints, so run this before relying on a report.
    """
    return quality.profile_columns(READINGS.read(spark, data_dir))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that share a key but have different measurements.

    Deduplication keeps all of these rows, so each conflict must be resolved with a correction.
    """
    return quality.find_conflicting_readings(READINGS.read(spark, data_dir))


def device_id_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device ids that are spelling variants of a more common id.

    All other jobs match ids exactly, so an alias splits a device's history.
    """
    return fleet.find_id_aliases(READINGS.read(spark, data_dir))


def counter_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect producer restarts from decreases in a device's record counter.

    Increments greater than one are normal, because a producer's devices share the counter.
    """
    return quality.counter_restarts(READINGS.read(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive points with an identical temperature.

    A working sensor's last digit fluctuates, so these runs indicate a stuck sensor.
    """
    return quality.stuck_runs(READINGS.read(spark, data_dir))


def rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing one-hour temperature metrics for each device and event timestamp.

    These are the values an alert on the hourly mean or maximum would have evaluated at that time.
    """
    return series.rolling_temperature(READINGS.read(spark, data_dir))


def smooth_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each device's temperatures with a one-hour half-life.

    Weights decay by elapsed time rather than row count, so irregular sampling doesn't bias the curve.
    """
    return smoothing.smooth_temperature(READINGS.read(spark, data_dir))


def time_weighted_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted daily means, which are robust to bursts and replays."""
    return series.time_weighted_daily_mean(READINGS.read(spark, data_dir))


def resample_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's temperature to a 15-minute grid, interpolating gaps up to two hours.

    Devices report at different times. A common grid lets their series be joined and compared.
    """
    return series.resample_to_grid(READINGS.read(spark, data_dir))


def downsample_for_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, last, minimum and maximum readings per device and six-hour bucket.

    A line chart of these four actual readings per bucket approximates the chart of the full series.
    """
    return series.downsample(READINGS.read(spark, data_dir))


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings far from their device's median temperature.

    Distance is measured in units of the median absolute deviation (MAD), which the outliers
    themselves can't inflate.
    """
    return robust.find_temperature_outliers(READINGS.read(spark, data_dir))


def clipped_mean_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's sigma-clipped mean to exclude spikes, sentinels and coerced zeros.

    Values over three standard deviations from the mean are dropped iteratively until none remain.
    """
    return robust.compute_sigma_clipped_means(READINGS.read(spark, data_dir))


def device_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's long-term drift in degrees per day.

    Uses the median pairwise slope of its daily means (Theil-Sen), which is robust to a few bad days
    or an incorrect clock. A drifting sensor needs recalibration.
    """
    return trends.device_drift(READINGS.read(spark, data_dir))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the days on which a sensor's level shifts, e.g. after relocation or recalibration."""
    return trends.level_shifts(READINGS.read(spark, data_dir))


def correlated_device_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of correlated sensors, where one can validate or substitute for the other."""
    return correlation.find_correlated_pairs(READINGS.read(spark, data_dir))


def fill_gaps_from_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a sensor's missing three-hour means from a correlated sensor.

    Interpolation can't fill a day-long gap, but a nearby sensor measured the same conditions.
    """
    bucket_means = correlation.build_bucket_series(READINGS.read(spark, data_dir))
    return correlation.impute_from_correlated_devices(
        bucket_means, correlation.find_correlated_pairs(bucket_means)
    )


def sensor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely co-located sensors by the connected components of their correlation graph."""
    return fleet.find_connected_devices(
        correlation.find_correlated_pairs(READINGS.read(spark, data_dir))
    )


def approx_distinct_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct device and reading counts per day to detect outages and replays.

    A low device count indicates an outage. A row count far above the distinct reading count
    indicates a replay.
    """
    return sketches.distinct_by_day(READINGS.read(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th, 95th and 99th temperature percentiles per device."""
    return sketches.temperature_quantiles(READINGS.read(spark, data_dir))


def sample_readings_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic stratified sample of twenty rows per device.

    A table-wide sample would be dominated by high-volume devices and miss low-volume ones.
    """
    return sketches.sample_per_device(READINGS.read(spark, data_dir))
