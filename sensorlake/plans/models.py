"""Jobs that train models on historical readings. Data from each cutoff date onward is held out."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sensorlake.learning import anomalies, faults, forecast, humidity, profiles
from sensorlake.sources.datasets import FAULT_REPORTS, READINGS


def cluster_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into four clusters by their daily temperature profile.

    The profile reflects a device's environment, such as morning sun or overnight heating, so
    devices in the same cluster are comparable.
    """
    return profiles.cluster_daily_profiles(READINGS.read(spark, data_dir))


def forecast_hourly_temperature(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 14)
) -> DataFrame:
    """Forecast each device's hourly temperature for a day, alongside the observed values.

    The model is trained only on earlier days. Evaluate it against `actual`, and compare it with
    `baseline`, the device's mean.
    """
    return forecast.forecast_day(READINGS.read(spark, data_dir), day)


def impute_humidity(
    spark: SparkSession, data_dir: str, train_before: date = date(2025, 3, 13)
) -> DataFrame:
    """Predict humidity for readings where it is missing, and for the holdout set.

    The ingest stores 0.0 for a malformed humidity. The `fill` rows provide imputed values, and
    the `test` rows can be used to evaluate their accuracy.
    """
    return humidity.impute_humidity(READINGS.read(spark, data_dir), train_before)


def classify_faulty_days(
    spark: SparkSession, data_dir: str, train_before: date = date(2025, 3, 11)
) -> DataFrame:
    """Score the likelihood of a fault for each device and day.

    Technicians label only a few days. The model is trained on those labels and scores all other
    days, to help prioritize inspections.
    """
    readings = READINGS.read(spark, data_dir)
    reports = FAULT_REPORTS.read(spark, data_dir)
    return faults.score_faulty_days(readings, reports, train_before)


def learn_unusual_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect intervals in which a device deviates from its own baseline.

    Detection is unsupervised, so it also finds fault types that have not been reported yet. Each
    interval identifies the feature that deviates most.
    """
    return anomalies.detect_anomalous_intervals(READINGS.read(spark, data_dir))
