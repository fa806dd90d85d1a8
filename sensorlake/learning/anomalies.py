"""Unsupervised detection of intervals in which a device deviates from its baseline.

For each device and season, a task fits the daily cycle and residual covariance of features from
`compute_hourly_metrics`, then refits without outliers. An hour is anomalous if its Mahalanobis
distance is large, even when each feature looks normal on its own: for example, when humidity
doesn't fall as temperature rises.
"""

import math
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lag, row_number, sqrt, struct

from sensorlake.functions.clock import HOUR, interval
from sensorlake.learning.hours import compute_hourly_metrics
from sensorlake.operators.ordered import assign_run_number
from sensorlake.schema import to_ddl

# Hourly features, as name -> (SQL expression, minimum meaningful standard deviation).
ANOMALY_FEATURES = {
    "temperature": ("temperature", 0.2),
    "humidity": ("humidity", 0.5),
    "swing": ("log1p(swing)", 0.1),
    "stuck": ("double(swing = 0)", 0.2),
    "lost": ("cbrt(lost / readings)", 0.15),
    "traffic": ("ln(readings)", 0.2),
    "pause": ("log1p(pause)", 0.2),
}

# Maximum season length. Longer histories are split evenly so that no season is too short to fit.
SEASON_HOURS = 92 * 24

_NUM_HARMONICS = 3
_NUM_REFITS = 3
# Hours above this distance are excluded from training: about 1 in 1,000 normal hours.
_TRAINING_OUTLIER_THRESHOLD = 4.5
_MAD_TO_STDDEV = 1.4826

_HOUR_SCHEMA = {
    "device_id": "string",
    "hour_start": "timestamp_ntz",
    "readings": "bigint",
}
_SCORED_HOUR_SCHEMA = {**_HOUR_SCHEMA, "score": "double", "cause": "string"}


def detect_anomalous_intervals(
    readings: DataFrame,
    threshold: float = 4.5,
    min_score: float = 9.0,
    max_gap: timedelta = 3 * HOUR,
    min_hours: int = 48,
) -> DataFrame:
    """Return one row per interval of hours with anomaly scores above `threshold`.

    Anomalous hours at most `max_gap` apart are merged into an interval from `start_ts` to `end_ts`.
    It is reported only if the combined `score` exceeds `min_score`, which filters out a single
    missing value. `cause` is the most deviant feature in the highest-scoring hour. Devices with
    fewer than `min_hours` total hours of readings have no baseline and are skipped. For all other
    devices, every hour is scored.
    """
    device_window = Window.partitionBy("device_id").orderBy("hour_start")
    hour_end = col("hour_start") + interval(HOUR)
    within_max_gap = col("hour_start") <= lag(hour_end).over(device_window) + interval(
        max_gap
    )
    return (
        score_hours(readings, min_hours)
        .where(col("score") > threshold)
        .withColumn("stretch", assign_run_number(within_max_gap, device_window))
        .groupBy("device_id", "stretch")
        .agg(
            F.min("hour_start").alias("start_ts"),
            F.max(hour_end).alias("end_ts"),
            count("*").alias("unusual_hours"),
            F.sum("readings").alias("readings"),
            sqrt(F.sum(col("score") ** 2)).alias("score"),
            F.max(struct("score", "cause")).cause.alias("cause"),
        )
        .where(col("score") > min_score)
        .drop("stretch")
    )


def score_hours(readings: DataFrame, min_hours: int = 48) -> DataFrame:
    """Return each hour's distance from the device baseline (`score`) and top feature (`cause`)."""

    def score_season(hourly_table: pa.Table) -> pa.Table:
        hourly_table = hourly_table.sort_by("hour_start")
        features = np.column_stack(
            [hourly_table[name].to_numpy() for name in ANOMALY_FEATURES]
        )
        distance, cause = _compute_mahalanobis_distances(
            features, hourly_table["hour"].to_numpy()
        )
        columns = [*(hourly_table[name] for name in _HOUR_SCHEMA), distance, cause]
        return pa.table(columns, names=list(_SCORED_HOUR_SCHEMA))

    feature_exprs = (
        f"{expr} AS {name}" for name, (expr, _) in ANOMALY_FEATURES.items()
    )
    device_window = Window.partitionBy("device_id")
    num_seasons = ceil(col("hours") / SEASON_HOURS)
    hour_index = row_number().over(device_window.orderBy("hour_start")) - 1
    return (
        compute_hourly_metrics(readings)
        .withColumn("hours", count("*").over(device_window))
        .withColumn("season", floor(hour_index * num_seasons / col("hours")))
        .where(col("hours") >= min_hours)
        .selectExpr(*_HOUR_SCHEMA, "season", "hour(hour_start) AS hour", *feature_exprs)
        .groupBy("device_id", "season")
        .applyInArrow(score_season, to_ddl(_SCORED_HOUR_SCHEMA))
    )


def _compute_mahalanobis_distances(
    features: np.ndarray, hour: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one device's baseline and return each hour's distance and top contributing feature."""
    min_stddevs = np.array([min_stddev for _, min_stddev in ANOMALY_FEATURES.values()])
    is_observed = ~np.isnan(features)
    medians = [
        np.median(column[mask]) if mask.any() else 0.0
        for column, mask in zip(features.T, is_observed.T)
    ]
    centered = np.where(is_observed, features - medians, 0.0)
    angles = np.outer(hour, np.arange(1, _NUM_HARMONICS + 1)) * math.tau / 24
    design_matrix = np.column_stack(
        [np.ones(len(hour)), np.sin(angles), np.cos(angles)]
    )

    robust_stddev = _MAD_TO_STDDEV * np.median(np.abs(centered), axis=0) + min_stddevs
    distance = np.abs(centered / robust_stddev).max(axis=1)
    for _ in range(_NUM_REFITS):
        is_inlier = distance <= max(_TRAINING_OUTLIER_THRESHOLD, np.median(distance))
        baseline = (
            design_matrix
            @ np.linalg.lstsq(
                design_matrix[is_inlier], centered[is_inlier], rcond=1e-3
            )[0]
        )
        residuals = np.where(is_observed, centered - baseline, 0.0)
        covariance = residuals[is_inlier].T @ residuals[
            is_inlier
        ] / is_inlier.sum() + np.diag(min_stddevs**2)
        whitened = _whiten_residuals(residuals, is_observed, covariance)
        distance = np.linalg.norm(whitened, axis=1)
    return distance, np.array(list(ANOMALY_FEATURES))[np.abs(whitened).argmax(axis=1)]


def _whiten_residuals(
    residuals: np.ndarray, is_observed: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    """Standardize each residual conditional on the preceding features. Missing features get zero."""
    cholesky_factor = np.linalg.cholesky(covariance)
    whitened = np.zeros_like(residuals)
    for feature_index, weights in enumerate(cholesky_factor):
        conditional_residual = residuals[:, feature_index] - whitened @ weights
        whitened[:, feature_index] = (
            is_observed[:, feature_index]
            * conditional_residual
            / weights[feature_index]
        )
    return whitened
