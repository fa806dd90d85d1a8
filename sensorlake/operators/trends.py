"""Drift and level shift detection on each device's daily mean temperature.

Spark aggregates the readings to one mean per device and day. The length of a series is therefore
bounded by the number of days rather than by data volume, so NumPy can process it within a task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    inline,
    pandas_udf,
    size,
    sort_array,
    struct,
    unix_date,
)

from sensorlake.operators.selection import filter_plausible_temperature

MIN_READINGS_PER_DAY = 10
# Pairwise slopes are materialized up to this many days (1 MB at most); longer series use bisection.
MAX_DAYS_TO_LIST_SLOPES = 500

# Differences below this threshold are treated as floating-point error.
_FLOAT_TOLERANCE = 1e-9


def device_drift(readings: DataFrame, min_days: int = 3) -> DataFrame:
    """Estimate each device's drift in degrees per day as the median pairwise slope (Theil-Sen)."""

    @pandas_udf("double")
    def estimate_drift(days: pd.Series, means: pd.Series) -> pd.Series:
        slopes = pd.Series(map(median_slope, days, means), dtype="float64")
        return slopes.mask(slopes.abs() < _FLOAT_TOLERANCE, 0.0)

    return _build_daily_series(readings, min_days).select(
        "device_id",
        size("days").cast("bigint").alias("day_count"),
        estimate_drift("days", "means").alias("drift_per_day"),
    )


def level_shifts(
    readings: DataFrame, min_shift: float = 2.0, min_days: int = 3
) -> DataFrame:
    """Find the days when a device's mean shifts by over `min_shift`, using binary segmentation.

    `depth` is 1 for the best split of the full series and increases with each nested split.
    """

    @pandas_udf(
        "array<struct<day: int, depth: int, mean_before: double, mean_after: double>>"
    )
    def detect_shifts(days: pd.Series, means: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _find_change_points(*series, min_shift, min_days)
                for series in zip(days, means)
            ]
        )

    return (
        _build_daily_series(readings, 2 * min_days)
        .select("device_id", inline(detect_shifts("days", "means")))
        .selectExpr(
            "device_id",
            "date_from_unix_date(day) AS shift_day",
            "depth",
            "mean_before",
            "mean_after",
        )
    )


def median_slope(days: np.ndarray, means: np.ndarray) -> float:
    """Return the median of all pairwise slopes. `days` must be strictly increasing."""
    num_days = len(days)
    if num_days <= MAX_DAYS_TO_LIST_SLOPES:
        earlier, later = np.triu_indices(num_days, k=1)
        return np.median(
            (means[later] - means[earlier]) / (days[later] - days[earlier])
        )
    num_pairs = num_days * (num_days - 1) // 2
    median_ranks = {(num_pairs + 1) // 2, num_pairs // 2 + 1}
    return np.mean(
        [_find_kth_slope(days - days[0], means, rank) for rank in median_ranks]
    )


def _build_daily_series(readings: DataFrame, min_days: int) -> DataFrame:
    """Collect each device's `days` with enough readings (sorted epoch days) and their `means`."""
    return (
        filter_plausible_temperature(readings)
        .groupBy("device_id", unix_date(col("event_ts").cast("date")).alias("day"))
        .agg(count("*").alias("readings"), avg("temperature").alias("mean"))
        .where(col("readings") >= MIN_READINGS_PER_DAY)
        .groupBy("device_id")
        .agg(sort_array(collect_list(struct("day", "mean"))).alias("series"))
        .where(size("series") >= min_days)
        .selectExpr("device_id", "series.day AS days", "series.mean AS means")
    )


def _find_kth_slope(days: np.ndarray, means: np.ndarray, rank: int) -> float:
    """Find the slope at `rank` by bisection, to double precision, without materializing pairs.

    A pair's slope is below a candidate if and only if detrending by that candidate leaves the
    pair as an inversion.
    """
    adjacent_slopes = np.diff(means) / np.diff(days)
    low = adjacent_slopes.min()
    high = adjacent_slopes.max()
    for _ in range(80):
        mid = (low + high) / 2
        if _count_inversions(means - mid * days) < rank:
            low = mid
        else:
            high = mid
    return low


def _count_inversions(values: np.ndarray) -> int:
    """Count the pairs in which the earlier value is greater than the later one."""
    if len(values) <= 128:
        return int(np.triu(values[:, None] > values).sum())
    left, right = np.array_split(values, 2)
    cross_inversions = (
        len(left) * len(right)
        - np.searchsorted(np.sort(left), right, side="right").sum()
    )
    return int(cross_inversions) + _count_inversions(left) + _count_inversions(right)


def _find_change_points(
    days: np.ndarray, means: np.ndarray, min_shift: float, min_days: int
) -> list[dict]:
    """Split a series at the point that maximizes explained variance, then repeat on each side."""
    change_points = []
    segments = [(days, means, 1)]
    while segments:
        days, means, depth = segments.pop()
        n = len(means)
        if n < 2 * min_days:
            continue
        splits = np.arange(min_days, n - min_days + 1)
        gains = (
            np.cumsum(means - means.mean())[splits - 1] ** 2
            * n
            / (splits * (n - splits))
        )
        split = splits[np.argmax(gains >= gains.max() - _FLOAT_TOLERANCE)]
        before = means[:split].mean()
        after = means[split:].mean()
        if abs(after - before) > min_shift:
            change_points.append(
                {
                    "day": int(days[split]),
                    "depth": depth,
                    "mean_before": before,
                    "mean_after": after,
                }
            )
            segments += [
                (days[:split], means[:split], depth + 1),
                (days[split:], means[split:], depth + 1),
            ]
    return change_points
