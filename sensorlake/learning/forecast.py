"""Forecast each device's hourly mean temperature for one day from the days before it.

A forecast is the device's long-term level plus a weighted sum of three features: its daily
seasonality, and its short- and medium-term exponentially weighted residuals. The weights are fitted
across the fleet by backtesting each of the last training days against its preceding history.
All features are aggregates per device and hour; only the regression sums reach the driver.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    hour,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
)

from sensorlake.functions.clock import (
    HOUR,
    interval,
    period_start,
    periods_between,
    timestamp_ntz_literal,
)
from sensorlake.operators.selection import filter_plausible_temperature
from sensorlake.sources.scratch import materialize

BACKTEST_DAYS = 3

_HALF_LIFE_HOURS = {"very_lately": 6, "lately": 48}
# Prior feature weights, and the strength of the prior as an equivalent number of backtest hours.
_PRIOR_WEIGHTS = {"shape": 1.0, "very_lately": 0.3, "lately": 0.3}
_PRIOR_STRENGTH = 100.0


def forecast_day(readings: DataFrame, day: date, min_readings: int = 100) -> DataFrame:
    """Return 24 hourly forecasts for each device with at least `min_readings` before `day`.

    Later readings only populate `actual`. `baseline`, the device's mean training temperature, is
    the benchmark for the forecast.
    """
    midnight = timestamp_ntz_literal(day)
    hourly_df = (
        filter_plausible_temperature(readings)
        .where(col("event_ts") < timestamp_ntz_literal(day + timedelta(days=1)))
        .groupBy("device_id", period_start("event_ts", HOUR).alias("hour_start"))
        .agg(count("*").alias("readings"), avg("temperature").alias("mean"))
        .withColumn("hours_ahead", periods_between(midnight, col("hour_start"), HOUR))
    )
    features_df = materialize(_build_features(hourly_df, min_readings))
    weights = _fit_weights(features_df.where("days_back > 0 AND actual IS NOT NULL"))
    forecast = col("level") + sum(
        weight * col(name) for name, weight in weights.items()
    )
    return features_df.where("days_back = 0").select(
        "device_id",
        (midnight + col("hour") * interval(HOUR)).alias("hour_start"),
        forecast.alias("forecast"),
        "baseline",
        "actual",
    )


def _build_features(hourly_df: DataFrame, min_readings: int) -> DataFrame:
    """Build features per device, hour of day and forecast day (`days_back` from the target day).

    A device has at most one row per calendar hour, so it is safe to repartition by device once,
    before the explode replicates the rows.
    """
    hours_ahead = col("hours_ahead")
    mean = col("mean")
    is_past = hours_ahead < 0
    decay_weights = {
        name: when(is_past, F.pow(2.0, hours_ahead / half_life))
        for name, half_life in _HALF_LIFE_HOURS.items()
    }
    by_hour_df = (
        hourly_df.repartition("device_id")
        .withColumn("days_back", explode(lit(list(range(BACKTEST_DAYS + 1)))))
        .withColumn("hours_ahead", hours_ahead + 24 * col("days_back"))
        .where(hours_ahead < 24)
        .groupBy("device_id", "days_back", hour("hour_start").alias("hour"))
        .agg(
            F.max(when(~is_past, mean)).alias("actual"),
            avg(when(is_past, mean)).alias("usual"),
            count_if(is_past).alias("days"),
            F.sum(when(is_past, col("readings"))).alias("readings"),
            F.sum(when(is_past, col("readings") * mean)).alias("total"),
            *(
                F.sum(weight).alias(f"{name}_weight")
                for name, weight in decay_weights.items()
            ),
            *(
                F.sum(weight * mean).alias(f"{name}_total")
                for name, weight in decay_weights.items()
            ),
        )
    )
    # Adding 1 to each denominator shrinks features with few observations towards zero.
    residual_sql = "sum({0}_total - {0}_weight * usual) / (sum({0}_weight) + 1) AS {0}"
    seasonality_sql = "zeroifnull((seen.usual - level) * seen.days / (seen.days + 1))"
    hour_entries = collect_list(struct("hour", struct("usual", "days", "actual")))
    return (
        by_hour_df.groupBy("device_id", "days_back")
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("total") / F.sum("readings")).alias("baseline"),
            try_divide(F.sum(col("usual") * col("days")), F.sum("days")).alias("level"),
            *(expr(residual_sql.format(name)) for name in decay_weights),
            map_from_entries(hour_entries).alias("hours"),
        )
        .where(col("readings") >= min_readings)
        .withColumn("hour", expr("explode(sequence(0, 23))"))
        .withColumn("seen", try_element_at("hours", "hour"))
        .withColumns({"shape": expr(seasonality_sql), "actual": col("seen.actual")})
        .select(
            "device_id",
            "days_back",
            "hour",
            "baseline",
            "level",
            *_PRIOR_WEIGHTS,
            "actual",
        )
    )


def _fit_weights(backtest_df: DataFrame) -> dict[str, float]:
    """Fit a ridge regression of `actual - level` on the features, shrunk towards the prior."""
    features = list(_PRIOR_WEIGHTS)
    sums = backtest_df.selectExpr(
        *(
            f"zeroifnull(sum({a} * {b}))"
            for a in features
            for b in [*features, "(actual - level)"]
        )
    ).first()
    cross_products = np.reshape(sums, (len(features), -1))
    weights = np.linalg.solve(
        cross_products[:, :-1] + _PRIOR_STRENGTH * np.eye(len(features)),
        cross_products[:, -1]
        + _PRIOR_STRENGTH * np.array(list(_PRIOR_WEIGHTS.values())),
    )
    return dict(zip(features, weights.tolist()))
