"""Impute missing humidity values with a per-device regression on temperature and time of day.

Each device gets a linear model. Spark aggregates its training rows to a few covariances, so a
high-volume device causes no task skew. Each model is shrunk towards the fleet-wide model, which
stabilises the fit for devices with little informative data.
"""

import math
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    covar_pop,
    greatest,
    hour,
    least,
    lit,
    minute,
    pandas_udf,
    sin,
    when,
)

from sensorlake.functions.clock import timestamp_ntz_literal
from sensorlake.functions.measures import (
    HUMIDITY_RANGE,
    is_false_or_null,
    humidity_in_range,
)
from sensorlake.operators.joins import null_safe_join
from sensorlake.operators.selection import filter_plausible_temperature
from sensorlake.schema import READING
from sensorlake.sources.scratch import materialize

_FEATURES = ("temperature", "day_sine", "day_cosine")
# Weight of the fleet-wide prior, as an equivalent number of training rows.
_PRIOR_ROWS = 10


def impute_humidity(
    readings: DataFrame, train_before: date, min_rows: int = 30
) -> DataFrame:
    """Return the non-training rows with their `predicted_humidity`.

    Training rows have a plausible humidity and precede `train_before`; devices with fewer than
    `min_rows` of them are dropped. Later plausible rows have the `row_role` 'test' and are used to
    evaluate the model; the rest are 'fill'.
    """
    angle = (hour("event_ts") + minute("event_ts") / 60) * math.tau / 24
    features_df = filter_plausible_temperature(readings).withColumns(
        {"day_sine": sin(angle), "day_cosine": cos(angle)}
    )
    is_training = humidity_in_range() & (
        col("event_ts") < timestamp_ntz_literal(train_before)
    )
    models_df = _fit_device_models(features_df.where(is_training), min_rows)

    prediction = col("mean_humidity") + sum(
        col("slopes")[index] * (col(name) - col("means")[index])
        for index, name in enumerate(_FEATURES)
    )
    min_humidity, max_humidity = map(lit, HUMIDITY_RANGE)
    return null_safe_join(
        features_df.where(is_false_or_null(is_training)), models_df, ["device_id"]
    ).select(
        *READING,
        when(humidity_in_range(), "test").otherwise("fill").alias("row_role"),
        least(greatest(prediction, min_humidity), max_humidity).alias(
            "predicted_humidity"
        ),
    )


def _fit_device_models(training_df: DataFrame, min_rows: int) -> DataFrame:
    """Fit a model per device, returning its feature `means`, `mean_humidity` and `slopes`."""
    pairs = [(a, b) for a in _FEATURES for b in (*_FEATURES, "humidity")]
    moments_df = materialize(
        training_df.groupBy("device_id")
        .agg(
            count("*").alias("rows"),
            array(*map(avg, _FEATURES)).alias("means"),
            avg("humidity").alias("mean_humidity"),
            array(*(covar_pop(*sorted(pair)) for pair in pairs)).alias("covariances"),
        )
        .where(col("rows") >= min_rows)
    )
    averages = (avg(col("covariances")[index]) for index in range(len(pairs)))
    fleet_covariances = np.array(moments_df.agg(*averages).first(), dtype=float)

    @pandas_udf("array<double>")
    def fit_slopes(counts: pd.Series, covariances: pd.Series) -> pd.Series:
        pooled = (
            counts.to_numpy()[:, None] * np.stack(covariances)
            + _PRIOR_ROWS * fleet_covariances
        )
        systems = pooled.reshape(len(counts), len(_FEATURES), -1)
        ridge = 1e-6 * np.eye(len(_FEATURES))
        coefficients = np.linalg.solve(systems[..., :-1] + ridge, systems[..., -1:])
        return pd.Series(list(coefficients[..., 0]))

    return moments_df.select(
        "device_id",
        "means",
        "mean_humidity",
        fit_slopes("rows", "covariances").alias("slopes"),
    )
