"""Score each device and day for sensor faults, using technician reports as training labels."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    lit,
    max_by,
    sqrt,
    when,
    zeroifnull,
)

from sensorlake.learning.hours import compute_hourly_metrics
from sensorlake.sources.scratch import cached, materialize

# Each feature ranges from 0 to 1, with higher values indicating a particular type of fault.
FAULT_FEATURES = ("dropouts", "extreme", "stuck", "noisy", "spiky")

_KEY_COLUMNS = ["device_id", "event_day"]
_REGULARIZATION = 0.01
# Air temperature rarely changes by this many degrees within two hours.
_LARGE_SWING_THRESHOLD = 5.0


def score_faulty_days(
    readings: DataFrame, reports: DataFrame, train_before: date
) -> DataFrame:
    """Return one row per device and day with its `label`, if any, and a `fault_score` up to 1.

    The score comes from a logistic regression on the daily features, trained on labelled days
    before `train_before`. If those don't include both classes, it falls back to the feature mean.
    """
    features_df = materialize(
        compute_daily_fault_features(readings).join(
            get_latest_labels(reports), _KEY_COLUMNS, "left"
        )
    )
    training_df = features_df.where(
        isnotnull("label") & (col("event_day") < train_before)
    )
    return features_df.select(
        *_KEY_COLUMNS,
        "readings",
        "label",
        _fit_score_expression(training_df).alias("fault_score")
    )


def get_latest_labels(reports: DataFrame) -> DataFrame:
    """Return the latest non-null `is_faulty` value for each device and day, as `label`."""
    labelled_df = reports.where("is_faulty IS NOT NULL")
    return labelled_df.groupBy(*_KEY_COLUMNS).agg(
        max_by("is_faulty", "report_id").alias("label")
    )


def compute_daily_fault_features(readings: DataFrame) -> DataFrame:
    """Compute the `readings` count and `FAULT_FEATURES` for each device and day."""
    swing = when(zeroifnull("pause") <= 1, col("swing"))

    def score_frequency(condition: Column) -> Column:
        """Return the square root of the fraction of matching hours, ignoring one match as noise."""
        return sqrt(greatest(count_if(condition) - 1, lit(0)) / count("*"))

    return (
        compute_hourly_metrics(readings)
        .groupBy("device_id", col("hour_start").cast("date").alias("event_day"))
        .agg(
            F.sum("readings").alias("readings"),
            score_frequency(col("lost") > 0.1 * col("readings")).alias("dropouts"),
            cbrt(F.sum("extreme") / F.sum("readings")).alias("extreme"),
            score_frequency(col("swing") == 0).alias("stuck"),
            score_frequency(swing > _LARGE_SWING_THRESHOLD).alias("noisy"),
            zeroifnull(F.max(swing / (swing + _LARGE_SWING_THRESHOLD))).alias("spiky"),
        )
    )


def _fit_score_expression(training_df: DataFrame) -> Column:
    """Fit the model and return a column expression, so scoring needs neither the model nor Python."""
    labelled_df = training_df.select(*FAULT_FEATURES, col("label").cast("double"))
    assembled_df = VectorAssembler(
        inputCols=FAULT_FEATURES, outputCol="features"
    ).transform(labelled_df)
    with cached(assembled_df) as cached_df:
        if cached_df.select("label").distinct().count() < 2:
            return F.abs(sum(map(col, FAULT_FEATURES))) / len(FAULT_FEATURES)
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=_REGULARIZATION
        )
        model = regression.fit(cached_df)
    weighted_features = (
        weight * col(name)
        for weight, name in zip(model.coefficients.tolist(), FAULT_FEATURES)
    )
    return 1 / (1 + exp(-(model.intercept + sum(weighted_features))))
