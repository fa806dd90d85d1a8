"""Exponential smoothing of irregularly spaced temperatures, without a sequential pass.

The recurrence `smoothed = w * previous + (1 - w) * temperature`, where `w` halves with every
half-life since the previous point, expands into a sum of decaying `(1 - w) * temperature` terms.
This is a cumulative window sum, so it also works when a skewed device is split into slices.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    zeroifnull,
)

from sensorlake.functions.clock import HOUR, epoch_micros, to_micros
from sensorlake.operators.ordered import SLICE_COLUMN, WindowFrame
from sensorlake.operators.timeline import Timeline

# Weights within a time block of this many half-lives fit in a double. Terms a full block old have
# decayed by a factor of 1e-271, so only the current and previous blocks are summed.
_HALF_LIVES_PER_BLOCK = 900


def smooth_temperature(readings: DataFrame, half_life: timedelta = HOUR) -> DataFrame:
    """Return each device's points with a `smoothed` value computed over its full history.

    Each slice is first smoothed independently. Its true initial state differs by a single offset,
    which is then added back with the same exponential decay.
    """
    timeline = Timeline(readings)
    df = _smooth_within_slices(timeline.points(), half_life)
    smoothed = col("smoothed")
    min_temp = col("coldest")
    max_temp = col("warmest")
    if slicing := timeline.groups.slicing:
        initial_states = _compute_slice_initial_states(
            df.where(slicing.is_cut), half_life
        )
        df = timeline.groups.with_slice_facts(df, initial_states)
        elapsed = col("time") - col("since")
        smoothed += zeroifnull(col("excess") * _decay_factor(elapsed, half_life))
        min_temp = least(min_temp, "coldest_before")
        max_temp = greatest(max_temp, "warmest_before")
    # Clamp to the running min and max so rounding errors cannot push the result out of range.
    clamped = least(greatest(smoothed, min_temp), max_temp)
    return df.select("device_id", "event_ts", "temperature", clamped.alias("smoothed"))


def _smooth_within_slices(points: DataFrame, half_life: timedelta) -> DataFrame:
    """Add `time` and per-slice `smoothed`, running min (`coldest`) and running max (`warmest`)."""
    partition_cols = ["device_id", SLICE_COLUMN]
    window = Window.partitionBy(*partition_cols).orderBy("event_ts")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    decay = zeroifnull(_decay_factor(col("time") - lag("time").over(window), half_life))
    terms = points.withColumn("time", epoch_micros(col("event_ts"))).withColumns(
        {
            "added": (1 - decay) * col("temperature"),
            "coldest": F.min("temperature").over(running_window),
            "warmest": F.max("temperature").over(running_window),
        }
    )
    return _with_decayed_sum(terms, partition_cols, half_life)


def _compute_slice_initial_states(
    smoothed_df: DataFrame, half_life: timedelta
) -> DataFrame:
    """Compute the state carried into each slice from the preceding slices.

    `excess` is the true smoothed value at time `since` minus the slice's first temperature.
    """
    window = Window.partitionBy("device_id").orderBy("time")
    preceding_window = WindowFrame.BEFORE.window(["device_id"], ["time"])
    decay = zeroifnull(_decay_factor(col("time") - col("since"), half_life))
    slice_stats = (
        smoothed_df.groupBy("device_id", SLICE_COLUMN)
        .agg(
            F.max("time").alias("time"),
            min_by("temperature", "time").alias("first"),
            max_by("smoothed", "time").alias("last"),
            F.min("temperature").alias("coldest"),
            F.max("temperature").alias("warmest"),
        )
        .withColumn("since", lag("time").over(window))
        .withColumn("added", col("last") - decay * col("first"))
    )
    return _with_decayed_sum(slice_stats, ["device_id"], half_life).select(
        "device_id",
        SLICE_COLUMN,
        "since",
        (lag("smoothed").over(window) - col("first")).alias("excess"),
        F.min("coldest").over(preceding_window).alias("coldest_before"),
        F.max("warmest").over(preceding_window).alias("warmest_before"),
    )


def _with_decayed_sum(
    df: DataFrame, partition_cols: Sequence[str], half_life: timedelta
) -> DataFrame:
    """Add `smoothed`: the cumulative sum of `added` per group, decayed to each row's `time`.

    Terms are decayed to the end of their time block, summed, and rescaled to the row's time.
    """
    block_micros = _HALF_LIVES_PER_BLOCK * to_micros(half_life)
    time, block_end = col("time"), col("era_end")
    window = Window.partitionBy(*partition_cols).orderBy(block_end, time)
    block_window = Window.partitionBy(*partition_cols, block_end).orderBy(time)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    block_gap = block_end - lag(block_end).over(window)
    carryover = lag("sum").over(window) * _decay_factor(block_gap, half_life)
    total = col("sum") + zeroifnull(first("inherited").over(running_window))
    return (
        df.withColumn("era_end", time - pmod(time, lit(block_micros)) + block_micros)
        .withColumn("weight", _decay_factor(block_end - time, half_life))
        .withColumn("sum", F.sum(col("added") * col("weight")).over(running_window))
        .withColumn("inherited", carryover)
        .withColumn("smoothed", total / col("weight"))
        .drop("era_end", "weight", "sum", "inherited")
    )


def _decay_factor(elapsed_micros: Column, half_life: timedelta) -> Column:
    return F.pow(0.5, elapsed_micros / to_micros(half_life))
