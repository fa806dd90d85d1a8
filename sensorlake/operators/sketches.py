"""Approximate aggregations and sampling that use bounded memory regardless of group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    pmod,
    sequence,
    shiftright,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from sensorlake.functions.clock import event_day
from sensorlake.functions.measures import is_finite
from sensorlake.operators.joins import null_safe_join, apply_bloom_filter
from sensorlake.schema import READING_KEY, READING
from sensorlake.sources.scratch import materialize

# A theta sketch of 2**14 hashes is exact up to that count and has a 0.8% standard error beyond.
_LOG_SKETCH_SIZE = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# Sampling buckets rows into 2**10 hash ranges.
_LOG_RANGES = 10


def distinct_by_day(readings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct devices and readings, per day and overall (null day).

    The overall row merges the daily sketches. Estimates depend only on the set of values,
    so replays and row order don't affect them.
    """
    sketch_keys = {
        "approx_devices": ["device_id"],
        "approx_distinct_readings": READING_KEY,
    }
    daily = (
        readings.dropna(subset=list(READING_KEY))
        .groupBy(event_day())
        .agg(
            F.count("*").alias("readings"),
            *(
                theta_sketch_agg(xxhash64(*columns), _LOG_SKETCH_SIZE).alias(name)
                for name, columns in sketch_keys.items()
            ),
        )
    )
    overall = daily.agg(
        zeroifnull(F.sum("readings")).alias("readings"),
        *(theta_union_agg(name, _LOG_SKETCH_SIZE).alias(name) for name in sketch_keys),
    )
    return daily.unionByName(overall, allowMissingColumns=True).withColumns(
        {name: theta_sketch_estimate(name) for name in sketch_keys}
    )


def temperature_quantiles(
    readings: DataFrame, percents: Sequence[int] = (5, 50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of each device's finite temperatures, as `p05`, `p50` and so on."""
    probabilities = [percent / 100 for percent in percents]
    quantiles = percentile_approx("temperature", probabilities, _QUANTILE_ACCURACY)
    return (
        readings.where(isnotnull("device_id") & is_finite("temperature"))
        .groupBy("device_id")
        .agg(
            F.count("*").alias("readings"),
            *(
                quantiles[index].alias(f"p{percent:02d}")
                for index, percent in enumerate(percents)
            ),
        )
    )


def sample_per_device(readings: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample each device's rows uniformly, independent of row order, and add `device_rows`.

    A device's rows are logically ordered by a hash of their values and `size` indices are sampled,
    so every duplicate of a row is equally likely. Row counts per hash range identify the ranges
    containing those indices. A Bloom filter on those few ranges then drops the other rows during
    the scan, so only the remainder is shuffled and sorted.
    """
    values = struct(*READING)
    hashed = readings.select("device_id", values.alias("row"))
    hashed = hashed.withColumn("hash", _exact_hash("row", seed))
    hashed = hashed.withColumn("range", shiftright("hash", 64 - _LOG_RANGES))

    def filter_sampled_groups(
        groups: DataFrame, key: list[str], order: str
    ) -> DataFrame:
        """Keep groups containing a sampled index, making `places` relative to the group start."""
        count = col("count")
        offset = F.sum(count).over(Window.partitionBy(*key).orderBy(order)) - count
        relative_indices = transform("places", lambda index: index - col("before"))
        group_indices = F.filter(
            relative_indices, lambda index: (index >= 0) & (index < count)
        )
        indexed = groups.withColumn("before", offset).withColumn(
            "places", group_indices
        )
        return indexed.where("size(places) > 0")

    range_counts = materialize(hashed.groupBy("device_id", "range").count())
    device_counts = range_counts.groupBy("device_id").agg(
        F.sum("count").alias("device_rows")
    )
    candidates = null_safe_join(
        range_counts,
        device_counts.withColumn("places", _sample_indices(size, seed)),
        ["device_id"],
    )
    sampled_ranges = materialize(
        filter_sampled_groups(candidates, ["device_id"], "range").drop("count")
    )
    first_row = first(struct("row", "device_rows", "places")).alias("any")
    range_key = ["device_id", "range"]
    hash_counts = (
        null_safe_join(
            apply_bloom_filter(hashed, sampled_ranges, range_key),
            sampled_ranges,
            range_key,
        )
        .groupBy(*range_key, "hash")
        .agg(F.count("*").alias("count"), first_row)
        .select("*", "any.*")
    )
    sampled_rows = filter_sampled_groups(hash_counts, range_key, "hash")
    return sampled_rows.withColumn("place", explode("places")).select(
        "row.*", "device_rows"
    )


def _exact_hash(struct_column: str, seed: int) -> Column:
    """Hash a reading, including the null positions and signs of zeros that Spark's hash ignores."""
    fields = {name: col(struct_column)[name] for name in READING}
    doubles = (fields[name] for name, dtype in READING.items() if dtype == "double")
    signed_zeros = (when(value == 0, value.cast("string")) for value in doubles)
    return xxhash64(
        struct_column, *map(isnull, fields.values()), *signed_zeros, lit(seed)
    )


def _sample_indices(size: int, seed: int) -> Column:
    """Sample up to `size` distinct indices below `device_rows` using Floyd's algorithm."""

    def append_index(acc: Column, upper_bound: Column) -> Column:
        index = pmod(xxhash64("device_id", upper_bound, lit(seed)), upper_bound + 1)
        is_duplicate = array_contains(acc, index)
        return array_append(acc, when(is_duplicate, upper_bound).otherwise(index))

    row_count = col("device_rows")
    upper_bounds = sequence(greatest(row_count - size, lit(0)), row_count - 1)
    return aggregate(upper_bounds, array().cast("array<bigint>"), append_index)
