"""Find devices with correlated temperatures without materializing every candidate pair.

Sensors share a daily cycle, so a fixed fraction of all pairs collides under any gap-tolerant hash.
That is too many candidates to store. Instead, each series is stored once, in a shard of bounded
size. Shards with enough time overlap are compared in a task, where matrix products prune the pairs
below the threshold and the rest are verified exactly. Each task emits only qualifying pairs.
"""

import math
from collections.abc import Iterator
from datetime import timedelta
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    regr_intercept,
    regr_slope,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from sensorlake.functions.clock import (
    EPOCH,
    HOUR,
    interval,
    period_start,
    periods_between,
    timestamp_ntz_literal,
)
from sensorlake.operators.joins import null_safe_join
from sensorlake.operators.selection import filter_plausible_temperature
from sensorlake.operators.thinning import pre_aggregate_partitions
from sensorlake.sources.scratch import materialize_and_free

# Number of series screened against a shard at a time.
DEVICES_PER_TILE = 256
# Approximate shard size: in tiles, or in bucket means when the series are long.
TILES_PER_SHARD = 8
MEANS_PER_SHARD = 1 << 18
# Maximum columns per matrix, even when clock errors scatter the buckets.
BUCKETS_PER_PRODUCT = 1_024
# Target false negative rate in `choose_lsh_params` for a pair right at the threshold.
MISS_RATE = 0.01

# Series share a shard only if their median buckets fall in the same time range of this length.
_BUCKETS_PER_ERA = 256
# Rounding leaves a constant series with a tiny variance, which must not yield a correlation.
_MIN_SPREAD = 1e-18
# Number of time blocks in which a hashed pair can collide.
_STEPS_IN_OVERLAP = 4
# Number of sketch comparisons that cost as much as shuffling one sketch.
_COMPARISONS_PER_ROW = 32


class LshParams(NamedTuple):
    """LSH settings: the number of `signatures` per series block, each of `bits` hyperplanes."""

    bits: int
    signatures: int


class BucketSeries(NamedTuple):
    """Materialized `rows`, one per device: `buckets` indices, `means` and overall mean `level`."""

    rows: DataFrame
    bucket: timedelta


def build_bucket_series(
    readings: DataFrame | BucketSeries, bucket: timedelta = 3 * HOUR
) -> BucketSeries:
    """Aggregate readings into reusable series that the operators below accept as `readings`."""
    if isinstance(readings, BucketSeries):
        if readings.bucket != bucket:
            raise ValueError(
                f"the series have buckets of {readings.bucket}, not of {bucket}"
            )
        return readings
    bucket_index = periods_between(
        timestamp_ntz_literal(EPOCH), col("bucket_start"), bucket
    )
    series_df = (
        _compute_bucket_means(readings, bucket)
        .groupBy("device_id")
        .agg(
            sort_array(
                collect_list(struct(bucket_index.alias("bucket"), "mean"))
            ).alias("series"),
            avg("mean").alias("level"),
        )
        .selectExpr(
            "device_id", "series.bucket AS buckets", "series.mean AS means", "level"
        )
    )
    return BucketSeries(materialize_and_free(series_df), bucket)


def find_correlated_pairs(
    readings: DataFrame | BucketSeries,
    min_correlation: float = 0.95,
    min_shared: int = 72,
    bucket: timedelta = 3 * HOUR,
) -> DataFrame:
    """Return device pairs whose means have a high Pearson correlation over their shared buckets.

    Results are exact and include every qualifying pair. Disk usage and shuffle size are linear in
    the number of readings; compute is quadratic in the number of concurrently active devices.
    """
    tile_size = DEVICES_PER_TILE

    def compare_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_a, shard_b, is_same_shard in zip(*batch.columns):
                a, b = shard_a.values, shard_b.values
                for pair_indices in _find_candidate_pairs(
                    a, b, is_same_shard.as_py(), tile_size, min_correlation, min_shared
                ):
                    yield from _verify_candidate_pairs(
                        a, b, pair_indices, min_correlation, min_shared
                    )

    series = _center_series(build_bucket_series(readings, bucket).rows, min_shared)
    shards = materialize_and_free(_build_shards(series))
    # Each task of this join rereads the materialized shards, so no copies of them are written.
    shard_pairs = shards.alias("a").join(
        shards.hint("shuffle_replicate_nl").alias("b"),
        (col("a.shard") <= col("b.shard"))
        & (size(array_intersect("a.buckets", "b.buckets")) >= min_shared),
    )
    return (
        shard_pairs.selectExpr(
            "a.series AS first", "b.series AS second", "a.shard = b.shard AS same"
        )
        .mapInArrow(
            compare_shards,
            "one string, other string, shared_buckets bigint, correlation double",
        )
        .select(
            least("one", "other").alias("device_a"),
            greatest("one", "other").alias("device_b"),
            "shared_buckets",
            "correlation",
        )
    )


def impute_from_correlated_devices(
    readings: DataFrame | BucketSeries, pairs: DataFrame, bucket: timedelta = 3 * HOUR
) -> DataFrame:
    """Impute each device's missing bucket means where its most correlated device has data.

    `stand_in` is the donor: the device's best match in `pairs`, from `find_correlated_pairs`.
    A linear regression over their shared buckets maps the donor's mean to the `estimate`, which
    removes any offset. `silent_for` counts the buckets since the device last had data, so that
    consumers can distinguish a temporary gap from a retired device.
    """
    series = build_bucket_series(readings, bucket).rows.select(
        "device_id", "buckets", "means"
    )
    donor_series = series.toDF("stand_in", "their_buckets", "their_means")
    device_points = (
        "zip_with(buckets, means, (n, mean) -> (n, mean, double(null) AS other))"
    )
    donor_points = "zip_with(their_buckets, their_means, (n, other) -> (n, double(null) AS mean, other))"
    # Join series as arrays. The last join partitions by device, so exploded rows need no shuffle.
    aligned_df = (
        null_safe_join(_find_most_correlated_devices(pairs), donor_series, ["stand_in"])
        .join(series, "device_id")
        .where(
            array_max(array_except("their_buckets", "buckets")) > array_min("buckets")
        )
        .selectExpr(
            "device_id", "stand_in", f"inline(concat({device_points}, {donor_points}))"
        )
        .groupBy("device_id", "stand_in", "n")
        .agg(F.max("mean").alias("mean"), F.max("other").alias("their_mean"))
        .where("their_mean IS NOT NULL")
    )
    device_window = Window.partitionBy("device_id")
    slope = regr_slope("mean", "their_mean").over(device_window)
    intercept = regr_intercept("mean", "their_mean").over(device_window)
    bucket_index = col("n")
    last_observed = F.max(when(isnotnull("mean"), bucket_index)).over(
        device_window.orderBy(bucket_index)
    )
    return aligned_df.select(
        "device_id",
        (timestamp_ntz_literal(EPOCH) + bucket_index * interval(bucket)).alias(
            "bucket_start"
        ),
        "stand_in",
        (intercept + slope * col("their_mean")).alias("estimate"),
        (bucket_index - last_observed).alias("silent_for"),
    ).where("silent_for > 0")


def choose_lsh_params(
    devices: int, cosine: float, baseline_cosines: ArrayLike = 0.0
) -> LshParams:
    """Return the cheapest LSH parameters that meet `MISS_RATE` at the given cosine similarity.

    More bits give fewer collisions but need more signatures. The collision rate is estimated from
    the `baseline_cosines` of random pairs: devices sharing a daily cycle take more bits to separate.
    """

    def collision_probability(cosines: ArrayLike, bits: int) -> float:
        return np.mean(
            (1 - np.arccos(np.clip(cosines, -0.999, 0.999)) / math.pi) ** bits
        )

    def build_params(bits: int) -> LshParams:
        trials = math.log(MISS_RATE) / math.log1p(-collision_probability(cosine, bits))
        return LshParams(bits, math.ceil(trials / _STEPS_IN_OVERLAP))

    def estimate_cost(params: LshParams) -> float:
        expected_collisions = devices * collision_probability(
            baseline_cosines, params.bits
        )
        return params.signatures * (1 + expected_collisions / _COMPARISONS_PER_ROW)

    return min(map(build_params, range(8, 64)), key=estimate_cost)


def _compute_bucket_means(readings: DataFrame, bucket: timedelta) -> DataFrame:
    """Average plausible temperatures into at most one row per device and time bucket."""
    return (
        filter_plausible_temperature(readings)
        .groupBy("device_id", period_start("event_ts", bucket).alias("bucket_start"))
        .agg(avg("temperature").alias("mean"))
    )


def _center_series(series: DataFrame, min_buckets: int) -> DataFrame:
    """Mean-center each series, dropping those with fewer than `min_buckets` buckets."""
    offsets = transform("means", lambda mean: mean - col("level"))
    return series.where(size("buckets") >= min_buckets).select(
        "device_id", "buckets", offsets.alias("offsets")
    )


def _find_most_correlated_devices(pairs: DataFrame) -> DataFrame:
    """Return each device's most correlated match as `stand_in`, breaking ties by highest id.

    Spark sorts all rows to take the max of a struct, so each partition is pre-aggregated first.
    """

    def keep_best_matches(candidates: pa.Table) -> pa.Table:
        ranked = candidates.sort_by(
            [("correlation", "descending"), ("stand_in", "descending")]
        )
        device_codes = (
            ranked["device_id"].combine_chunks().dictionary_encode("encode").indices
        )
        return ranked.take(np.unique(device_codes, return_index=True)[1])

    symmetric_pairs = array(
        struct(col("device_a").alias("device_id"), col("device_b").alias("stand_in")),
        struct(col("device_b").alias("device_id"), col("device_a").alias("stand_in")),
    )
    return (
        pre_aggregate_partitions(
            pairs.select(inline(symmetric_pairs), "correlation"), keep_best_matches
        )
        .groupBy("device_id")
        .agg(F.max(struct("correlation", "stand_in")).stand_in.alias("stand_in"))
    )


def _build_shards(series: DataFrame) -> DataFrame:
    """Group non-constant `series` into one row per `shard`, with the union of their `buckets`."""
    median_bucket = get("buckets", expr("int(size(buckets) / 2)"))
    sum_squares = aggregate(
        "offsets", lit(0.0), lambda acc, offset: acc + offset * offset
    )
    series_with_era = series.where(sum_squares >= _MIN_SPREAD).withColumn(
        "era", floor(median_bucket / _BUCKETS_PER_ERA)
    )
    required_shards = greatest(
        count("*") / (DEVICES_PER_TILE * TILES_PER_SHARD),
        F.sum(size("buckets")) / MEANS_PER_SHARD,
    )
    shard_counts = series_with_era.groupBy("era").agg(
        ceil(required_shards).alias("shards")
    )
    shard_index = pmod(xxhash64("device_id"), col("shards"))
    return (
        series_with_era.join(broadcast(shard_counts), "era")
        .groupBy(struct("era", shard_index.alias("number")).alias("shard"))
        .agg(collect_list(struct(*series.columns)).alias("series"))
        .withColumn("buckets", array_distinct(flatten("series.buckets")))
    )


def _find_candidate_pairs(
    a: pa.Array,
    b: pa.Array,
    is_same_shard: bool,
    tile_size: int,
    min_correlation: float,
    min_shared: int,
) -> Iterator[np.ndarray]:
    """Yield the indices into both shards of the candidate pairs, one tile of `a` at a time.

    The sums are single precision, so the filter allows for worst-case rounding error in each.
    """
    buckets = (shard.field("buckets").flatten().unique() for shard in (a, b))
    shared_buckets = np.intersect1d(*buckets, assume_unique=True)
    sums = np.zeros((6, len(a), len(b)), np.float32)
    for chunk in np.array_split(
        shared_buckets, len(shared_buckets) // BUCKETS_PER_PRODUCT + 1
    ):
        (x, has_x), (y, has_y) = _normalize_series(a, chunk), _normalize_series(
            b, chunk
        )
        factors = [
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        ]
        for total, (left, right) in zip(sums, factors):
            total += left @ right.T
    for start in range(0, len(a), tile_size):
        tile_sums = sums[:, start : start + tile_size]
        is_candidate = (tile_sums[0] >= min_shared) & _may_reach_correlation(
            min_correlation, tile_sums
        )
        idx_a, idx_b = np.divmod(np.flatnonzero(is_candidate) + start * len(b), len(b))
        yield np.array([idx_a, idx_b])[:, (idx_a < idx_b) | (not is_same_shard)]


def _normalize_series(
    series: pa.Array, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Scale each full series to unit norm and return its values and presence mask in `buckets`."""
    row_indices = np.repeat(
        np.arange(len(series)), series.field("buckets").value_lengths()
    )
    series_buckets, offsets = (
        series.field(name).flatten().to_numpy() for name in ("buckets", "offsets")
    )
    scaled = offsets / np.sqrt(np.bincount(row_indices, offsets * offsets))[row_indices]
    in_buckets = np.isin(series_buckets, buckets)
    cells = row_indices[in_buckets], np.searchsorted(
        buckets, series_buckets[in_buckets]
    )
    values, present = np.zeros((2, len(series), len(buckets)), np.float32)
    values[cells], present[cells] = scaled[in_buckets], 1
    return values, present


def _may_reach_correlation(correlation: float, sums: np.ndarray) -> np.ndarray:
    """Flag pairs of unit-norm series that may reach `correlation`, given shared-bucket sums."""
    shared_counts, x, y, xx, yy, xy = sums
    error_bound = 4 * (float(shared_counts.max()) + 2) * float(np.finfo(np.float32).eps)
    inverse_counts = 1 / np.maximum(shared_counts, 1)
    mean_x = x * inverse_counts
    margin = math.copysign(error_bound, correlation)
    sum_squares_x = np.maximum(xx - x * mean_x - margin, 0)
    sum_squares_y = np.maximum(yy - y * y * inverse_counts - margin, 0)
    return xy - y * mean_x + error_bound >= correlation * np.sqrt(
        sum_squares_x * sum_squares_y
    )


def _verify_candidate_pairs(
    a: pa.Array,
    b: pa.Array,
    places: np.ndarray,
    min_correlation: float,
    min_shared: int,
) -> Iterator[pa.RecordBatch]:
    """Check the pairs indexed by `places` in shard-sized batches and yield those that qualify."""
    max_length = max(np.max(shard.field("buckets").value_lengths()) for shard in (a, b))
    batch_size = math.ceil(MEANS_PER_SHARD / max_length)
    for start in range(0, places.shape[1], batch_size):
        idx_a, idx_b = places[:, start : start + batch_size]
        (ids_a, *series_a), (ids_b, *series_b) = (
            a.take(idx_a).flatten(),
            b.take(idx_b).flatten(),
        )
        shared_counts, correlation = _compute_correlations(
            *series_a, *series_b
        ).flatten()
        qualifies = (np.array(shared_counts) >= min_shared) & (
            np.array(correlation) >= min_correlation
        )
        names = ["one", "other", "shared_buckets", "correlation"]
        yield pa.record_batch([ids_a, ids_b, shared_counts, correlation], names).filter(
            qualifies
        )


def _compute_correlations(
    buckets_a: pa.Array, offsets_a: pa.Array, buckets_b: pa.Array, offsets_b: pa.Array
) -> pa.Array:
    """Return each pair's shared bucket count and correlation over them (null if undefined)."""
    keys = [
        (np.repeat(np.arange(len(buckets)), buckets.value_lengths()) << 40)
        + buckets.flatten().to_numpy()
        for buckets in (buckets_a, buckets_b)
    ]
    shared_keys, idx_a, idx_b = np.intersect1d(
        *keys, assume_unique=True, return_indices=True
    )
    pair_idx = (shared_keys + (1 << 39)) >> 40
    counts = np.bincount(pair_idx, minlength=len(buckets_a))

    def sum_by_pair(values: np.ndarray) -> np.ndarray:
        return np.bincount(pair_idx, values, len(counts))

    x = offsets_a.flatten().to_numpy()[idx_a]
    y = offsets_b.flatten().to_numpy()[idx_b]
    x = x - sum_by_pair(x)[pair_idx] / counts[pair_idx]
    y = y - sum_by_pair(y)[pair_idx] / counts[pair_idx]
    sum_squares = np.array([sum_by_pair(x * x), sum_by_pair(y * y)])
    is_constant = sum_squares.min(axis=0) < _MIN_SPREAD
    correlation = sum_by_pair(x * y) / np.sqrt(
        np.where(is_constant, 1.0, sum_squares.prod(axis=0))
    )
    values = [counts, pa.array(np.minimum(correlation, 1.0), mask=is_constant)]
    return pa.StructArray.from_arrays(values, ["shared_buckets", "correlation"])
