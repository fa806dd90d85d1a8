"""Compare results that cannot be expressed in SQL with brute-force Python implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, rand, window

from sensorlake.operators import correlation, robust, sketches, smoothing, trends
from sensorlake.plans import reports
from sensorlake.sources.datasets import READINGS
from tests.builders import START, at, make_df
from tests.compare import assert_same_rows


@pytest.fixture(params=["awkward_dir", "fleet_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_finite_by_device(spark, data_dir, timed=True):
    groups = defaultdict(list)
    for row in READINGS.read(spark, data_dir).collect():
        has_required_keys = row.device_id is not None and (
            row.event_ts is not None or not timed
        )
        if (
            has_required_keys
            and row.temperature is not None
            and math.isfinite(row.temperature)
        ):
            groups[row.device_id].append((row.event_ts, row.temperature))
    return groups


def smoothed_in_python(device, readings):
    previous_ts = smoothed = None
    for event_ts, temperature in dict(sorted(readings)).items():
        weight = (
            0.5 ** ((event_ts - previous_ts).total_seconds() / 3600)
            if previous_ts
            else 0
        )
        smoothed = weight * (smoothed or 0) + (1 - weight) * temperature
        previous_ts = event_ts
        yield device, event_ts, temperature, smoothed


def test_smoothing_matches_ewma_recurrence(spark, data_dir, tiny_slices):
    groups = collect_finite_by_device(spark, data_dir).items()
    expected = [row for group in groups for row in smoothed_in_python(*group)]
    assert_same_rows(reports.smooth_temperature(spark, data_dir), expected)


def test_smoothing_retains_extreme_outlier_contribution_for_weeks(spark, tiny_slices):
    readings = [(at(hours=7 * n), 1e200 if n == 1 else 20.0) for n in range(200)]
    readings_df = make_df(spark, [("a", *reading, None, None) for reading in readings])
    assert_same_rows(
        smoothing.smooth_temperature(readings_df), smoothed_in_python("a", readings)
    )


def test_clipped_means_match_iterative_sigma_clipping(spark, data_dir):
    expected = []
    for device, readings in collect_finite_by_device(
        spark, data_dir, timed=False
    ).items():
        inliers = np.array([temperature for _, temperature in readings])
        passes = 0
        while (
            np.ptp(inliers)
            and (
                is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
            ).any()
        ):
            inliers, passes = inliers[~is_outlier], passes + 1
        expected.append(
            (device, len(readings), len(inliers), passes, float(inliers.mean()))
        )
    assert max(row[3] for row in expected) > 1
    assert_same_rows(reports.clipped_mean_by_device(spark, data_dir), expected)


def test_outlier_whose_square_overflows_is_clipped_at_any_group_size(spark):
    outliers_by_count = {1_000: 1e200, 21_000: 1e200, 50: -1.7e308}
    rows = [
        (str(count), None, value, None, None)
        for count, outlier in outliers_by_count.items()
        for value in (*np.linspace(19, 21, count).tolist(), outlier)
    ]
    expected = [(str(count), count + 1, count, 1, 20.0) for count in outliers_by_count]
    assert_same_rows(robust.compute_sigma_clipped_means(make_df(spark, rows)), expected)


def test_clipping_preserves_precision_after_extreme_outlier(spark):
    temperatures = {
        "a": [20.0, 20.2] * 20 + [25.0, 1e100],
        "b": [0.1] * 30 + [9.0, 9.1],
    }
    rows = [
        (device, None, value, None, None)
        for device, values in temperatures.items()
        for value in values
    ]
    assert_same_rows(
        robust.compute_sigma_clipped_means(make_df(spark, rows)),
        [("a", 42, 40, 2, 20.1), ("b", 32, 30, 1, 0.1)],
    )


def shifts_in_python(daily_means, depth=1):
    def compute_split_cost(split):
        segments = (
            [mean for _, mean in segment]
            for segment in (daily_means[:split], daily_means[split:])
        )
        return sum(len(segment) * statistics.pvariance(segment) for segment in segments)

    if len(daily_means) >= 6:
        split = min(range(3, len(daily_means) - 2), key=compute_split_cost)
        mean_before = statistics.mean(mean for _, mean in daily_means[:split])
        mean_after = statistics.mean(mean for _, mean in daily_means[split:])
        if abs(mean_after - mean_before) > 2:
            yield daily_means[split][0], depth, mean_before, mean_after
            yield from shifts_in_python(daily_means[:split], depth + 1)
            yield from shifts_in_python(daily_means[split:], depth + 1)


def test_level_shifts_match_brute_force_binary_segmentation(spark, data_dir):
    expected = []
    for device, readings in collect_finite_by_device(spark, data_dir).items():
        by_day = defaultdict(list)
        for event_ts, temperature in readings:
            if 15 <= temperature <= 35:
                by_day[event_ts.date()].append(temperature)
        daily_means = [
            (day, statistics.mean(values))
            for day, values in by_day.items()
            if len(values) >= 10
        ]
        expected += [
            (device, *shift) for shift in shifts_in_python(sorted(daily_means))
        ]
    assert_same_rows(reports.level_shifts(spark, data_dir), expected)


def test_level_shifts_recurse_and_break_ties_by_earliest_split(spark):
    levels = [20.1] * 3 + [26.1] * 3 + [20.1] * 3
    rows = [
        ("a", at(days=2 * n), level, None, None) for n, level in enumerate(levels)
    ] * 10
    assert_same_rows(
        trends.level_shifts(make_df(spark, rows)),
        [
            ("a", at(days=6).date(), 1, 20.1, 23.1),
            ("a", at(days=12).date(), 2, 26.1, 20.1),
        ],
    )


@pytest.mark.parametrize("count, decimals", [(601, 6), (602, 6), (700, 0)])
def test_median_slope_search_matches_pairwise_enumeration(count, decimals):
    rng = np.random.default_rng(count)
    days = np.sort(rng.choice(3_000, count, replace=False)) + 20_000
    means = np.round(
        20 + decimals * (days - 20_000) / 6_000 + rng.normal(size=count), decimals
    )
    pairs = combinations(zip(days, means), 2)
    expected = statistics.median((y2 - y1) / (x2 - x1) for (x1, y1), (x2, y2) in pairs)
    assert count > trends.MAX_DAYS_TO_LIST_SLOPES
    assert trends.median_slope(days, means) == pytest.approx(expected, abs=1e-13)


def correlated_in_pandas(readings_df):
    readings_pdf = (
        readings_df.where("temperature BETWEEN 15 AND 35").toArrow().to_pandas()
    )
    means_pdf = readings_pdf.pivot_table(
        "temperature", readings_pdf.event_ts.dt.floor("3h"), "device_id"
    ).round(11)
    correlations = means_pdf.corr(min_periods=72)
    present = means_pdf.notna().astype(int)
    overlap_counts = present.T @ present
    return {
        (a, b): (int(overlap_counts.at[a, b]), float(value))
        for (a, b), value in correlations.stack().items()
        if a < b and value >= 0.95
    }


def assert_finds_the_correlated_pairs(result_df, readings_df):
    expected = correlated_in_pandas(readings_df)
    actual = result_df.collect()
    assert len(actual) == len({row[:2] for row in actual}) >= 0.9 * len(expected) > 0
    assert_same_rows(actual, [(*row[:2], *expected[row[:2]]) for row in actual])


@pytest.mark.parametrize("tile", [correlation.DEVICES_PER_TILE, 3])
def test_finds_correlated_pairs_in_fleet_dataset(spark, fleet_dir, monkeypatch, tile):
    monkeypatch.setattr(correlation, "DEVICES_PER_TILE", tile)
    result_df = reports.correlated_device_pairs(spark, fleet_dir)
    assert_finds_the_correlated_pairs(result_df, READINGS.read(spark, fleet_dir))


def test_finds_correlated_pairs_with_near_duplicates_gaps_and_constant_series(
    spark, monkeypatch
):
    monkeypatch.setattr(correlation, "DEVICES_PER_TILE", 8)
    rng = random.Random(0)
    site_temperatures = [
        [rng.uniform(18, 30) for _ in range(100)] for _ in range(300)
    ] + [[21.3] * 100]
    rows = [
        (
            f"d{device}",
            at(hours=3 * bucket),
            value + rng.gauss(0, 0.5) * (site < 300),
            None,
            None,
        )
        for device, site in enumerate([*range(301), *range(301), *[0] * 20])
        for bucket, value in enumerate(site_temperatures[site])
        if rng.random() < 0.9
    ]
    edge_case_keys = [(None, START), ("d1", None), ("d1", at(days=-20_200))]
    rows += [(*key, 20.0, None, None) for key in edge_case_keys]
    assert correlation.choose_lsh_params(622, 0.85).bits > 0
    readings_df = make_df(spark, rows)
    assert_finds_the_correlated_pairs(
        correlation.find_correlated_pairs(readings_df), readings_df
    )


def make_readings_df(spark, values):
    """Build readings from a matrix with one row per device and one column per 3-hour bucket."""
    device, bucket = np.indices(values.shape).reshape(2, -1)
    table = pa.table([device, bucket, values.ravel()], ["n", "bucket", "mean"])
    return spark.createDataFrame(table).selectExpr(
        "format_string('%05d', n) AS device_id",
        "TIMESTAMP_NTZ '2025-03-01' + INTERVAL 3 HOURS * bucket AS event_ts",
        "mean AS temperature",
    )


@pytest.mark.parametrize("buckets", [112, 1_500])
def test_finds_pairs_correlated_only_by_low_frequency_trend(spark, buckets):
    rng = np.random.default_rng(0)
    seasonality = 6 * np.sin(
        np.linspace(0, 3, buckets) + rng.uniform(0, math.tau, (100, 1))
    )
    readings_df = make_readings_df(
        spark, 25 + seasonality + rng.normal(0, 0.6, seasonality.shape)
    )
    assert_finds_the_correlated_pairs(
        correlation.find_correlated_pairs(readings_df), readings_df
    )


@pytest.mark.parametrize("devices", [400, 12_000])
def test_finds_pairs_with_minimum_overlap_at_any_fleet_size(spark, devices):
    """Check recall on 200 pairs that overlap in 72 of 112 buckets, half with contiguous gaps."""
    rng = np.random.default_rng(devices)
    values = rng.normal(25, 2, (devices, 112))
    values[1:400:2] = values[:400:2] + rng.normal(0, 0.45, (200, 112))
    for pair in range(200):
        order = rng.permutation(112) if pair % 2 else np.arange(112)
        values[2 * pair, order[:20]] = values[2 * pair + 1, order[-20:]] = math.nan
    actual = correlation.find_correlated_pairs(
        make_readings_df(spark, values)
    ).collect()
    assert all(int(a) + 1 == int(b) and overlap == 72 for a, b, overlap, _ in actual)
    counts_by_gap_type = Counter(int(row.device_a) // 2 % 2 for row in actual)
    assert counts_by_gap_type[0] >= 90 and counts_by_gap_type[1] >= 90


def test_imputation_fills_only_gaps_and_corrects_for_donor_offset(spark):
    rng = random.Random(0)
    temperatures = {at(hours=3 * bucket): rng.uniform(18, 28) for bucket in range(160)}
    gap = list(temperatures)[40:120]
    rows = [("", event_ts, value) for event_ts, value in temperatures.items()]
    rows += [
        ("a", event_ts, 1.1 * value + 2)
        for event_ts, value in temperatures.items()
        if event_ts not in gap
    ]
    rows += [
        ("unrelated", event_ts, rng.uniform(18, 28))
        for event_ts in list(temperatures)[:90]
    ]
    rows += [("a", gap[0], math.nan), ("", at(days=4_000), 20.0), (None, None, 20.0)]
    readings_df = make_df(spark, [(*row, None, None) for row in rows])
    assert_same_rows(
        correlation.impute_from_correlated_devices(
            readings_df, correlation.find_correlated_pairs(readings_df)
        ),
        [
            ("a", event_ts, "", 1.1 * temperatures[event_ts] + 2, n)
            for n, event_ts in enumerate(gap, 1)
        ]
        + [("a", at(days=4_000), "", 24.0, 32_000 - 159)],
    )


def test_imputed_values_approximate_held_out_means(spark, fleet_dir):
    readings_df = READINGS.read(spark, fleet_dir).where("temperature BETWEEN 15 AND 35")
    is_held_out = expr("pmod(xxhash64(device_id, date(event_ts)), 14) = 0")
    train_df = readings_df.where(~is_held_out)
    imputed_df = correlation.impute_from_correlated_devices(
        train_df, correlation.find_correlated_pairs(train_df)
    )
    bucket_start = window("event_ts", "3 hours").start.alias("bucket_start")
    expected_df = (
        readings_df.where(is_held_out)
        .groupBy("device_id", bucket_start)
        .avg("temperature")
    )
    joined_rows = imputed_df.join(expected_df, ["device_id", "bucket_start"]).collect()
    assert len(joined_rows) > 50
    assert statistics.mean(abs(row.estimate - row[-1]) for row in joined_rows) < 0.7


def test_lsh_signature_count_grows_sublinearly_with_fleet_size():
    small, large = (
        correlation.choose_lsh_params(devices, 0.92) for devices in (10**5, 10**8)
    )
    assert large.bits > small.bits
    assert large.signatures < 10 * small.signatures


def test_higher_baseline_correlation_produces_longer_lsh_signatures():
    uncorrelated, correlated = (
        correlation.choose_lsh_params(10**7, 0.92, baseline) for baseline in (0.0, 0.6)
    )
    assert correlated.bits > 1.5 * uncorrelated.bits


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    readings_df = spark.range(300_000).selectExpr(
        "if(id = 0, '', string(id % 90001)) AS device_id",
        "TIMESTAMP_NTZ '2025-03-09' + INTERVAL 1 DAY * (id DIV 150000) AS event_ts",
        "nullif(id, 1) AS record_id",
    )
    baseline = {
        row[0]: row[1:] for row in sketches.distinct_by_day(readings_df).collect()
    }
    for day, count in (
        (START.date(), 149_999),
        (at(days=1).date(), 150_000),
        (None, 299_999),
    ):
        assert baseline[day] == (
            count,
            pytest.approx(90_001, rel=0.05),
            pytest.approx(count, rel=0.05),
        )
    result_df = sketches.distinct_by_day(readings_df.union(readings_df).repartition(5))
    expected = [
        (day, 2 * count, *estimates) for day, (count, *estimates) in baseline.items()
    ]
    assert_same_rows(result_df, expected)


def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    keys_by_day = defaultdict(list)
    for device, event_ts, _, _, record_id in READINGS.read(
        spark, awkward_dir
    ).collect():
        if None not in (device, event_ts, record_id):
            for day in (event_ts.date(), None):
                keys_by_day[day].append((device, event_ts, record_id))
    expected = [
        (day, len(keys), len({key[0] for key in keys}), len(set(keys)))
        for day, keys in keys_by_day.items()
    ]
    assert_same_rows(reports.approx_distinct_by_day(spark, awkward_dir), expected)


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = collect_finite_by_device(spark, data_dir, timed=False)
    actual = reports.approx_temperature_quantiles(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for device, reading_count, *quantiles in actual:
        values = np.array([temperature for _, temperature in groups[device]])
        assert reading_count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.05, 0.5, 0.95, 0.99), quantiles):
            assert quantile in values
            assert (
                (values < quantile).mean() - 0.01
                <= probability
                <= (values <= quantile).mean() + 0.01
            )


def test_sample_is_subset_of_input_and_independent_of_row_order(spark, data_dir):
    def count_occurrences(rows):
        return Counter(repr(tuple(row[:5])) for row in rows)

    readings_df = READINGS.read(spark, data_dir)
    sample = reports.sample_readings_per_device(spark, data_dir).collect()
    counts_by_device = Counter(row.device_id for row in readings_df.collect())
    assert Counter((row.device_id, row.device_rows) for row in sample) == {
        (device, count): min(count, 20) for device, count in counts_by_device.items()
    }
    assert count_occurrences(sample) <= count_occurrences(readings_df.collect())
    assert_same_rows(sketches.sample_per_device(readings_df.orderBy(rand(1))), sample)


def test_sampling_is_uniform_with_duplicate_rows(spark):
    record_ids = [0] * 60 + [1] * 10 + list(range(2, 32))
    rows = [
        (f"d{device}", START, 20.0, 50.0, n)
        for device in range(300)
        for n in record_ids
    ]
    sample = sketches.sample_per_device(make_df(spark, rows)).collect()
    sample_counts = Counter(min(row.record_id, 2) for row in sample)
    assert [sample_counts[n] / len(sample) for n in range(3)] == pytest.approx(
        [0.6, 0.1, 0.3], abs=0.02
    )


def test_preview_returns_ten_stored_rows(spark, awkward_dir):
    preview = Counter(map(repr, reports.preview_readings(spark, awkward_dir).collect()))
    assert preview.total() == 10
    assert preview <= Counter(map(repr, READINGS.read(spark, awkward_dir).collect()))
