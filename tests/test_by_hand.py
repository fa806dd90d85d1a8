"""Boundary tests with hand-computed results for jobs that are also checked against reference SQL."""

import math

import pytest

from sensorlake.operators import (
    batteries,
    delays,
    fleet,
    moisture,
    publishing,
    quality,
    robust,
    series,
    summaries,
    trends,
)
from sensorlake.operators.parsing import parse_valid_readings
from sensorlake.schema import MESSAGE, SAMPLE
from sensorlake.sources.checkpoints import BatchId
from sensorlake.streaming import alerts, devices, windows
from tests.builders import START, at, make_df, make_log_df, payload, encode_reading
from tests.compare import assert_same_rows

SECOND, MINUTE = 1_000_000, 60_000_000


def temperatures(spark, *points):
    """Build a single device's readings from (minutes after `START`, temperature) pairs."""
    return make_df(
        spark, [("a", at(minutes=minute), value, 50.0, 0) for minute, value in points]
    )


def make_timed_log_df(spark, *messages):
    """Build a message log DataFrame from (arrival time, payload) pairs."""
    return make_df(
        spark, [(offset, *message) for offset, message in enumerate(messages)], MESSAGE
    )


def aggregate_batches(workspace, aggregation, *batches):
    """Apply the micro-batches to a streaming aggregate and return its result."""
    aggregate = workspace.aggregate(aggregation, "figures")
    for batch_number, batch_df in enumerate(batches):
        aggregate.add(batch_df, BatchId("writer", batch_number))
    return aggregate.read()


def test_rolling_window_includes_both_bounds_and_tied_timestamps(spark):
    readings = temperatures(
        spark, (0, 30.0), (60, 20.0), (60, 22.0), (61, 24.0), (61, math.nan)
    )
    assert_same_rows(
        series.rolling_temperature(readings).drop("device_id"),
        [
            (at(), 1, 30.0, 30.0),
            (at(hours=1), 3, 24.0, 30.0),
            (at(minutes=61), 3, 22.0, 24.0),
        ],
    )


def test_outliers_exceed_modified_z_score_threshold(spark):
    """With median 20 and MAD 1, the score threshold of 3.5 is 5.19 degrees from the median."""
    readings = temperatures(
        spark, *enumerate([14.9, 19.0, 19.5, 20.0, 21.0, 21.0, 25.2])
    )
    outliers = robust.find_temperature_outliers(readings)
    assert_same_rows(outliers.select("temperature", "score"), [(25.2, 3.5074)])


def test_resampling_interpolates_gaps_of_at_most_two_hours(spark):
    readings = temperatures(spark, (0, 20.0), (120, 28.0), (241, 20.0), (261, 30.0))
    first_gap_rows = [(at(minutes=15 * n), 20.0 + n, n not in (0, 8)) for n in range(9)]
    grid = series.resample_to_grid(readings).drop("device_id")
    assert_same_rows(grid, [*first_gap_rows, (at(minutes=255), 27.0, True)])


def test_time_weighted_mean_caps_duration_at_one_hour_and_splits_at_midnight(spark):
    readings = temperatures(spark, (-30, 20.0), (15, 30.0), (600, 25.0))
    assert_same_rows(
        series.time_weighted_daily_mean(readings).drop("device_id"),
        [
            (at(days=-1).date(), 30 * MINUTE, 20.0),
            (START.date(), 135 * MINUTE, 3600 / 135),
        ],
    )


def test_dew_point_margin_is_near_zero_at_saturation_and_ignores_sentinel_values(spark):
    rows = [("a", 20.0, 98.0), ("a", 20.0, 50.0), ("cold", -5.0, 100.0)]
    rows += [
        ("a", 20.0, 0.0),
        ("a", 0.0, 99.0),
        ("a", 20.0, 255.0),
        ("a", -999.0, 50.0),
    ]
    result = moisture.compute_daily_dew_points(
        make_df(spark, [(device, START, *measures, 0) for device, *measures in rows])
    )
    assert {
        row.device_id: (row.readings, row.min_margin) for row in result.collect()
    } == {
        "a": (2, pytest.approx(0.33, abs=0.01)),
        "cold": (1, pytest.approx(0, abs=1e-9)),
    }


def test_battery_forecast_uses_drain_rate_since_last_swap(spark):
    levels = {0: "40", 1: "50", 2: "60.5", 3: "58.5", 4: "56.5", 5: "101"}
    log = make_timed_log_df(
        spark,
        *((at(days=day), payload(battery=level)) for day, level in levels.items()),
    )
    forecast = batteries.forecast_battery_life(parse_valid_readings(log, ["battery"]))
    assert_same_rows(forecast, [("sensor_1", at(days=4), 56.5, 1, 2.0, 28.25)])


def test_event_time_after_clock_reset_is_arrival_minus_median_lag(spark):
    log = make_timed_log_df(
        spark,
        *((at(seconds=lag), encode_reading("a", START)) for lag in (1, 4, 30 * 86_400)),
        *((at(hours=1), encode_reading(device, at(days=-20_000))) for device in "ab"),
    )
    estimates = delays.estimate_event_times(log).select("log_offset", "estimated_ts")
    assert_same_rows(estimates, [(3, at(hours=1, seconds=-4)), (4, at(hours=1))])


def test_clock_offset_is_flagged_only_above_one_minute(spark):
    lags = {
        "ahead": [-61, -61, 5],
        "edge": [-60],
        "behind": [61, 90],
        "slow": [60, 900, 900],
    }
    messages = [
        (at(seconds=lag), encode_reading(device, START))
        for device in lags
        for lag in lags[device]
    ]
    assert_same_rows(
        delays.estimate_clock_offsets(make_timed_log_df(spark, *messages)),
        [
            ("ahead", 3, -61 * SECOND, -61 * SECOND, "ahead"),
            ("edge", 1, -MINUTE, -MINUTE, "right"),
            ("behind", 2, 61 * SECOND, 61 * SECOND, "behind"),
            ("slow", 3, MINUTE, 15 * MINUTE, "right"),
        ],
    )


def test_redelivery_minute_bucket_includes_upper_bound(spark):
    lags = {"a": [0, 2, 60], "b": [0, 61], "once": [0]}
    messages = [
        (at(seconds=lag), encode_reading(device, START))
        for device in lags
        for lag in lags[device]
    ]
    result = delays.summarize_redeliveries(make_timed_log_df(spark, *messages))
    assert_same_rows(result, [("minute", 1, 2, MINUTE), ("hour", 1, 1, 61 * SECOND)])


def test_inventory_classifies_devices_as_new_active_or_gone(spark):
    db_readings = make_df(
        spark,
        [(device, START, 20.0, 50.0, 0) for device in ("db", "both", "both", None)],
    )
    log_readings = parse_valid_readings(
        make_log_df(
            spark, [encode_reading(device, START) for device in ("both", "log")]
        )
    )
    assert_same_rows(
        fleet.build_device_inventory(db_readings, log_readings),
        [
            ("db", 1, 0, None, "gone"),
            ("both", 2, 1, START, "active"),
            ("log", 0, 1, START, "new"),
        ],
    )


def test_aliases_map_to_most_frequent_spelling(spark):
    device_ids = ["s_1", "s_1", "S_1", " s_1\n", "s 1", "b", "B"]
    aliases = fleet.find_id_aliases(
        make_df(spark, [(device, START, 20.0, 50.0, 0) for device in device_ids])
    )
    assert_same_rows(aliases, [("S_1", 1, "s_1"), (" s_1\n", 1, "s_1"), ("b", 1, "B")])


def test_conflicts_include_differing_measurements_but_not_exact_duplicates(spark):
    readings = temperatures(
        spark, (0, 20.0), (0, 20.0), (1, 20.0), (1, 21.5), (1, math.inf)
    )
    conflicts = quality.find_conflicting_readings(readings)
    assert_same_rows(conflicts, [("a", at(minutes=1), 0, 3, 3, 1.5, 0.0)])


def test_hourly_lag_uses_lower_median_and_does_not_count_zero_as_ahead(spark):
    log = make_timed_log_df(
        spark,
        *((START, encode_reading("a", at(seconds=-lag))) for lag in (-1, 0, 2, 60)),
    )
    assert_same_rows(delays.lag_by_hour(log), [(START, 4, 1, 0, MINUTE, MINUTE)])


def test_out_of_order_stats_ignore_ties_and_use_exclusive_hour_threshold(spark):
    log = make_log_df(
        spark,
        [encode_reading("a", at(minutes=minute)) for minute in (61, 61, 1, 0, 62)],
    )
    assert_same_rows(
        delays.out_of_order_stats_by_device(log), [("a", 5, 2, 1, 61 * MINUTE)]
    )


def test_profile_treats_signed_zeros_as_same_default_value(spark):
    readings = temperatures(
        spark, *enumerate([0.0, -0.0, None, math.nan, math.nan, -math.inf])
    )
    profile = quality.profile_columns(readings).where("column_name = 'temperature'")
    assert_same_rows(profile, [("temperature", 6, 1, 3, 2, 3)])


def test_validation_accepts_range_bounds_and_rejects_newline_in_device_id(spark):
    rows = [("sensor_1", START, 15.0, 80.0, 0), ("sensor_1\n", START, 35.01, 40.0, 1)]
    validated = quality.with_failed_rules(
        make_df(spark, [*rows, ("sensor_2", None, 35.0, None, -1)])
    )
    assert_same_rows(
        validated.select("record_id", "failed"),
        [(0, ""), (1, "device_id,temperature"), (-1, "event_ts,humidity,record_id")],
    )


def test_downsample_keeps_earliest_of_tied_extremes(spark):
    readings = temperatures(
        spark, (0, 20.0), (1, 30.0), (2, 20.0), (359, 30.0), (360, 25.0)
    )
    endpoints = (START, 20.0, at(minutes=359), 30.0)
    extremes = (START, 20.0, at(minutes=1), 30.0)
    assert_same_rows(
        series.downsample(readings).drop("device_id"),
        [(START, *endpoints, *extremes), (at(hours=6), *(at(hours=6), 25.0) * 4)],
    )


def test_device_average_includes_duplicates_and_zeros_but_not_nulls(spark):
    readings = temperatures(spark, (0, 30.0), (0, 30.0), (1, 0.0), (2, None))
    assert_same_rows(summaries.average_by_device(readings), [("a", 4, 20.0)])


def test_rollup_weights_days_by_finite_temperature_count(spark):
    readings = temperatures(spark, (-1, 30.0), (-1, math.nan), (0, 20.0), (1, 22.0))
    total = summaries.daily_rollup(readings).where("grain = 'all'")
    assert_same_rows(total, [("all", None, None, 4, 24.0, 20.0, 30.0, 50.0)])


def test_tied_peaks_are_ranked_by_time_then_device_id(spark):
    peaks = [("a", 2, 30.0), ("c", 1, 30.0), ("b", 1, 30.0), ("d", 0, math.inf)]
    readings = make_df(
        spark,
        [(device, at(hours=hour), value, 50.0, 0) for device, hour, value in peaks],
    )
    hottest = summaries.hottest_devices_per_day(readings, places=2)
    assert_same_rows(hottest.select("place", "device_id"), [(1, "b"), (2, "c")])


def test_histogram_puts_out_of_range_values_in_underflow_and_overflow_bins(spark):
    readings = temperatures(
        spark, *enumerate([-999.0, 14.99, 15.0, 35.0, 1e300, math.nan])
    )
    assert_same_rows(
        summaries.climate_histogram(readings),
        [(-1, 2, 2, 0.4), (0, 2, 1, 0.2), (20, 2, 2, 0.4)],
    )


def test_counter_restarts_compare_against_max_of_previous_timestamp(spark):
    counters = [(0, 9), (0, 5), (1, 9), (2, None), (3, 8), (3, 8), (4, 100)]
    readings = make_df(
        spark, [("a", at(minutes=minute), 20.0, 50.0, n) for minute, n in counters]
    )
    restarts = quality.counter_restarts(readings)
    assert_same_rows(restarts, [("a", at(minutes=3), 8, at(minutes=1), 9)])


def test_stuck_run_requires_five_distinct_timestamps_and_skips_missing_values(spark):
    short_run = [(minute, 19.0) for minute in (0, 1, 2, 3, 3)]
    stuck_run = [(minute, 21.0) for minute in (4, 5, 7, 8, 900)]
    readings = temperatures(spark, *short_run, *stuck_run, (6, math.nan), (7, 20.0))
    assert_same_rows(
        quality.stuck_runs(readings), [("a", at(minutes=4), at(hours=15), 21.0, 5)]
    )


def test_drift_is_median_slope_between_days_with_at_least_ten_readings(spark):
    """Days 0, 1 and 4 give pairwise slopes 1, 2.5 and 3. Day 2 has only nine valid readings."""
    points = [(0, 20.0), (1, 21.0), (4, 30.0)] * 10 + [(2, 35.0)] * 9 + [(2, 35.01)]
    readings = temperatures(spark, *((1440 * day, value) for day, value in points))
    assert_same_rows(trends.device_drift(readings), [("a", 3, 2.5)])


def test_published_samples_are_numbered_per_run_by_time_then_id(spark):
    samples = [
        (5, 1, 1, 0, 20.004),
        (4, 1, 2, 0, 20.006),
        (1, 1, 1, 2, 21.0),
        (9, 2, 3, 9, 22.0),
    ]
    samples += [(2, 1, 1, 1, math.inf)]
    rows = [(*ids, at(minutes=minute), value, 50.0) for *ids, minute, value in samples]
    assert_same_rows(
        publishing.samples_to_readings(make_df(spark, rows, SAMPLE)).select(
            "temperature", "record_id"
        ),
        [(20.01, 0), (20.0, 1), (21.0, 2), (22.0, 0)],
    )


def test_sliding_windows_include_start_and_exclude_end(spark, workspace):
    batches = temperatures(spark, (60, 30.0)), temperatures(
        spark, (0, 20.0), (59, 22.0)
    )
    window_stats = aggregate_batches(workspace, windows.sliding_windows(), *batches)
    expected = {-2: (2, 21.0), -1: (3, 24.0), 0: (3, 24.0), 1: (1, 30.0)}
    assert_same_rows(
        window_stats.select("window_start", "readings", "avg_temperature"),
        [(at(hours=hour), *values) for hour, values in expected.items()],
    )


def test_latest_reading_is_selected_by_event_time_then_log_offset(spark, workspace):
    points = [(at(hours=1), 29.0), (at(hours=1), 22.0), (at(), 23.0)]
    batches = (
        parse_valid_readings(make_log_df(spark, [encode_reading("a", *point)], offset))
        for offset, point in enumerate(points)
    )
    latest = aggregate_batches(workspace, devices.latest_readings(), *batches)
    assert_same_rows(latest.select("temperature", "log_offset"), [(22.0, 1)])


def test_baseline_requires_thirty_valid_temperatures_and_nonzero_variance(spark):
    history = {
        "a": [15.0, 35.0] * 15,
        "few": [15.0] * 28 + [35.0, 35.01],
        "flat": [21.3] * 30,
    }
    rows = [
        (device, START, value, 50.0, 0)
        for device, values in history.items()
        for value in values
    ]
    assert_same_rows(
        alerts.baselines(make_df(spark, rows)), [("a", 25.0, math.sqrt(3000 / 29))]
    )
