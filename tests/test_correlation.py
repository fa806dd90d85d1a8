"""Test result completeness and shuffle disk usage when most devices have similar readings."""

from itertools import combinations
from pathlib import Path
from time import monotonic, sleep

import numpy as np
import pytest

from sensorlake.functions.clock import HOUR
from sensorlake.operators import correlation, fleet
from sensorlake.plans import reports
from sensorlake.sources import scratch
from sensorlake.sources.datasets import READINGS
from tests.builders import at, make_df
from tests.compare import assert_same_rows
from tests.test_statistics import correlated_in_pandas, make_readings_df

DEVICES, BUCKETS = 600, 112
MAX_BYTES_PER_READING = 200
PAIR = {"device_a": "string", "device_b": "string", "correlation": "double"}


@pytest.fixture(scope="module")
def alike_dir(spark, tmp_path_factory):
    """Write synthetic readings with a shared daily cycle and two devices per site.

    The second device at each site reads one degree higher than the first and has a one-day gap.
    """
    rng = np.random.default_rng(0)
    daily_cycle = 3 * np.sin(np.arange(BUCKETS) * np.pi / 4)
    values = np.repeat(
        24 + daily_cycle + rng.normal(0, 1, (DEVICES // 2, BUCKETS)), 2, axis=0
    )
    values[1::2] += 1
    values[1::2, 40:48] = np.nan
    data_dir = tmp_path_factory.mktemp("alike")
    make_readings_df(spark, values).write.parquet(
        str(data_dir / "sensor_readings.parquet")
    )
    return str(data_dir)


@pytest.fixture
def bytes_left_per_reading(spark):
    """Yield a function that measures the test's shuffle bytes still on disk, per reading.

    Automatic broadcast joins are disabled so that joins are planned as for large tables.
    """
    dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield lambda: sum(map(size_of, list_shuffle_files() - existing_files)) / (
        DEVICES * BUCKETS
    )
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def bytes_per_reading(bytes_left_per_reading, monkeypatch):
    """Return a function that measures the test's cumulative shuffle bytes per reading.

    Eager shuffle cleanup is disabled so that completed shuffles are counted too.
    """
    for module in (correlation, fleet):
        monkeypatch.setattr(module, "materialize_and_free", scratch.materialize)
    return bytes_left_per_reading


def size_of(file):
    """Return the file size, or 0 if missing: Spark may delete completed shuffles at any time."""
    try:
        return file.stat().st_size
    except FileNotFoundError:
        return 0


def test_pairs_sharing_only_daily_cycle_are_not_shuffled(
    spark, alike_dir, bytes_per_reading
):
    pairs_df = reports.correlated_device_pairs(spark, alike_dir)
    actual = pairs_df.collect()
    assert bytes_per_reading() < MAX_BYTES_PER_READING
    assert len(actual) == DEVICES // 2
    assert_all_pairs(actual, READINGS.read(spark, alike_dir))


def assert_all_pairs(actual, readings_df):
    expected = [
        (*pair, *stats) for pair, stats in correlated_in_pandas(readings_df).items()
    ]
    assert len(expected) > 50
    assert_same_rows(actual, expected)


def test_finds_all_pairs_across_shards_despite_gaps(spark, monkeypatch):
    """Cover long and short series near the threshold, and segments far from their series mean."""
    monkeypatch.setattr(correlation, "DEVICES_PER_TILE", 2)
    rng, num_buckets = np.random.default_rng(1), 2_500
    weather = rng.normal(0, 2, num_buckets)
    values = 25 + weather + rng.normal(0, 0.46, (60, num_buckets))
    values[20:40][rng.random((20, num_buckets)) < 0.83] = np.nan
    for row, start in zip(values[40:56], range(0, num_buckets, 150)):
        row[:start] = row[start + 222 :] = np.nan
    values[56] = np.where(np.arange(num_buckets) < 222, 16 + weather / 1_000, 34)
    values[57] = np.where(np.arange(num_buckets) < 222, 16, 34)
    values[58:] = 21.3
    readings_df = make_readings_df(spark, values)
    assert_all_pairs(correlation.find_correlated_pairs(readings_df), readings_df)


def test_gap_filling_for_similar_devices_stays_within_shuffle_limit(
    spark, alike_dir, bytes_per_reading
):
    estimates_df = reports.fill_gaps_from_peers(spark, alike_dir)
    actual = estimates_df.collect()
    assert bytes_per_reading() < MAX_BYTES_PER_READING
    observed = {
        row[:2]: row.temperature for row in READINGS.read(spark, alike_dir).collect()
    }
    gap_timestamps = sorted({ts for _, ts in observed})[40:48]
    expected = [
        (
            f"{device + 1:05}",
            ts,
            f"{device:05}",
            observed[f"{device:05}", ts] + 1,
            gap_position,
        )
        for device in range(0, DEVICES, 2)
        for gap_position, ts in enumerate(gap_timestamps, 1)
    ]
    assert_same_rows(actual, expected)


def test_gap_filling_adds_little_shuffle_overhead(spark, alike_dir, bytes_per_reading):
    estimates_df = reports.fill_gaps_from_peers(spark, alike_dir)
    assert len(estimates_df.collect()) == 8 * DEVICES // 2
    assert bytes_per_reading() < 55


def test_shuffle_files_are_deleted_before_gap_filling(
    spark, alike_dir, bytes_left_per_reading
):
    estimates_df = reports.fill_gaps_from_peers(spark, alike_dir)
    deadline = monotonic() + 5
    while bytes_left_per_reading() and monotonic() < deadline:
        sleep(0.1)
    assert bytes_left_per_reading() == 0
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING) == "false"
    assert estimates_df.count() == 8 * DEVICES // 2


@pytest.mark.parametrize("rows_held", [16, 1_000, 100_000])
def test_imputation_uses_most_correlated_peer(spark, monkeypatch, rows_held):
    """All synthetic devices are correlated, with many ties, and each misses a different hour."""
    monkeypatch.setattr("sensorlake.operators.thinning.ROWS_HELD", rows_held)
    rng = np.random.default_rng(2)
    device_ids = ["", "é", "\uff5a", "\U0001f321", *(f"d{n}" for n in range(146))]
    pairs = [
        (*pair, int(rng.integers(95, 100)) / 100)
        for pair in combinations(device_ids, 2)
    ]
    weather = {
        at(days=-30_000, hours=n): rng.uniform(18, 28)
        for n in range(2 * len(device_ids))
    }
    missing_hours = dict(zip(device_ids, list(weather)[1::2]))
    rows = [
        (device_id, ts, value + len(device_id), None, None)
        for device_id in device_ids
        for ts, value in weather.items()
        if ts != missing_hours[device_id]
    ]
    candidates = [(corr, b, a) for a, b, corr in pairs] + [
        (corr, a, b) for a, b, corr in pairs
    ]
    best_peers = {device: peer for _, peer, device in sorted(candidates)}
    single_partition_df = make_df(spark, pairs, PAIR).coalesce(1)
    assert_same_rows(
        correlation.impute_from_correlated_devices(
            make_df(spark, rows), single_partition_df, HOUR
        ),
        [
            (a, ts, best_peers[a], weather[ts] + len(a), 1)
            for a, ts in missing_hours.items()
        ],
    )


def test_rejects_series_with_mismatched_bucket_size(spark):
    hourly_series = correlation.build_bucket_series(make_df(spark, []), HOUR)
    with pytest.raises(ValueError, match="buckets of 1:00:00"):
        correlation.find_correlated_pairs(hourly_series)


def test_grouping_similar_devices_stays_within_shuffle_limit(
    spark, alike_dir, bytes_per_reading
):
    actual = reports.sensor_groups(spark, alike_dir).collect()
    assert bytes_per_reading() < MAX_BYTES_PER_READING
    assert_same_rows(
        actual, [(f"{n:05}", f"{n - n % 2:05}", 2) for n in range(DEVICES)]
    )
