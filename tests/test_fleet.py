"""Test device grouping against a pure Python reference, and dew points against tabulated values."""

import random
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, lit

from sensorlake.operators import fleet, moisture
from sensorlake.plans import reports
from sensorlake.sources.scratch import get_shared_folder
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.test_statistics import make_readings_df

PAIR = {"device_a": "string", "device_b": "string"}


def groups_in_python(pairs):
    device_groups = {}
    for device_a, device_b in pairs:
        merged = device_groups.get(device_a, {device_a}) | device_groups.get(
            device_b, {device_b}
        )
        device_groups |= dict.fromkeys(merged, merged)
    return [(device, min(group), len(group)) for device, group in device_groups.items()]


def test_connected_components_handle_chains_stars_and_edge_cases(spark):
    rng = random.Random(0)
    pairs = [(f"chain{n:02}", f"chain{n + 1:02}") for n in range(40)]
    pairs += [("hub", f"spoke{n}") for n in range(200)]
    pairs += [(f"d{rng.randrange(90)}", f"d{rng.randrange(90)}") for _ in range(40)]
    pairs += [("", "null"), ("null", ""), ("", "null"), ("alone", "alone")]
    assert_same_rows(
        fleet.find_connected_devices(make_df(spark, pairs, PAIR)),
        groups_in_python(pairs),
    )


def test_sensor_groups_are_connected_components_of_correlated_pairs(spark, fleet_dir):
    pairs = reports.correlated_device_pairs(spark, fleet_dir).select(*PAIR).collect()
    assert pairs
    assert_same_rows(reports.sensor_groups(spark, fleet_dir), groups_in_python(pairs))


def test_grouping_large_sites_does_not_materialize_all_pairs(spark, tmp_path):
    """Use two synthetic sites of 300 devices each, which form 89,700 pairs."""
    rng = np.random.default_rng(0)
    values = np.repeat(rng.uniform(18, 30, (2, 80)), 300, axis=0) + rng.normal(
        0, 0.1, (600, 80)
    )
    make_readings_df(spark, values).write.parquet(
        str(tmp_path / "sensor_readings.parquet")
    )
    scratch_dir = Path(get_shared_folder(spark))
    existing_files = set(scratch_dir.glob("*/*.parquet"))
    actual = reports.sensor_groups(spark, str(tmp_path)).collect()
    new_files = set(scratch_dir.glob("*/*.parquet")) - existing_files
    assert (
        0
        < sum(pq.read_metadata(file).num_rows for file in new_files)
        < 20 * len(values)
    )
    assert_same_rows(
        actual, [(f"{n:05}", f"{n - n % 300:05}", 300) for n in range(600)]
    )


@pytest.mark.parametrize("rows_held", [16, 5_000])
def test_connectivity_is_preserved_across_batches_within_partition(
    spark, monkeypatch, rows_held
):
    monkeypatch.setattr("sensorlake.operators.thinning.ROWS_HELD", rows_held)
    sites = [[f"{site}{n}" for n in range(130)] for site in "abé"]
    pairs = [pair for site in sites for pair in combinations(site, 2)]
    pairs += [(f"chain{n}", f"chain{n + 1}") for n in range(30)]
    pairs += [("a7", "chain0"), ("chain30", "é99"), ("alone", "alone")]
    random.Random(0).shuffle(pairs)
    single_partition_df = make_df(spark, pairs, PAIR).coalesce(1)
    assert_same_rows(
        fleet.find_connected_devices(single_partition_df), groups_in_python(pairs)
    )


def test_dew_points_match_tabulated_values(spark):
    expected = {(20.0, 50.0): 9.3, (30.0, 80.0): 26.2, (15.0, 100.0): 15.0}
    columns = [moisture.dew_point(*map(lit, inputs)) for inputs in expected]
    actual = spark.range(1).select(array(*columns)).first()[0]
    assert actual == pytest.approx(list(expected.values()), abs=0.1)
