"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest
from pyspark.sql import SparkSession

from sensorlake.operators import slicing
from sensorlake.plans.workspace import Workspace
from tests import builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone has a DST gap on 9 March 2025, which must not affect results."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def workspace(spark):
    return Workspace(spark)


@pytest.fixture
def tiny_slices(monkeypatch):
    """Force large groups to be split into slices even when the input has only a few hundred rows."""
    monkeypatch.setattr(slicing, "MIN_SLICE_ROWS", 1)


@pytest.fixture(scope="session")
def fleet_dir():
    """Return the directory of generated datasets for about fifty devices."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small datasets with ties, boundary values, nulls and duplicates, skewed to one device."""
    return builders.write_datasets(
        tmp_path_factory.mktemp("awkward"), builders.generate_edge_case_datasets()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return builders.write_datasets(tmp_path_factory.mktemp("empty"), {})
