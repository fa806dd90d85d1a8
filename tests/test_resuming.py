"""Tests that rerunning a job against the same store is incremental and idempotent."""

import inspect
from functools import partial

import pyarrow.parquet as pq
import pytest

from sensorlake import plans
from sensorlake.plans import sql
from sensorlake.sources.datasets import MESSAGES, READINGS
from tests.builders import make_arrow_table, generate_edge_case_datasets
from tests.compare import DATASETS, assert_matches_sql
from tests.together import run_checks_concurrently

RESUMABLE_JOBS = {
    name: job
    for name, job in plans.jobs().items()
    if "store" in inspect.signature(job).parameters and name in sql.names()
}
# These jobs stream the readings dataset. The others stream messages or have no streaming source.
READING_INPUT_JOBS = {
    "append_stream",
    "format_debug_line",
    "stream_session_windows",
    "stream_sliding_windows",
}


def add_file(data_dir, dataset, name, rows):
    folder = data_dir / f"{dataset.name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, dataset.columns), folder / f"{name}.parquet")


def run_three_times_and_compare(spark, folder, name):
    job = RESUMABLE_JOBS[name]
    data_dir = folder / name / "data"
    store = str(folder / name / "store")
    stream_source = READINGS if name in READING_INPUT_JOBS else MESSAGES
    rows = generate_edge_case_datasets()
    midpoint = len(rows[stream_source.name]) // 2
    for dataset in DATASETS:
        initial_rows = (
            rows[dataset.name][:midpoint]
            if dataset is stream_source
            else rows[dataset.name]
        )
        add_file(data_dir, dataset, "first", initial_rows)
    job(spark, str(data_dir), store=store)

    add_file(data_dir, stream_source, "second", rows[stream_source.name][midpoint:])
    job(spark, str(data_dir), store=store)
    assert_matches_sql(
        job(spark, str(data_dir), store=store), sql.statement(name), str(data_dir)
    )


@pytest.fixture(scope="module")
def resumed(spark, request, tmp_path_factory):
    folder = tmp_path_factory.mktemp("growing")
    return run_checks_concurrently(
        request, partial(run_three_times_and_compare, spark, folder)
    )


@pytest.mark.parametrize("name", RESUMABLE_JOBS)
def test_incremental_runs_match_single_full_run(resumed, name):
    resumed[name].result()
