"""Compare job results with the equivalent SQL on generated, edge-case and empty datasets."""

import pytest

from sensorlake import plans
from sensorlake.operators import slicing
from sensorlake.plans import sql
from tests.compare import assert_matches_sql
from tests.together import run_checks_concurrently

JOBS = plans.jobs()


@pytest.fixture(scope="module", params=["fleet_dir", "awkward_dir", "empty_dir"])
def comparisons(spark, request):
    """Compare the jobs with their SQL statements concurrently.

    On the edge-case dataset, even small groups are sliced and every result must be non-empty.
    """
    data_dir = request.getfixturevalue(request.param)
    is_edge_case = request.param == "awkward_dir"

    def check_job(name):
        result_df = JOBS[name](spark, data_dir)
        assert not (is_edge_case and result_df.isEmpty())
        assert_matches_sql(result_df, sql.statement(name), data_dir)

    with pytest.MonkeyPatch.context() as patch:
        if is_edge_case:
            patch.setattr(slicing, "MIN_SLICE_ROWS", 1)
        return run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", sorted(JOBS.keys() - set(sql.names())))
def test_jobs_without_sql_report_zero_counts_on_empty_datasets(spark, empty_dir, name):
    for row in JOBS[name](spark, empty_dir).collect():
        assert row["readings" if "readings" in row else "rows"] == 0
