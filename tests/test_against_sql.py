"""Test that every job with a reference SQL query matches the DuckDB result for that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from podium.jobs import discover_jobs
from tests.support import assert_same_table, data_dir, run_duckdb_sql


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job.__name__.upper(), None)
    return None


JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected jobs concurrently, since stage latency dominates on small tables."""
    # Use the smallest scale factor that fills the leaderboard, to exercise its cutoff and tie-breaks.
    input_dir = data_dir("sf0.01")

    def run_job_and_reference(job):
        return job(spark, input_dir).toArrow(), run_duckdb_sql(
            get_reference_sql(job), input_dir
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_job_and_reference, JOBS_WITH_SQL[name])
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(outcomes, name):
    actual, expected = outcomes[name].result()
    assert expected.num_rows > 0
    assert_same_table(actual, expected)
