"""Check that every job with a reference SQL query matches that query on sample, dirty and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from firstbell.plans import sql
from firstbell.plans.catalog import get_all_jobs
from tests.support import assert_same_rows, run_named_query

JOBS_WITH_SQL = {
    name: job for name, job in get_all_jobs().items() if sql.has_query(name)
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected jobs concurrently, because query planning dominates their runtime on small data."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name: str, data_dir: str):
        return JOBS_WITH_SQL[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["data_dir", "rough_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_query(request, results, name, data):
    assert_same_rows(
        results[name, data].result(),
        run_named_query(request.getfixturevalue(data), name),
    )
