"""Tests that every job with an exact result matches its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from martwright.jobs import discover_jobs
from martwright.statements import get_job_statement
from tests.support.compare import assert_matches_statement
from tests.support.plans import as_if_data_were_large, assert_plan_is_scalable

JOBS_WITH_STATEMENTS = {
    name: job for name, job in discover_jobs().items() if get_job_statement(job)
}


@pytest.fixture(scope="module", params=["given", "odd", "empty"])
def comparisons(request, spark):
    """Yield a future per selected job that compares it with its reference SQL on one extract.

    Jobs run concurrently because a single job leaves cores idle. The edge-case extract (``odd``)
    runs with the query plans used for large datasets.
    """
    input_dir = request.getfixturevalue(request.param)
    is_edge_case = request.param == "odd"

    def check_job(job):
        result = job(spark, input_dir)
        if is_edge_case:
            assert_plan_is_scalable(result)
        assert_matches_statement(result, job, input_dir)

    selected_tests = [
        test for test in request.session.items if test.path == request.path
    ]
    jobs = dict.fromkeys(test.callspec.params["job"] for test in selected_tests)
    with (
        as_if_data_were_large(spark) if is_edge_case else nullcontext()
    ), ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(check_job, job) for job in jobs}


@pytest.mark.parametrize("job", JOBS_WITH_STATEMENTS.values(), ids=JOBS_WITH_STATEMENTS)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
