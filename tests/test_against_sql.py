"""Tests that every job with a reference SQL query returns exactly the same result as that query."""

import pytest

from bannerlake.jobs import JOBS
from bannerlake.plain_sql import plain_sql
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL = [name for name in JOBS if plain_sql(name)]
INPUTS = ["sample", "awkward", "empty"]


@pytest.fixture(scope="module", autouse=True)
def head_start(runs):
    runs.announce_jobs(JOBS_WITH_SQL, INPUTS)


@pytest.mark.parametrize("input_name", INPUTS)
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(runs, inputs, job, input_name):
    assert_matches_sql(
        runs.result(job, input_name), inputs[input_name].folder, plain_sql(job)
    )


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_plan_has_no_cross_joins_or_row_at_a_time_udfs(runs, job):
    plan = runs.result(job, "sample").plan
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
