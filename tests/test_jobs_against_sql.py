"""Tests that every job with a reference SQL query returns exactly the same rows as that query."""

import pytest

from shelfgraph.jobs.registry import discover_jobs
from tests.comparing import assert_job_matches_sql, collect_rows, get_reference_sql

pytestmark = pytest.mark.together

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_job_matches_reference_sql(spark, data, tables, name):
    assert_job_matches_sql(JOBS[name], spark, data[tables])


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_data, name):
    if name in JOBS_WITH_SQL:
        assert_job_matches_sql(JOBS[name], spark, empty_data)
    else:
        assert collect_rows(JOBS[name](spark, empty_data)) == []
