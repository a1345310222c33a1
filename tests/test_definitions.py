"""Tests that every job matches its SQL definition and runs on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from billsift.catalog import jobs
from billsift.definitions import load_sql_definitions
from tests.support import (
    LARGE_DATA_CONF,
    NON_DEFAULT_CONF,
    assert_matches_sql,
    session_settings,
)

JOBS = jobs()
SQL_DEFINITIONS = load_sql_definitions()


def run_selected_jobs(request, spark, data_dir):
    """Run the jobs whose tests use the calling fixture and return completed futures by job name.

    Jobs run concurrently because a single job on tables this small leaves most cores idle.
    """
    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def on_sample_tables(request, spark, small_dir):
    return run_selected_jobs(request, spark, small_dir)


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_dir):
    with session_settings(spark, LARGE_DATA_CONF | NON_DEFAULT_CONF):
        return run_selected_jobs(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_job_matches_sql_on_sample_tables(on_sample_tables, small_dir, name):
    assert_matches_sql(
        on_sample_tables[name].result(), SQL_DEFINITIONS[name], small_dir
    )


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_job_matches_sql_on_skewed_edge_case_tables(
    on_awkward_tables, awkward_dir, name
):
    assert_matches_sql(
        on_awkward_tables[name].result(), SQL_DEFINITIONS[name], awkward_dir
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(on_empty_tables, name):
    expected_row_counts = {"received_over_one_year_count": 1, "column_profile": 17}
    assert len(on_empty_tables[name].result()) == expected_row_counts.get(name, 0)
