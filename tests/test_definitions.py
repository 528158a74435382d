"""Test that every job with an SQL definition returns exactly the same result as that query.

There are many small jobs, so the selected ones run concurrently before any results are compared.
"""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from riskfold.jobs import JOBS
from riskfold.operators.skew import SLICE_ROWS_SETTING
from riskfold.sql_definitions import load_sql_definitions
from tests.helpers import assert_same_table, run_sql_definition, session_setting

SQL_JOB_NAMES = list(load_sql_definitions())


def run_selected_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> dict[str, Future]:
    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    selected_tests = (
        test for test in module_tests if request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def plain_results(request, spark, tiny_data):
    return run_selected_jobs(request, spark, tiny_data)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_data):
    with session_setting(spark, SLICE_ROWS_SETTING, 12):
        return run_selected_jobs(request, spark, awkward_data)


@pytest.mark.parametrize("name", SQL_JOB_NAMES)
def test_job_matches_sql_definition(plain_results, tiny_data, name):
    expected = run_sql_definition(name, tiny_data)
    assert expected.num_rows > 0
    assert_same_table(plain_results[name].result(), expected)


@pytest.mark.parametrize("name", SQL_JOB_NAMES)
def test_job_matches_sql_definition_on_edge_cases_with_split_groups(
    awkward_results, awkward_data, name
):
    assert_same_table(
        awkward_results[name].result(), run_sql_definition(name, awkward_data)
    )
