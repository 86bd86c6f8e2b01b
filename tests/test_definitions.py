"""Test each job against its SQL definition and check its physical plan for unscalable operators."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, get_physical_plan
from tillcards.catalog import jobs
from tillcards.definitions import definition_files, sql_definition

SQL_DEFINED_JOBS = [name for name in jobs() if name in definition_files()]
DAILY_JOBS = ["store_scorecard", "employee_scorecard", "daily_report_run"]

# Matches Cartesian and nested loop joins, single-partition sorts and row-at-a-time Python UDFs.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Sort .*\n.*SinglePartition"


@pytest.fixture(scope="module")
def checks(request, spark, awkward):
    """Run the selected checks concurrently, since a small job is mostly single-threaded."""

    def check_job(name: str) -> None:
        result = jobs()[name](spark, awkward)
        assert not re.search(UNSCALABLE_PLAN_PATTERN, get_physical_plan(result))
        assert_matches_sql(result, awkward, sql_definition(name))

    selected_tests = [
        item for item in request.session.items if "checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            item.name: pool.submit(check_job, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_job_matches_sql_definition(request, checks, name):
    checks[request.node.name].result()


@pytest.mark.parametrize("name", DAILY_JOBS)
def test_daily_jobs_match_sql_definitions_on_sample_warehouse(spark, samples, name):
    folder = f"{samples}/sf0.01"
    assert_matches_sql(jobs()[name](spark, folder), folder, sql_definition(name))


def test_every_sql_file_is_used():
    combined_sql = "\n".join(map(sql_definition, SQL_DEFINED_JOBS))
    assert [
        name for name in definition_files() if f"{name} AS (" not in combined_sql
    ] == []
