"""Tests comparing every job that has an exact result with its DuckDB reference query."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from addonkeys.cli import discover_jobs
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    physical_plan,
    session_settings,
)

JOBS = discover_jobs()
STATEMENTS = {
    name: getattr(importlib.import_module(f"{job.__module__}_sql"), name.upper(), None)
    for name, job in JOBS.items()
}
JOBS_WITH_SQL = [name for name, statement in STATEMENTS.items() if statement]


def run_selected_jobs(request, spark, data_dir):
    """Run the selected jobs and return a (rows, physical plan) future for each, keyed by job name.

    Jobs this small spend most of their time waiting, so they run concurrently.
    """

    def run_job(name):
        result = JOBS[name](spark, data_dir)
        return result.toArrow(), physical_plan(result)

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in names}


@pytest.fixture(scope="module")
def on_awkward_tables(request, spark, awkward_dir):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        return run_selected_jobs(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


def test_only_estimates_and_heuristics_lack_reference_sql():
    assert set(JOBS) - set(JOBS_WITH_SQL) == {
        "approx_distinct_identifiers",
        "expand_by_community",
        "expansion_review_queue",
        "expansion_size_estimate",
        "frequent_identifiers",
        "guid_prefilter",
        "learn_block_risk",
        "learn_list_kind",
        "ownership_communities",
    }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_and_hot_keys(
    on_awkward_tables, awkward_dir, name
):
    rows, plan = on_awkward_tables[name].result()
    assert rows.num_rows > 0
    assert_matches_sql(rows, STATEMENTS[name], awkward_dir)
    for slow_operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert slow_operator not in plan


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(on_empty_tables, empty_dir, name):
    rows, _ = on_empty_tables[name].result()
    if STATEMENTS[name]:
        assert_matches_sql(rows, STATEMENTS[name], empty_dir)
    else:
        assert rows.num_rows == 0
