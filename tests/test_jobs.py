"""Check every catalog job against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.plans.catalog import JOBS
from tests.compare import (
    assert_matches_sql,
    create_isolated_session,
    get_physical_plan,
    get_reference_sql,
)

NESTED_LOOP_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow")


def check(session, job, data_dir):
    result_df = job(session, data_dir)
    plan = get_physical_plan(result_df)
    # weather_requests is a cross join of runs and countries by definition.
    forbidden_operators = (
        PYTHON_OPERATORS
        if job is JOBS["weather_requests"]
        else NESTED_LOOP_JOINS + PYTHON_OPERATORS
    )
    assert not [operator for operator in forbidden_operators if operator in plan]
    if sql := get_reference_sql(job):
        assert_matches_sql(result_df, data_dir, sql)
    else:
        result_df.toArrow()


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run this module's selected checks concurrently, since each leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["folder"], case["name"]): pool.submit(
                check,
                create_isolated_session(spark),
                JOBS[case["name"]],
                request.getfixturevalue(case["folder"]),
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "empty_dir"])
def test_job(outcomes, folder, name):
    outcomes[folder, name].result()
