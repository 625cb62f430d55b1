"""Compare every deterministic job with its equivalent DuckDB query."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from tests.support import assert_matches_sql, get_physical_plan
from tidyload.catalog import get_equivalent_sql, get_jobs

JOBS = get_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_equivalent_sql(job)]


def check(spark, name, data_dir):
    result_df = JOBS[name](spark, data_dir)
    assert_matches_sql(result_df, get_equivalent_sql(JOBS[name]), data_dir)
    return result_df


@pytest.fixture(scope="module", params=["generated", "odd", "empty"])
def outcomes(request, spark, data_root, odd_dir, empty_dir):
    """Return a completed future per selected job. Checks run concurrently as each uses few cores."""
    data_dirs = {
        "generated": str(data_root / "sf0.001"),
        "odd": odd_dir,
        "empty": empty_dir,
    }
    selected_tests = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    job_names = sorted({item.callspec.params["name"] for item in selected_tests})
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(check, spark, name, data_dirs[request.param])
            for name in job_names
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_without_cross_joins_or_python_workers(outcomes, name):
    plan = get_physical_plan(outcomes[name].result())
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "Python")
        if node in plan
    ]
