"""Compare each job that has a SQL equivalent against DuckDB on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.sql_for_jobs import SQL_BY_JOB
from tests.support import assert_rows_equal, collect_rows, run_sql


@pytest.fixture(scope="module")
def results(request, spark, database):
    """Run the selected jobs concurrently, since on small datasets they spend most of their time waiting for Spark."""
    tests = [item for item in request.session.items if item.parent is request.node]
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(lambda job_fn: job_fn(spark, database).toArrow(), job)
            for job in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.filterwarnings("ignore:The key _id was kept")
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(database, results, job):
    actual = results[job].result()
    expected = run_sql(database, SQL_BY_JOB[job])
    assert actual.column_names == expected.column_names
    assert_rows_equal(collect_rows(actual), expected)
