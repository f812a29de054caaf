"""Check that rerunning an interrupted multi-load job produces the same result as a single uninterrupted run."""

import pytest
from docfolio.plans import publishing
from tests.sql_for_jobs import SQL_BY_JOB
from tests.support import assert_rows_equal, run_sql, stopping_before_load


def test_publishing_resumes_from_first_unpublished_run(spark, awkward_database, target):
    job = publishing.load_and_publish_reports
    with stopping_before_load(3):
        job(spark, awkward_database, target)
    assert_rows_equal(
        job(spark, awkward_database, target), run_sql(awkward_database, SQL_BY_JOB[job])
    )
