"""Tests that every job with a SQL specification returns the same result as that query."""

import pytest

from drivetrace.cli import JOBS
from tests.support import assert_tables_equal, run_sql, load_spec_sql

JOBS_WITH_SPEC = [name for name in JOBS if load_spec_sql(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SPEC)
def test_job_matches_sql_spec_on_recordings(spark, recorded, side_by_side, name):
    side_by_side(
        lambda name: assert_tables_equal(
            JOBS[name](spark, recorded), run_sql(load_spec_sql(name), recorded)
        )
    )


@pytest.mark.parametrize("name", JOBS_WITH_SPEC)
def test_job_matches_sql_spec_on_edge_cases(spark, awkward, side_by_side, name):
    def check(name):
        expected = run_sql(load_spec_sql(name), awkward)
        assert expected.num_rows
        assert_tables_equal(JOBS[name](spark, awkward), expected)

    side_by_side(check)
