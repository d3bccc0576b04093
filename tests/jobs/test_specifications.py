"""Compare each job with its SQL specification, if it has one, and check that jobs handle empty tables."""

import re

import pytest

from civiclean.catalog import batch_jobs
from tests.support import SPECS, assert_matches_spec, get_final_plan

JOBS = batch_jobs()
JOBS_WITH_SPECS = [name for name in JOBS if name in SPECS]


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_matches_spec_on_typical_data(spark, typical_source, name):
    result_df = JOBS[name](spark, typical_source)
    assert_matches_spec(result_df, typical_source, name)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_final_plan(result_df)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_matches_spec_on_edge_case_data(spark, awkward_source, as_if_large, name):
    assert_matches_spec(JOBS[name](spark, awkward_source), awkward_source, name)


@pytest.mark.parametrize("name", sorted(JOBS.keys() - {"load_raw_tables"}))
def test_job_handles_empty_tables(spark, empty_source, name):
    result_df = JOBS[name](spark, empty_source)
    if name in SPECS:
        assert_matches_spec(result_df, empty_source, name)
    else:
        rows = result_df.drop("column_count").collect()
        assert all(
            not isinstance(value, int) or value == 0 for row in rows for value in row
        )
