"""Check that every job with a SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from moodtape.catalog import JOBS
from moodtape.sql_definitions import list_definitions
from tests.support import assert_same_rows, run_in_duckdb

DEFINED_JOBS = [name for name in list_definitions() if name in JOBS]


@pytest.mark.parametrize("name", DEFINED_JOBS)
@pytest.mark.parametrize("study", ["sample_dir", "awkward_dir"])
def test_job_matches_its_sql(spark, request, study, name):
    data_dir = request.getfixturevalue(study)
    expected = run_in_duckdb(name, data_dir)
    result = JOBS[name](spark, data_dir)
    assert expected.num_rows > 0
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
