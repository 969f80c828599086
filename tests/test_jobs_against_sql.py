"""Test that every job with a SQL definition returns the same result as that SQL run in DuckDB."""

import pytest

from beaconframe.definitions import has_sql, load_job_sql
from beaconframe.jobs import discover_folder_jobs
from tests.support.compare import assert_same_rows, run_sql


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("job", list(filter(has_sql, discover_folder_jobs().values())))
def test_job_matches_reference_sql(job, data, result, data_folders):
    expected = run_sql(load_job_sql(job), data_folders[data])
    assert result.column_names == expected.column_names
    assert_same_rows(result.to_pylist(), expected.to_pylist())
    assert result.num_rows or data == "empty"
