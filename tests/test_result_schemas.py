"""Contract tests for the output column names, types and unique keys that downstream consumers rely on."""

from pathlib import Path

import pytest

from beaconframe.jobs import discover_folder_jobs
from beaconframe.runtime import as_struct

_SCHEMA_LINES = (
    (Path(__file__).parent / "support" / "result_schemas.txt").read_text().splitlines()
)
EXPECTED_SCHEMAS = {
    name: (key, columns)
    for name, key, columns in (line.split(" | ") for line in _SCHEMA_LINES[1:])
}


def test_every_job_has_an_expected_schema():
    assert EXPECTED_SCHEMAS.keys() == discover_folder_jobs().keys()


@pytest.mark.parametrize("data", ["awkward", "empty"])
@pytest.mark.parametrize("job", discover_folder_jobs().values())
def test_result_has_expected_schema_and_unique_key(job, data, job_runs, result):
    key, columns = EXPECTED_SCHEMAS[job.__name__]
    expected_dtypes = [
        (field.name, field.dataType.simpleString()) for field in as_struct(columns)
    ]
    assert job_runs[job, data].result().rows.dtypes == expected_dtypes
    if key != "none":
        keys = [repr(row) for row in result.select(key.split(", ")).to_pylist()]
        assert len(set(keys)) == len(keys)
