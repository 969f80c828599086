import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from beaconframe.runtime import BROADCAST_BYTES, HOT_KEY_ROWS
from beaconframe.session import get_local_session
from tests.support.awkward import write_edge_case_dataset
from tests.support.plain import ReferenceData
from tests.support.plans import start_recording_plans, patch_actions_to_record_plans
from tests.support.rows import write_data_dir
from tests.support.scenes import SCENARIOS

# These thresholds force small inputs through the code paths meant for very large datasets.
LARGE_DATA_LIMITS = {
    BROADCAST_BYTES.key: 0,
    HOT_KEY_ROWS.key: 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


class JobRun(NamedTuple):
    rows: DataFrame
    result: pa.Table
    plans: list[str]


@pytest.fixture(scope="session")
def spark():
    """Shared Spark session. It deliberately uses a non-UTC time zone, as results must not depend on it."""
    session = get_local_session(
        settings={"spark.sql.session.timeZone": "America/Los_Angeles"}
    )
    session.sparkContext.setLogLevel("ERROR")
    with pytest.MonkeyPatch.context() as monkeypatch:
        patch_actions_to_record_plans(monkeypatch)
        yield session


def _new_session(spark, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["small", "large"])
def either_path(request, spark):
    """Run the test with default thresholds, then with broadcasts disabled and most keys treated as hot."""
    return _new_session(spark, LARGE_DATA_LIMITS if request.param == "large" else {})


@pytest.fixture
def large_path(spark):
    return _new_session(spark, LARGE_DATA_LIMITS)


@pytest.fixture
def base(tmp_path):
    return str(tmp_path / "base")


@pytest.fixture(scope="session")
def data_folders(spark, tmp_path_factory):
    return {
        "sample": f"{os.environ['TEST_DATA_DIR']}/sf0.01",
        "big sample": f"{os.environ['TEST_DATA_DIR']}/sf0.1",
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        "empty": write_data_dir(tmp_path_factory.mktemp("empty")),
        **{
            name: write_data_dir(tmp_path_factory.mktemp("scene"), **tables)
            for name, tables in SCENARIOS.items()
        },
    }


@pytest.fixture(scope="session")
def job_runs(request, spark, data_folders):
    """Run the jobs for all selected tests concurrently, since a single job would leave most cores idle."""

    def run_job(job, dataset_name):
        session = _new_session(
            spark, LARGE_DATA_LIMITS if dataset_name == "awkward" else {}
        )
        plans = start_recording_plans(session) if dataset_name == "awkward" else []
        df = job(session, data_folders[dataset_name])
        return JobRun(df, df.toArrow(), plans)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "job_runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        key: pool.submit(run_job, *key)
        for key in dict.fromkeys((case["job"], case["data"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(job_runs, job, data):
    """Return the output of ``job`` on the dataset named ``data`` as an Arrow table."""
    return job_runs[job, data].result().result


@pytest.fixture
def plan(job_runs, job, data):
    """Return the query plans for the job's output and every intermediate write, checkpoint and stream."""
    return "\n".join(job_runs[job, data].result().plans)


@pytest.fixture(scope="session")
def plain_folders(data_folders):
    return cache(lambda dataset_name: ReferenceData(data_folders[dataset_name]))


@pytest.fixture
def plain(plain_folders, data):
    return plain_folders(data)
