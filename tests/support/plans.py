"""Record query plans for everything a job computes, including intermediate results."""

import uuid
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

_RUN_SETTING = "spark.beaconframe.tests.run"
_recorded: dict[str, list[str]] = {}


def patch_actions_to_record_plans(monkeypatch: pytest.MonkeyPatch) -> None:
    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(
            DataFrame, name, _with_plan_recording(getattr(DataFrame, name))
        )
    for name in ("write", "writeStream"):
        monkeypatch.setattr(
            DataFrame,
            name,
            property(_with_plan_recording(getattr(DataFrame, name).fget)),
        )


def start_recording_plans(spark: SparkSession) -> list[str]:
    """Return a list that accumulates subsequent query plans from this session and the streaming queries it starts."""
    spark.conf.set(_RUN_SETTING, run_id := uuid.uuid4().hex)
    return _recorded.setdefault(run_id, [])


def _with_plan_recording(action: Callable) -> Callable:
    def record_and_run(df: DataFrame, *args, **kwargs):
        if run_id := df.sparkSession.conf.get(_RUN_SETTING, None):
            execution = df._jdf.queryExecution()
            _recorded[run_id].append(
                (
                    execution.analyzed() if df.isStreaming else execution.sparkPlan()
                ).toString()
            )
        return action(df, *args, **kwargs)

    return record_and_run
