"""Tests for physical plan properties that only matter at scale."""

import re

import pytest

from beaconframe.catalog.tables import EXPERIMENT_TABLE
from beaconframe.functions.crypto import PartnerKey
from beaconframe.jobs import discover_folder_jobs
from beaconframe.operators.skew import Lookup
from beaconframe.plans.loads.daily import load_day
from beaconframe.plans.profile.build import profile_daily
from beaconframe.plans.profile.sessions import (
    select_recent_sessions,
    get_partitioned_summary,
)
from beaconframe.plans.quality.declarations import column_spec_audit
from beaconframe.plans.usage.audience import active_clients_rolling
from beaconframe.runtime import BROADCAST_BYTES, materialize, session_settings
from beaconframe.sources.inputs import read_summary, read_uploads
from tests.support.cipher import KEY
from tests.support.compare import list_data_files, get_query_plan
from tests.support.plans import start_recording_plans
from tests.support.rows import DAY, frame, session


@pytest.mark.parametrize("data", ["awkward"])
@pytest.mark.parametrize("job", discover_folder_jobs().values())
def test_plans_avoid_cross_joins_and_only_two_jobs_use_python_udfs(job, data, plan):
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    needs_python = job.__name__ in (
        "effect_bootstrap_interval",
        "propensity_matched_effect",
    )
    assert bool(re.findall("InArrow|InPandas|EvalPython", plan)) == needs_python


def test_large_profile_joins_summary_once_after_prefiltering_clients(
    large_path, data_folders
):
    plans = start_recording_plans(large_path)
    profile_daily(large_path, data_folders["three participants"])
    count_plan, join_plan = (
        plan for plan in plans if re.search("FileScan.*submission_date_s3", plan)
    )
    assert (
        "ReadSchema: struct<client_id:string,submission_date_s3:string>" in count_plan
    )
    assert re.findall(r"\w+Join|FileScan", join_plan) == [
        "SortMergeJoin",
        "BroadcastHashJoin",
        "FileScan",
    ]


def test_column_spec_audit_pushes_down_doc_type_filter(spark, data_folders):
    assert "EqualTo(doc_type,testpilottest)" in get_query_plan(
        column_spec_audit(spark, data_folders["awkward"])
    )


def test_daily_load_pushes_down_filters_parses_and_decrypts_once_and_hides_key(
    spark, data_folders, base
):
    uploads = read_uploads(spark, data_folders["awkward"])
    plan = get_query_plan(
        load_day(
            EXPERIMENT_TABLE, uploads, base, PartnerKey(spark, KEY), DAY, save=False
        )
    )
    for column, value in {
        "doc_type": "testpilottest",
        "app_name": "Browser",
        "submission_date": DAY,
    }.items():
        assert f"EqualTo({column},{value})" in plan
    assert sorted(re.findall(r"from_json\(StructField\(([a-z]+)", plan)) == [
        "complete",
        "seal",
    ]
    assert plan.count("aesDecrypt") == 1
    assert KEY not in plan and KEY.encode().hex() not in plan.lower()


def test_report_prunes_unused_columns(spark, data_folders):
    plan = get_query_plan(active_clients_rolling(spark, data_folders["awkward"]))
    expected_schema = (
        "struct<client_id:string,submission_date:string,normalized_channel:string>"
    )
    assert re.findall("ReadSchema: (.*)", plan) == [expected_schema]


def test_partitioned_summary_is_pruned_and_read_in_place(spark, base):
    summary = frame(
        spark, "main_summary", [session(), session(submission_date_s3="20161231")]
    )
    summary.write.partitionBy("submission_date_s3").parquet(
        f"{base}/main_summary.parquet"
    )
    assert re.search(
        r"PartitionFilters: .* > 20170101",
        get_query_plan(select_recent_sessions(read_summary(spark, base))),
    )
    (file,) = get_partitioned_summary(spark, base).read_day(DAY).inputFiles()
    assert f"{base}/main_summary.parquet/submission_date_s3={DAY}/" in file


@pytest.mark.parametrize(("limit", "is_broadcast"), [(200_000, True), (100_000, False)])
def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(
    spark, limit, is_broadcast
):
    lookup_df = spark.range(100).selectExpr("id", "repeat('x', 1000) AS text")
    with session_settings(spark, {BROADCAST_BYTES.key: limit}):
        plan = get_query_plan(Lookup(lookup_df, "id").join(spark.range(1000), "left"))
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_materialize_uses_reliable_checkpoint_and_survives_source_deletion(spark, base):
    spark.range(100).write.parquet(base)
    df = materialize(spark.read.parquet(base))
    for file in list_data_files(base):
        file.unlink()
    assert "ReliableCheckpointRDD" in df.rdd.toDebugString().decode()
    assert df.count() == 100
