"""Tests that load jobs write the expected output and leave unaffected data unchanged."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from beaconframe.catalog.tables import CONTAINER_TABLE, EXPERIMENT_TABLE, PING_TABLES
from beaconframe.functions.crypto import PartnerKey
from beaconframe.functions.days import yesterday
from beaconframe.plans.loads.backfill import Backfill
from beaconframe.plans.loads.configured import (
    parse_declared_tables,
    load_declared_tables,
)
from beaconframe.plans.loads.daily import (
    daily_load,
    load_days,
    run_containers,
    run_daily,
)
from beaconframe.plans.loads.evolution import PINNED_TABS, load_with_added_columns
from beaconframe.plans.loads.late import reload_late_partitions
from beaconframe.plans.quality.senders import write_client_sample
from beaconframe.plans.quality.uploads import (
    validate_uploads,
    write_deduplicated_uploads,
)
from beaconframe.sources.inputs import read_summary, read_uploads
from beaconframe.sources.search_export import write_export_csv
from tests.support.cipher import KEY, encrypt
from tests.support.compare import assert_same_rows, list_data_files
from tests.support.rows import (
    DAY,
    NOON,
    addon_ping,
    column_spec,
    container_ping,
    experiment_ping,
    frame,
    upload,
    write_data_dir,
)
from tests.support.scenes import SCENARIOS

DAYS = ["20170211", "20170212", "20170213"]


@pytest.fixture
def key(spark):
    return PartnerKey(spark, KEY)


@pytest.fixture
def uploads(spark):
    def make_pings(day):
        pinned_tabs_ping = container_ping(counters={"pinnedTabsCount": 2}, day=day)
        return [
            addon_ping(day=day),
            experiment_ping(session=encrypt("id|1"), day=day),
            pinned_tabs_ping,
        ]

    return frame(spark, "pings", [ping for day in DAYS for ping in make_pings(day)])


@pytest.fixture
def export_path(spark, tmp_path):
    write_export_csv(
        frame(spark, "search_export", [{"udid": "id|1", "selection_index": "bad"}]),
        str(tmp_path / "csv"),
    )
    return str(tmp_path / "csv")


def test_daily_job_dry_run_returns_same_rows_without_writing(
    uploads, key, export_path, base
):
    dry_run_dfs = run_daily(uploads, key, export_path, base, DAY, save=False)
    assert not Path(base).exists()
    saved_dfs = run_daily(uploads, key, export_path, base, DAY)
    assert {str(file.parent.relative_to(base)) for file in list_data_files(base)} == {
        f"partner_testpilot/v1/submission={DAY}",
        f"partner_testpilottest/v1/submission={DAY}",
        "partner_search/v1",
    }
    for dry_run_df, saved_df in zip(dry_run_dfs, saved_dfs):
        assert dry_run_df.dtypes == saved_df.dtypes and saved_df.count() == 1
        assert_same_rows(saved_df, dry_run_df)


def test_daily_job_rejects_invalid_key_length(spark, tmp_path):
    # Dummy keys: the job reads the first line, which is too short, even though the second is valid.
    data_dir = write_data_dir(
        tmp_path,
        id_key=[{"line_no": 1, "line_text": "short"}, {"line_no": 2, "line_text": KEY}],
    )
    with pytest.raises(ValueError, match="16, 24 or 32 bytes"):
        daily_load(spark, data_dir)


def test_container_job_defaults_to_yesterday_and_empty_rerun_clears_partition(
    spark, base
):
    uploads = frame(
        spark, "pings", [container_ping("old"), container_ping("new", day=yesterday())]
    )
    assert [
        row.uuid for row in run_containers(uploads, base, save=False).collect()
    ] == ["new"]
    assert not Path(base).exists()
    run_containers(uploads, base)
    run_containers(uploads, base, DAY)
    assert Path(f"{base}/containers_testpilottest/v1/submission_date={DAY}").is_dir()
    assert run_containers(frame(spark, "pings", []), base, DAY).isEmpty()
    assert [
        row.uuid for row in CONTAINER_TABLE.stored(spark, base).read().collect()
    ] == ["new"]


@pytest.mark.parametrize("max_writes", [0, 3, 5])
def test_interrupted_backfill_resumes_without_rewriting_completed_days(
    spark, uploads, key, base, max_writes
):
    backfill = Backfill(uploads, key, base, days_per_step=1)
    assert not backfill.run(max_writes=max_writes)
    completed_days = DAYS[: max_writes // 3]
    assert backfill.pending_days() == DAYS[len(completed_days) :]
    completed_files = {
        file
        for file in list_data_files(base)
        if file.parent.name[-8:] in completed_days
    }
    assert len(completed_files) == 3 * len(completed_days)

    assert replace(backfill, days_per_step=3).run()
    assert completed_files <= list_data_files(base) and not backfill.pending_days()
    for table in PING_TABLES:
        assert_same_rows(table.stored(spark, base).read(), table.convert(uploads, key))
    assert replace(backfill, name="again").pending_days(DAYS[1], DAYS[1]) == [DAYS[1]]


def test_reloads_only_partitions_with_late_pings_for_the_table(spark, key, base):
    on_time = [experiment_ping(day=day) for day in DAYS]
    arrival_time = NOON + timedelta(days=5)
    late = [
        experiment_ping(day=DAYS[0], stored_at=arrival_time),
        addon_ping(day=DAYS[1], stored_at=arrival_time),
    ]
    table = load_days(EXPERIMENT_TABLE, frame(spark, "pings", on_time), base, key)
    initial_files = list_data_files(base)
    assert (
        reload_late_partitions(
            EXPERIMENT_TABLE, frame(spark, "pings", on_time + late), base, key
        )
        == DAYS[:1]
    )
    assert {
        file.parent.name[-8:] for file in initial_files & list_data_files(base)
    } == set(DAYS[1:])
    assert table.read().count() == 4


def test_adding_a_column_leaves_old_partitions_unchanged(spark, uploads, base):
    load_days(CONTAINER_TABLE, uploads, base)
    old_partition = f"{base}/containers_testpilottest/v1/submission_date={DAYS[0]}"
    old_files = list_data_files(old_partition)
    table = load_with_added_columns(
        CONTAINER_TABLE, [PINNED_TABS], DAYS[1], uploads, base
    )
    assert (
        list_data_files(old_partition) == old_files
        and len(spark.read.parquet(old_partition).columns) == 11
    )
    assert_same_rows(
        table.read().select("submission_date", "pinnedTabsCount"),
        zip(DAYS, [None, 2, 2]),
    )


def test_declared_columns_are_typed_and_in_declared_order(spark, base):
    specs = [
        column_spec("notes", "words", "payload/words", "long"),
        column_spec("notes", "done", "done", "boolean"),
    ]
    uploads = frame(
        spark,
        "pings",
        [upload({"done": True, "payload": {"test": "@notes", "words": 3}})],
    )
    load_declared_tables(uploads, frame(spark, "column_specs", specs[::-1]), base)
    written_df = spark.read.parquet(f"{base}/notes/v1/submission={DAY}")
    assert written_df.dtypes == [("words", "bigint"), ("done", "boolean")]
    assert_same_rows(written_df, [(3, True)])


def test_sanitizes_colliding_column_names_and_unsafe_table_paths(spark, base):
    notes, unsafe_table, _ = parse_declared_tables(
        frame(spark, "column_specs", SCENARIOS["clashing declarations"]["column_specs"])
    )
    first_col, *renamed, day_col = notes.stored(spark, base).schema.names
    assert (first_col, day_col) == ("Title", "submission") and [
        name[:-13] for name in renamed
    ] == ["title", "submission"]
    assert Path(unsafe_table.stored(spark, base).path).parents[1] == Path(base)


def test_every_validated_upload_is_accepted_or_quarantined_unchanged(
    spark, data_folders, base
):
    uploads = read_uploads(spark, data_folders["awkward"])
    accepted_df, quarantined_df = validate_uploads(uploads, base)
    assert (
        accepted_df.filter("size(reasons) > 0").isEmpty() and not accepted_df.isEmpty()
    )
    assert_same_rows(
        accepted_df.union(quarantined_df).drop("reasons"),
        uploads.filter("doc_type LIKE 'testpilot%'"),
    )


def test_upload_deduplication_is_idempotent(spark, data_folders, base):
    uploads = read_uploads(spark, data_folders["awkward"])
    deduped_df = write_deduplicated_uploads(uploads, f"{base}/once").select(
        uploads.columns
    )
    assert deduped_df.exceptAll(uploads).isEmpty()
    assert_same_rows(
        write_deduplicated_uploads(deduped_df, f"{base}/twice").select(uploads.columns),
        deduped_df,
    )


def test_client_sampling_writes_a_readable_subset_and_is_idempotent(
    spark, data_folders, base
):
    summary = read_summary(spark, data_folders["awkward"])
    uploads = read_uploads(spark, data_folders["awkward"])
    first_dir = f"{base}/first"
    second_dir = f"{base}/second"
    sampled = write_client_sample(summary, uploads, first_dir, fraction=0.3)
    resampled = write_client_sample(
        read_summary(spark, first_dir),
        read_uploads(spark, first_dir),
        second_dir,
        fraction=0.3,
    )
    for source_df, sampled_df, resampled_df in zip(
        (summary, uploads), sampled, resampled
    ):
        assert sampled_df.exceptAll(source_df).isEmpty() and not sampled_df.isEmpty()
        assert_same_rows(resampled_df, sampled_df)
