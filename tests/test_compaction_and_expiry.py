"""Test that partition compaction and expiry lose no data, regardless of where they are interrupted."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from beaconframe.catalog.tables import ADDON_TABLE
from beaconframe.plans.loads.compaction import Compaction, daily_table_compaction
from beaconframe.plans.loads.daily import load_days
from beaconframe.plans.loads.erasure import erase_opted_out
from beaconframe.plans.loads.expiry import (
    archive_expired_days,
    get_archive_table,
    read_event_history,
)
from beaconframe.sources.folders import ScratchDirectory
from tests.support.compare import assert_same_rows, list_data_files, collect_records
from tests.support.rows import (
    DAY,
    NOON,
    addon_ping,
    container_ping,
    frame,
    telemetry_setting_ping,
    write_data_dir,
)

NEXT_DAY = "20170212"


def _append_batches(spark, base, *batches):
    table = ADDON_TABLE.stored(spark, base)
    for pings in batches:
        table.append(ADDON_TABLE.convert(frame(spark, "pings", pings)))
    return table


def _count_files_by_partition(table):
    return {day: size.files for day, size in table.file_sizes().items()}


def test_compacts_only_fragmented_partitions_and_preserves_duplicates_and_nulls(
    spark, base
):
    batch = [
        addon_ping("a"),
        addon_ping(None, None),
        addon_ping(day=""),
        addon_ping(day="2017/1%"),
    ]
    table = _append_batches(spark, base, batch, [*batch, addon_ping(day=NEXT_DAY)])
    expected_rows = collect_records(table.read())
    untouched_files = list_data_files(table.day_folders()[NEXT_DAY])

    assert Compaction(spark, base, ADDON_TABLE).run() == ["", "2017/1%", DAY]
    assert_same_rows(table.read(), expected_rows)
    assert set(_count_files_by_partition(table).values()) == {1}
    assert untouched_files < list_data_files(base) == list_data_files(table.path)
    assert Compaction(spark, base, ADDON_TABLE).run() == []


def test_partition_above_target_size_is_split_into_multiple_files(spark, base):
    table = _append_batches(
        spark,
        base,
        *([addon_ping(f"{batch_id}-{i}") for i in range(20)] for batch_id in range(3)),
    )
    Compaction(
        spark, base, ADDON_TABLE, target_bytes=table.file_sizes()[DAY].bytes - 1
    ).run()
    assert _count_files_by_partition(table) == {DAY: 2} and table.read().count() == 60


def test_compaction_preserves_each_partition_schema(spark, base):
    table = _append_batches(
        spark, base, [addon_ping(), addon_ping(day=NEXT_DAY)], [addon_ping()]
    )
    table.append(
        ADDON_TABLE.convert(
            frame(spark, "pings", [addon_ping(day=NEXT_DAY)])
        ).withColumn("added", F.lit(7))
    )
    Compaction(spark, base, ADDON_TABLE).run()
    (old_schema_file,), (new_schema_file,) = (
        list_data_files(table.day_folders()[day]) for day in (DAY, NEXT_DAY)
    )
    assert pq.read_schema(old_schema_file).names == table.schema.names[:-1]
    assert set(pq.ParquetFile(new_schema_file).read()["added"].to_pylist()) == {None, 7}


@pytest.mark.parametrize(
    ("steps", "lost"),
    [(1, "nothing"), (1, "copy"), (1, "file"), (1, "day"), (2, "file")],
)
def test_restarted_compaction_does_not_lose_or_duplicate_rows(spark, base, steps, lost):
    table = _append_batches(
        spark, base, *[[addon_ping("a"), addon_ping("b", day=NEXT_DAY)]] * 2
    )
    expected_rows = collect_records(table.read())
    job = Compaction(spark, base, ADDON_TABLE)
    assert job.run(max_steps=steps) == []
    # Simulate the missing files that an interrupted write would cause.
    if lost == "copy":
        min(list_data_files(base) - list_data_files(table.path)).unlink()
    elif lost == "file":
        min(list_data_files(table.day_folders()[DAY])).unlink()
    elif lost == "day":
        shutil.rmtree(table.day_folders()[DAY])
    job.run()
    assert_same_rows(table.read(), expected_rows)
    assert _count_files_by_partition(table) == {DAY: 1, NEXT_DAY: 1}


def test_restarted_compaction_does_not_revert_erasure_or_reload(spark, base):
    table = _append_batches(
        spark, base, *[[addon_ping("a"), addon_ping("b", day=NEXT_DAY)]] * 2
    )
    Compaction(spark, base, ADDON_TABLE).run(max_steps=1)
    erase_opted_out(
        frame(spark, "pings", [telemetry_setting_ping("a", False)]), base, [ADDON_TABLE]
    )
    load_days(
        ADDON_TABLE,
        frame(spark, "pings", [addon_ping(client, day=NEXT_DAY) for client in "bbc"]),
        base,
    )
    Compaction(spark, base, ADDON_TABLE).run()
    assert_same_rows(table.read().select("client_id"), [("b",), ("b",), ("c",)])


def test_compaction_report_counts_one_file_per_half_day(spark, tmp_path):
    before_noon = NOON - timedelta(microseconds=1)
    pings = [
        addon_ping("a", stored_at=before_noon),
        addon_ping("a"),
        addon_ping(None),
        container_ping(),
        container_ping(),
    ]
    report_df = daily_table_compaction(
        spark, write_data_dir(tmp_path, pings=pings)
    ).drop("bytes_before")
    assert_same_rows(
        report_df,
        [
            ("partner_testpilot", DAY, 3, 1, 2, 1),
            ("containers_testpilottest", DAY, 2, 1, 1, 1),
        ],
    )


def test_archived_totals_survive_reruns_and_partially_deleted_partitions(spark, base):
    expired_pings = [
        addon_ping("a", day="20170203"),
        addon_ping(None, None, day="20170203"),
    ]
    table = _append_batches(
        spark,
        base,
        expired_pings,
        [*expired_pings, addon_ping(day="20170204"), addon_ping(day="20161341")],
    )
    original_files = list_data_files(table.path)
    expired_dir = table.day_folders()["20170203"]
    expected = [
        ("20170203", "enabled", True, 2, 1),
        ("20170203", None, True, 2, 0),
        ("20170204", "enabled", False, 1, 1),
        ("20161341", "enabled", False, 1, 1),
    ]

    def archive_and_verify():
        expired_paths = archive_expired_days(spark, base, "20170306", 30, [ADDON_TABLE])
        assert_same_rows(
            read_event_history(spark, base, [ADDON_TABLE]).drop("table_name"), expected
        )
        return expired_paths

    assert (
        archive_and_verify() == [expired_dir]
        and list_data_files(table.path) == original_files
    )
    # Simulate an interrupted archive write, then an interrupted partition deletion.
    min(list_data_files(get_archive_table(spark, base, ADDON_TABLE).path)).unlink()
    assert archive_and_verify() == [expired_dir]
    min(list_data_files(expired_dir)).unlink()
    assert archive_and_verify() == [expired_dir]
    shutil.rmtree(expired_dir)
    assert archive_and_verify() == []


def test_scratch_directory_refuses_to_remove_external_paths(spark, tmp_path):
    scratch_dir = ScratchDirectory(spark, "trial", str(tmp_path))
    for external_path in (
        str(tmp_path),
        f"{scratch_dir.path}/..",
        f"{scratch_dir.path}-other",
    ):
        with pytest.raises(ValueError):
            scratch_dir.remove(external_path)
    scratch_dir.remove(scratch_dir.path)
    assert tmp_path.exists() and not Path(scratch_dir.path).exists()
