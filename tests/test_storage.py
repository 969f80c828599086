"""Tests for sources, sinks and the shared directory."""

import itertools
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from beaconframe.runtime import (
    as_struct,
    collect_bounded,
    create_local_df,
    new_scratch_path,
    session_settings,
    get_shared_dir,
)
from beaconframe.sinks.keyed import KeyedTable
from beaconframe.sinks.tables import (
    NO_FILE_LIMIT,
    DayPartitionedTable,
    FullRefreshTable,
    table_path,
)
from beaconframe.sources.folders import working_folder
from beaconframe.sources.inputs import read_key_file
from beaconframe.sources.ping_store import PingStore
from beaconframe.sources.search_export import (
    EXPORT_COLUMNS,
    read_export_csv,
    stream_export_csv,
    write_export_csv,
)
from tests.support.cipher import KEY, RETIRED_KEY, encrypt
from tests.support.compare import assert_same_rows, list_data_files
from tests.support.rows import DAY, NOON, frame, upload

SCHEMA = "n bigint, day string"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


@pytest.mark.parametrize("max_files", [1, NO_FILE_LIMIT])
def test_replace_days_overwrites_or_clears_only_requested_partitions(
    spark, base, rows, max_files
):
    table = DayPartitionedTable(spark, base, as_struct(SCHEMA), "day")
    days = ["20170101", "20170102", "20170103", "a/b%", ""]
    table.replace_days(rows(*enumerate(days)), days, max_files)
    assert_same_rows(table.read(), enumerate(days))
    original_files = list_data_files(f"{base}/day=20170103")

    table.replace_days(
        rows((7, "20170101"), (8, "20170103")),
        ["20170101", "20170102", "a/b%", ""],
        max_files,
    )
    assert_same_rows(table.read(), [(7, "20170101"), (2, "20170103")])
    assert list_data_files(f"{base}/day=20170103") == original_files
    assert_same_rows(table.read_day("20170101"), [(7, "20170101")])
    assert table.read_day("20170102").isEmpty() and table.read_day("20991231").isEmpty()


@pytest.mark.parametrize("max_files", [1, 3])
def test_writes_respect_max_files(spark, base, max_files):
    df = spark.range(0, 200_000, numPartitions=16).select(
        F.xxhash64("id").alias("n"), F.lit(DAY).alias("day")
    )
    DayPartitionedTable(spark, f"{base}/daily", as_struct(SCHEMA), "day").replace_days(
        df, [DAY], max_files
    )
    FullRefreshTable(spark, f"{base}/whole", as_struct(SCHEMA)).replace(df, max_files)
    assert (
        1
        <= len(list_data_files(f"{base}/daily"))
        <= max_files
        == len(list_data_files(f"{base}/whole"))
    )


def test_full_refresh_overwrites_all_existing_rows(spark, base, rows):
    table = FullRefreshTable(spark, base, as_struct(SCHEMA))
    assert table.read().isEmpty()
    table.replace(rows((1, "a"), (2, "b")), max_files=2)
    table.replace(rows((3, "c")))
    assert_same_rows(table.read(), [(3, "c")])


@pytest.mark.parametrize("name", ["", "..", "a/b", "s3:", "all*"])
def test_table_path_rejects_unsafe_names(name):
    with pytest.raises(ValueError):
        table_path("/base", name)


@pytest.mark.parametrize("max_changes", [1, 16])
def test_keyed_table_inserts_updates_and_deletes_once_per_label(
    spark, base, rows, max_changes
):
    table = KeyedTable(spark, base, SCHEMA, ("day",), max_changes)
    assert table.upsert("first", rows((1, "a"), (2, "b"), (3, None)))
    snapshot_df = table.read()
    assert table.upsert(
        "second",
        rows((None, "a"), (30, None), (4, "d"), (0, "b")),
        deleted=F.expr("day <=> 'b'"),
    )
    assert not table.upsert("first", rows((99, "a")))
    assert_same_rows(table.read(), [(None, "a"), (30, None), (4, "d")])
    assert_same_rows(snapshot_df, [(1, "a"), (2, "b"), (3, None)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == min(
        2, max_changes
    )


def test_keyed_table_ignores_uncommitted_upsert(spark, base, rows):
    table = KeyedTable(spark, base, SCHEMA, ("day",))
    table.upsert("first", rows((1, "a")))
    table.upsert("second", rows((2, "a"), (2, "lost")))
    next(Path(base).glob("*second/_SUCCESS")).unlink()
    assert_same_rows(table.read(), [(1, "a")])
    assert table.upsert("second", rows((3, "a")))
    assert_same_rows(table.read(), [(3, "a")])


def test_ping_store_round_trips_uploads_and_prunes_partitions(spark, base):
    selected = [
        upload(body, stored_at=NOON + timedelta(microseconds=1))
        for body in (None, "", '{"cut\n', {"a": "ü"})
    ]
    excluded = [
        upload({}, day="20170212"),
        upload({}, "crash"),
        upload({}, app_name="browser"),
    ]
    excluded.append(upload({}, "", app_name="a/b*"))
    store = PingStore(spark, base)
    store.append(frame(spark, "pings", selected + excluded))
    fetched_df = store.fetch("testpilottest", DAY, "Browser")
    assert_same_rows(fetched_df, selected)
    partition_path = f"/doc_type=testpilottest/submission_date={DAY}/app_name=Browser/"
    assert all(partition_path in file for file in fetched_df.inputFiles())
    assert_same_rows(store.fetch(), selected + excluded)
    assert store.fetch("testpilottest", "19990101", "Browser").isEmpty()


@pytest.mark.parametrize("multi_line", [False, True])
def test_export_reader_resolves_columns_by_name_and_keeps_ragged_rows(
    spark, tmp_path, multi_line
):
    header = ",".join(["extra", *reversed(EXPORT_COLUMNS)])
    (tmp_path / "export.csv").write_bytes(
        f'{header}\r\nx,"a,""b""\\"{"," * 13}last\r\nx, short \r\n'.encode()
    )
    export_df = read_export_csv(spark, str(tmp_path / "export.csv"), multi_line)
    assert_same_rows(
        export_df.select("selection_source", "udid"),
        [('a,"b"\\', "last"), (" short ", None)],
    )


def _write_export(folder, udids, header_terminator="\n", row_terminators=("\n",)):
    rows = (
        f"{udid}{',' * 13}backend{eol}"
        for udid, eol in zip(udids, itertools.cycle(row_terminators))
    )
    folder.mkdir()
    (folder / "export.csv").write_bytes(
        "".join([",".join(EXPORT_COLUMNS), header_terminator, *rows]).encode()
    )
    return str(folder)


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
def test_export_reader_handles_mixed_line_endings(
    spark, tmp_path, header_end, multi_line
):
    path = _write_export(tmp_path / "csv", range(100), header_end, ["\n", "\r\n"])
    export_df = read_export_csv(spark, path, multi_line).select(
        "udid", "selection_source"
    )
    assert_same_rows(export_df, [(str(udid), "backend") for udid in range(100)])


@pytest.mark.parametrize("split_bytes", [4000, 2**30])
def test_unbalanced_quotes_do_not_drop_rows_or_prevent_file_splitting(
    spark, tmp_path, split_bytes
):
    # Synthetic edge cases: a quote inside a field and an unclosed quote.
    path = _write_export(
        tmp_path / "csv", ['5" screen', '"unclosed', *range(1000)], "\r\n"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        export_df = read_export_csv(spark, path)
        assert (export_df.select(F.spark_partition_id()).distinct().count() > 1) == (
            split_bytes == 4000
        )
        writer = stream_export_csv(spark, path).writeStream.trigger(availableNow=True)
        writer.start(
            str(tmp_path / "streamed"), checkpointLocation=str(tmp_path / "progress")
        ).awaitTermination()
        assert_same_rows(spark.read.parquet(str(tmp_path / "streamed")), export_df)
        udids = [row.udid for row in export_df.collect()]
    assert len(udids) == 1002 and {'5" screen', *map(str, range(1000))} < set(udids)


def test_export_csv_round_trips_arbitrary_text(spark, tmp_path):
    # Synthetic edge cases: values that a CSV writer or reader is likely to alter.
    texts = [
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        '"',
        '""',
        '\\"',
        "a\0b",
        "\0",
        "\ufeffa",
        "\t",
        " ",
        "#",
        "x" * 50_000,
    ]
    rows = [dict.fromkeys(EXPORT_COLUMNS, text) for text in texts]
    export_df = frame(
        spark, "search_export", [*rows, {}, dict(zip(EXPORT_COLUMNS, EXPORT_COLUMNS))]
    )
    write_export_csv(export_df, str(tmp_path / "csv"))
    assert_same_rows(
        read_export_csv(spark, str(tmp_path / "csv"), multi_line=True), export_df
    )


def test_read_key_file_uses_first_line(spark, tmp_path):
    (tmp_path / "key").write_text(f"{KEY}\n{RETIRED_KEY}\n")
    key = read_key_file(spark, str(tmp_path / "key"))
    assert spark.range(1).select(key.decrypt(F.lit(encrypt("id")))).first()[0] == "id"


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first = new_scratch_path(spark, "job")
    second = new_scratch_path(spark, "job")
    assert first != second and first.startswith(get_shared_dir(spark))


def test_working_folder_deletes_only_its_own_directory_on_error(spark):
    with working_folder(spark, "job") as outer_dir:
        with pytest.raises(ZeroDivisionError), working_folder(
            spark, "job"
        ) as inner_dir:
            Path(inner_dir, "file").touch()
            raise ZeroDivisionError
        assert Path(outer_dir).is_dir() and not Path(inner_dir).exists()


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="at most 2 numbers"):
        collect_bounded(spark.range(3), 2, "numbers")


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.beaconframe.unset": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.beaconframe.unset", None) is None
