"""Test the CLI commands in the order a scheduler would run them."""

from datetime import timedelta
from pathlib import Path

import pytest

from beaconframe.cli import main
from beaconframe.sources.inputs import read_export_cells, read_uploads
from beaconframe.sources.ping_store import PingStore
from beaconframe.sources.search_export import write_export_csv
from tests.support import rows
from tests.support.cipher import KEY, encrypt
from tests.support.rows import DAY, NOON

PINGS = [rows.addon_ping(), rows.container_ping(stored_at=NOON + timedelta(days=1))]


@pytest.fixture
def folder(spark, tmp_path):
    return rows.write_data_dir(
        tmp_path / "data",
        pings=[*PINGS, rows.experiment_ping(session=encrypt("install|1"))],
        main_summary=[rows.session(subsession_length=7200)],
        search_export=[{"udid": "install|1"}],
        deletion_requests=[{"request_id": 1, "client_id": "a", "requested_at": NOON}],
        column_specs=[
            rows.column_spec(
                "users", "user", "payload/payload/uuid", test="@testpilot-containers"
            )
        ],
    )


@pytest.fixture
def run(capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_daily_pipeline_from_ping_store_to_profile_query(
    spark, folder, base, tmp_path, run
):
    PingStore(spark, str(tmp_path / "store")).append(read_uploads(spark, folder))
    write_export_csv(read_export_cells(spark, folder), str(tmp_path / "csv"))
    (tmp_path / "key").write_text(KEY)
    common_args = ["--store", tmp_path / "store", "--base", base, "--day", DAY]
    daily_args = [
        "daily",
        *common_args,
        "--key-file",
        tmp_path / "key",
        "--export",
        tmp_path / "csv",
    ]

    assert (
        run(*daily_args, "--dry-run")
        == "addons: 1 rows\nexperiments: 1 rows\nsearches: 1 rows\n"
    )
    assert not Path(base).exists()
    run(*daily_args, "--search-files", "auto")
    assert run("containers", *common_args) == "containers: 1 rows\n"
    assert run("declared", *common_args, "--data", folder) == "users: 1 rows\n"
    assert run("profile", "--data", folder, "--base", base) == "profile: 1 rows\n"
    join_clause = "partner_profile_daily JOIN partner_search ON partner_client_id = client_id_partner"
    assert "|2.0 " in run(
        "sql", "--base", base, f"SELECT session_hours FROM {join_clause}"
    )


def test_backfill_then_reload_late_arrivals(folder, base, run):
    path_args = ["--data", folder, "--base", base]
    assert run("verify", *path_args).count("short") == 3
    run("backfill", *path_args, "--first-day", DAY)
    assert DAY not in run("verify", *path_args)
    assert "|u " in run(
        "sql", "--base", base, "SELECT uuid FROM containers_testpilottest"
    )
    assert run("late", *path_args).splitlines()[1:] == [
        "partner_testpilottest:",
        f"containers_testpilottest: {DAY}",
    ]
    assert DAY not in run("late", *path_args, "--since", "2017-02-12T12:00:01")


def test_profile_update_removes_erased_client(folder, base, tmp_path, run):
    run("backfill", "--data", folder, "--base", base)
    assert (
        run("update", "--data", folder, "--base", base, "--since", "2017-02-11")
        == "profile: 1 rows\n"
    )
    opt_out_dir = rows.write_data_dir(
        tmp_path / "later", pings=[*PINGS, rows.telemetry_setting_ping(enabled=False)]
    )
    assert run("erase", "--data", opt_out_dir, "--base", base).count(DAY) == 3
    assert run("update", "--data", folder, "--base", base) == "profile: 0 rows\n"


def test_daily_summary_merge_is_idempotent(folder, base, run):
    for _ in range(2):
        assert (
            run("clients", "--data", folder, "--base", base, "--day", DAY)
            == "clients: 1 rows\n"
        )
    assert "|7200 " in run("sql", "--base", base, "SELECT seconds FROM client_state")


def test_streams_process_available_inbox_files(spark, folder, base, tmp_path, run):
    read_uploads(spark, folder).write.parquet(str(tmp_path / "inbox"))
    write_export_csv(read_export_cells(spark, folder), str(tmp_path / "csv"))
    path_args = ["--data", folder, "--base", base, "--inbox"]
    assert (
        run("stream", "ping_tables", *path_args, tmp_path / "inbox")
        == "ping_tables: 3 rows\n"
    )
    assert "|install " in run(
        "sql", "--base", base, "SELECT partner_client_id FROM partner_testpilottest"
    )
    assert (
        run("stream", "addon_state", *path_args, tmp_path / "inbox")
        == "addon_state: 1 rows\n"
    )
    assert (
        run("stream", "search_attribution", *path_args, tmp_path / "csv")
        == "search_attribution: 1 rows\n"
    )


def test_missing_input_path_raises_without_writing_output(folder, base, tmp_path, run):
    with pytest.raises(FileNotFoundError, match="no ping store"):
        run(
            "containers", "--store", tmp_path / "mistyped", "--base", base, "--day", DAY
        )
    with pytest.raises(FileNotFoundError, match="no loaded table"):
        run("profile", "--data", folder, "--base", base)
    assert not Path(base).exists()


def test_runs_job_by_name(spark, folder, base, run):
    run("run", "client_first_use", "--data", folder, "--out", base)
    assert [tuple(row) for row in spark.read.parquet(base).collect()] == [("a", DAY)]
    with pytest.raises(SystemExit):
        run("run", "no_such_job")


def test_table_maintenance_commands(folder, base, run):
    run("containers", "--data", folder, "--base", base, "--day", DAY)
    assert DAY not in run("compact", "--base", base)
    assert (
        run("archive", "--base", base, "--as-of", "20170212", "--retention-days", 1)
        == ""
    )
    (expired_path,) = run(
        "archive", "--base", base, "--as-of", "20170213", "--retention-days", 1
    ).splitlines()
    assert expired_path.endswith(DAY) and Path(expired_path).exists()
    assert f"containers_testpilottest: {DAY}" in run(
        "erase", "--requested", "--data", folder, "--base", base
    )
