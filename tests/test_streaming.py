"""Tests for streaming jobs across micro-batches, restarts and crashes."""

import itertools
from datetime import timedelta
from pathlib import Path

import pytest

from beaconframe.catalog.tables import ADDON_TABLE, PING_TABLES
from beaconframe.functions.crypto import PartnerKey
from beaconframe.plans.loads.daily import load_days
from beaconframe.runtime import create_local_df
from beaconframe.sources.folders import stream_parquet
from beaconframe.sources.search_export import stream_export_csv, write_export_csv
from beaconframe.streaming.client_time import ContainerSessions, EventWindows
from beaconframe.streaming.confirmations import InstallConfirmations
from beaconframe.streaming.live_tables import (
    AddonState,
    ClientDayUsage,
    SearchAttribution,
)
from beaconframe.streaming.pings import PingTableFeed, UniquePings
from tests.support.cipher import KEY, encrypt
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    DAY,
    NOON,
    SCHEMAS,
    addon_ping,
    container_ping,
    experiment_ping,
    frame,
    session,
    write_parquet_file,
)

HOUR = timedelta(hours=1)


class FileStreamSource:
    def __init__(self, spark, folder: Path, table: str = "pings"):
        folder.mkdir()
        self.folder = folder
        self.table = table
        self.numbers = itertools.count()
        self.stream = stream_parquet(spark, str(folder), SCHEMAS[table])

    def with_rows(self, *rows):
        write_parquet_file(
            self.folder / f"{next(self.numbers)}.parquet", self.table, rows
        )
        return self.stream


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


def simulate_crash_before_commit(base):
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(base).glob("stream_progress/*/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_ingestion_writes_daily_tables_exactly_once_after_crash(spark, inbox, base):
    key = PartnerKey(spark, KEY)
    job = PingTableFeed(spark, base, key)
    batch1 = [addon_ping(), experiment_ping(session=encrypt("id|1")), container_ping()]
    batch2 = [*batch1, addon_ping(day="20170101")]
    job.catch_up(inbox.with_rows(*batch1))
    simulate_crash_before_commit(base)
    job.catch_up(inbox.with_rows(*batch2))
    for table in PING_TABLES:
        assert_same_rows(
            table.stored(spark, base).read(),
            table.convert(frame(spark, "pings", batch1 + batch2), key),
        )


def test_streaming_ingestion_and_daily_load_cannot_share_tables(spark, inbox, base):
    key = PartnerKey(spark, KEY)
    uploads_df = frame(spark, "pings", [addon_ping()])
    load_days(ADDON_TABLE, uploads_df, f"{base}/loaded")
    with pytest.raises(ValueError, match="another base"):
        PingTableFeed(spark, f"{base}/loaded", key).catch_up(inbox.stream)
    PingTableFeed(spark, f"{base}/fed", key).catch_up(inbox.with_rows(addon_ping()))
    with pytest.raises(ValueError, match="another base"):
        load_days(ADDON_TABLE, uploads_df, f"{base}/fed")


def test_deduplicates_pings_across_restarts_regardless_of_delay(spark, inbox, base):
    original = addon_ping()
    other_app = original | {"app_name": "browser", "stored_at": NOON - 9000 * HOUR}
    UniquePings(spark, base).catch_up(inbox.with_rows(original, original))
    simulate_crash_before_commit(base)
    UniquePings(spark, base).catch_up(
        inbox.with_rows(original | {"stored_at": NOON + 9000 * HOUR}, other_app)
    )
    assert_same_rows(UniquePings(spark, base).read(), [original, other_app])


def test_future_event_time_does_not_drop_on_time_pings(spark, inbox, base):
    job = EventWindows(spark, base)
    late_cutoff = NOON - 24 * HOUR
    job.catch_up(
        inbox.with_rows(experiment_ping(), experiment_ping(created=NOON + 9000 * HOUR))
    )
    job.catch_up(inbox.with_rows(experiment_ping(created=late_cutoff)))
    late_ping = experiment_ping(created=late_cutoff - timedelta(seconds=1))
    job.catch_up(inbox.with_rows(experiment_ping(created=late_cutoff), late_ping))
    assert_same_rows(
        job.read(), [(NOON, "enabled", 1, 0), (late_cutoff, "enabled", 2, 86_400_000)]
    )
    assert_same_rows(job.read_untimely().select("reason"), [("future",), ("late",)])


def test_out_of_order_ping_merges_sessions_and_open_sessions_are_reported(
    spark, inbox, base
):
    job = ContainerSessions(spark, base)
    job.catch_up(
        inbox.with_rows(container_ping(created=NOON - HOUR), container_ping(event=None))
    )
    # Both sessions are still open, so this checks the aggregate field names in Spark's state store: max, count and sum.
    assert_same_rows(
        job.read(), [("u", NOON - HOUR, NOON - HOUR, 1, 1), ("u", NOON, NOON, 1, 0)]
    )
    job.catch_up(inbox.with_rows(container_ping(created=NOON - HOUR / 2)))
    merged_session = ("u", NOON - HOUR, NOON, 3, 2)
    assert_same_rows(job.read(), [merged_session])

    days_later = NOON + 72 * HOUR
    for _ in range(2):
        job.catch_up(
            inbox.with_rows(container_ping(created=days_later, stored_at=days_later))
        )
    assert_same_rows(spark.read.parquet(job.path), [merged_session])
    assert_same_rows(job.read(), [merged_session, ("u", days_later, days_later, 2, 2)])


def test_out_of_order_ping_does_not_overwrite_newer_addon_state(spark, inbox, base):
    job = AddonState(spark, base)
    (query,) = job.start(
        inbox.with_rows(addon_ping(event="disabled")), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert_same_rows(job.read(), [("a", "disabled", NOON, None, 1)])
    finally:
        query.stop()
    job.catch_up(inbox.with_rows(addon_ping(created=NOON - HOUR), addon_ping()))
    assert_same_rows(job.read(), [("a", "disabled", NOON, NOON - HOUR, 3)])


def test_usage_batch_replay_is_idempotent(spark, tmp_path, base):
    job = ClientDayUsage(spark, base)
    source = FileStreamSource(spark, tmp_path / "summary", "main_summary")
    row = session(
        searches=[("g", "u", 2)], subsession_length=1800, is_default_browser=False
    )
    job.catch_up(source.with_rows(row))
    simulate_crash_before_commit(base)
    job.catch_up(source.with_rows(row))
    assert_same_rows(job.read(), [("a", DAY, 2, 1.0, 4, False)])


def test_export_batch_replay_is_idempotent(spark, tmp_path, base):
    job = SearchAttribution(
        spark,
        base,
        create_local_df(spark, [("id", "DE")], "partner_client_id string, geo string"),
    )
    for batch_name in ("first", "second"):
        export_df = frame(
            spark, "search_export", [{"udid": "id|1", "selection_type": "query"}, {}]
        )
        write_export_csv(export_df, str(tmp_path / "csv" / batch_name))
        job.catch_up(stream_export_csv(spark, str(tmp_path / "csv")))
        simulate_crash_before_commit(base)
    assert_same_rows(job.read(), [(None, True, "DE", 2, 2), (None, False, None, 2, 0)])


def test_late_arriving_confirmations_update_enable_event(spark, inbox, tmp_path, base):
    job = InstallConfirmations(spark, base)
    experiments = FileStreamSource(spark, tmp_path / "experiments")
    weeks_later = NOON + 500 * HOUR
    job.catch_up(
        inbox.with_rows(addon_ping(), addon_ping(), addon_ping(stored_at=weeks_later)),
        experiments.stream,
    )
    assert_same_rows(job.read(), [("a", NOON, 0, None), ("a", weeks_later, 0, None)])

    resent = [
        experiment_ping(
            event="partnerEnabled", document_id="d", stored_at=NOON + n * HOUR
        )
        for n in (-2, -1, 1)
    ]
    outside_window = experiment_ping(
        event="partnerInstalled", stored_at=NOON + HOUR + timedelta(microseconds=1)
    )
    job.catch_up(inbox.stream, experiments.with_rows(*resent, outside_window))
    simulate_crash_before_commit(base)
    job.catch_up(
        inbox.stream,
        experiments.with_rows(
            experiment_ping(event="partnerInstalled", stored_at=NOON + HOUR)
        ),
    )
    assert_same_rows(
        job.read(), [("a", NOON, 2, NOON - HOUR), ("a", weeks_later, 0, None)]
    )
