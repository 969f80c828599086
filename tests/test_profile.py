"""Tests for the profile rules, using a few hand-written client records."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from beaconframe.functions.crypto import PartnerKey
from beaconframe.plans.profile.build import (
    PROFILE_SCHEMA,
    ProfileRules,
    build_profile,
    extract_profile_events,
)
from beaconframe.plans.profile.events import EVENT_COUNTERS
from beaconframe.plans.profile.update import (
    upsert_affected_clients,
    get_keyed_profile_table,
)
from beaconframe.runtime import as_struct
from tests.support.cipher import KEY, encrypt
from tests.support.compare import assert_same_rows, list_data_files
from tests.support.rows import (
    NOON,
    PARTNER,
    addon_ping,
    experiment_ping,
    frame,
    session,
)


def build_test_events(spark, pings):
    return extract_profile_events(frame(spark, "pings", pings), PartnerKey(spark, KEY))


def build_test_profile(spark, pings, sessions, **rules):
    return build_profile(
        build_test_events(spark, pings),
        frame(spark, "main_summary", sessions),
        ProfileRules(**rules),
    )


def enrollment_pings(client="a", day="20170201"):
    return [addon_ping(client, day="20170120"), experiment_ping(client, day=day)]


def test_combines_pings_and_sessions_into_one_row_per_client_day(spark):
    pings = [addon_ping(addons={PARTNER: {"version": "1.2"}})] * 2
    events = ["enabled", *["disabled"] * 3, "other"]
    pings += [experiment_ping(event=event, session=encrypt("id|1")) for event in events]
    sessions = [
        session(
            searches=[("g", "u", 1), ("g", "u", 4)],
            is_default_browser=True,
            subsession_length=3600,
            os="Linux",
        ),
        session(
            searches=[("g", "u", 2), ("b", None, 1), ("z", "u", 0)],
            subsession_length=1800,
            normalized_channel="beta",
        ),
        session(),
    ]
    profile = build_test_profile(spark, pings, sessions)
    assert profile.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in as_struct(PROFILE_SCHEMA)
    ]
    (row,) = profile.collect()
    assert row[:10] == (
        "a",
        "id",
        "20170211",
        True,
        "1.2",
        "beta",
        None,
        None,
        1.5,
        None,
    )
    assert row.search_counts == {("g", "u"): 6, ("b", None): 1}
    assert row[11:] == (2, 6, 0, 0, 0, 0)


def test_missing_join_side_yields_nulls_and_empty_search_map(spark):
    profile = build_test_profile(
        spark,
        [addon_ping(), experiment_ping()],
        [session(day="20170212"), session("stranger")],
    )
    actual = profile.select(
        "date", "session_hours", F.size("search_counts"), "partner_enabled"
    )
    assert_same_rows(actual, [("20170211", None, 0, 1), ("20170212", 0.0, 0, None)])


@pytest.mark.parametrize(
    ("rules", "kept"),
    [
        ({}, ["20170118", "20170215", "20170601"]),
        ({"days_before": 15, "days_after": 14}, ["20170117", "20170118", "20170215"]),
    ],
)
def test_filters_sessions_to_window_around_first_use(spark, rules, kept):
    sessions = [
        session(day=day)
        for day in (
            "20170117",
            "20170118",
            "20170215",
            "20170601",
            "2017211",
            "bad",
            None,
        )
    ]
    assert (
        sorted(
            row.date
            for row in build_test_profile(
                spark, enrollment_pings(), sessions, **rules
            ).collect()
        )
        == kept
    )


def test_counter_event_mapping_is_configurable(spark):
    pings = [addon_ping(), experiment_ping(event="disabled")]
    (row,) = build_test_profile(
        spark, pings, [], counters=EVENT_COUNTERS | {"partner_enabled": "disabled"}
    ).collect()
    assert (row.partner_enabled, row.partner_disabled) == (1, 1)


def test_incremental_upsert_inserts_updates_and_deletes_only_affected_clients(
    either_path, base
):
    spark = either_path
    arrival_time = NOON + timedelta(days=1)
    pings = [
        *enrollment_pings("idle"),
        *enrollment_pings("busier"),
        *enrollment_pings("spoiled"),
        experiment_ping("joiner"),
    ]
    pings.append(addon_ping("joiner", day="20170212", stored_at=arrival_time))
    pings.append(experiment_ping("spoiled", stated_day="1", stored_at=arrival_time))
    sessions = [
        session(client, subsession_length=3600)
        for client in ("idle", "busier", "spoiled", "joiner")
    ]
    sessions.append(session("busier", subsession_length=3600, stored_at=arrival_time))
    events = build_test_events(spark, pings)
    summary = frame(spark, "main_summary", sessions)
    is_new = F.col("stored_at") > NOON

    table = get_keyed_profile_table(spark, base)
    table.upsert(
        "first", build_profile(events.filter(~is_new), summary.filter(~is_new))
    )
    initial_files = list_data_files(base)
    for label in ("arrivals", "arrivals", "same-arrivals-again"):
        upsert_affected_clients(
            table,
            label,
            events,
            summary,
            [events.filter(is_new), summary.filter(is_new)],
        )
        hours_df = table.read().select("client_id", "session_hours")
        assert_same_rows(hours_df, [("idle", 1.0), ("busier", 2.0), ("joiner", 1.0)])
    rewritten_df = spark.read.parquet(*map(str, list_data_files(base) - initial_files))
    assert sorted(row.client_id for row in rewritten_df.collect()) == [
        "busier",
        "joiner",
        "spoiled",
    ]
