"""Test jobs against hand-computed results, using inputs at and around each job's boundary values."""

import pytest

from beaconframe.jobs import discover_folder_jobs
from tests.support.compare import assert_same_rows
from tests.support.rows import DAY, NOON, PARTNER, format_client_timestamp
from tests.support.scenes import HOUR, MAX_INT64

OVERFLOW_HOURS = (MAX_INT64 + 60) / 3600
CONTAINERS_ADDON_ID = "@testpilot-containers"

EXPECTED = {
    "three participants": {
        "client_first_use": [("a", DAY), ("b", "20170212"), ("c", "20170213")],
        # "a" installs exactly at its enrollment time, but its visit is too early to count; "b" has no install event.
        "enrollment_funnel": [(DAY, 2, 1, 1, 0)],
        # The 18th is day 7 (week 1) for "a" but day 6 (week 0) for "b".
        "cohort_retention": [
            ("20170206", 0, 2, 2, 1.0),
            ("20170206", 1, 2, 1, 0.5),
            ("20170213", 0, 1, 1, 1.0),
        ],
        "uninstall_survival": [
            (0, 3, 1, 0, 2 / 3),
            (6, 2, 0, 1, 2 / 3),
            (7, 1, 1, 0, 0.0),
        ],
        # Only "x" is a control: "y" has no earlier row, and "d" sent a ping.
        "matched_control_effect": [(DAY, "release", 1, 1, 4.0, -1.0, 5.0)],
        "usage_before_after": [
            ("a", DAY, 1, 2, 1.0, OVERFLOW_HOURS, 2, 6),
            ("b", "20170212", 0, 0, 0.0, 0.0, 0, 0),
            ("c", "20170213", 0, 0, 0.0, 0.0, 0, 0),
        ],
        "usage_by_relative_day": [
            (-14, 1, 1.0, 2.0, 2.0, 0.0),
            (0, 1, OVERFLOW_HOURS, 5.0, 5.0, 1.0),
            (13, 1, 0.0, 1.0, 1.0, 0.0),
            (14, 1, 0.0, 100.0, 100.0, 0.0),
        ],
        "other_addon_uninstalls": [("x", 2, 1, 1.0), ("y", 1, 1, 2.0)],
        # The window includes January 28 (14 days before first use) but not January 27 (15 days before).
        "participant_summary_window": [
            (
                "a",
                DAY,
                day,
                "release",
                None,
                is_default,
                seconds,
                None,
                [{"engine": "g", "source": "bar", "count": n}],
            )
            for day, is_default, seconds, n in (
                ("20170128", None, 3600, 2),
                (DAY, None, MAX_INT64, 5),
                (DAY, True, 60, 0),
                ("20170224", None, None, 1),
                ("20170225", None, None, 100),
            )
        ],
        "profile_count_checks": [(3, 1, 4, 1, 4, 1)],
        "experiment_client_day": [
            ("a", DAY, 0, 0, 1, 0, 1, 0, 1, 1),
            ("a", "20170218", 0, 0, 0, 0, 0, 1, 0, 0),
            ("b", "20170212", 0, 0, 1, 0, 0, 0, 0, 0),
            ("b", "20170218", 0, 0, 0, 0, 0, 0, 1, 0),
            ("c", "20170213", 0, 0, 0, 0, 0, 1, 0, 0),
            ("d", DAY, 1, 0, 0, 0, 0, 0, 0, 0),
        ],
    },
    "an absurd day": {
        "summary_client_day": [
            ("a", DAY, 2, OVERFLOW_HOURS, 11, 1, 0, 1, True, None, "Linux", None)
        ],
        "client_state_upsert": [
            ("a", DAY, DAY, 2, OVERFLOW_HOURS, NOON, None, "Linux", None)
        ],
        "stream_client_day_upsert": [("a", DAY, 2, OVERFLOW_HOURS, 11, True)],
        "usage_by_addon_state": [(DAY, "enabled", 2, 1, OVERFLOW_HOURS, 11)],
        "cloned_client_report": [("a", 1, 1, 2, 2, 1, 1.0)],
        "summary_validation": [(DAY, 3, 0, 1, 0, 0, 1, 0, 1)],
        # The share denominator includes the sixth-ranked engine but excludes the engine with a negative count.
        "search_engine_share": [
            (DAY, "bar", rank, engine, searches, searches / 12)
            for rank, (engine, searches) in enumerate(
                [("a", 4), ("B", 2), ("b", 2), (None, 2), ("c", 1)], 1
            )
        ],
        # The channel is null in the input, so only rolled_up distinguishes its rows from the subtotals.
        "usage_breakdown": [
            (None, os_name, enrolled, grouping_id + (enrolled is None), *metrics)
            for grouping_id, os_name in (
                (0, "Linux"),
                (2, None),
                (4, "Linux"),
                (6, None),
            )
            for enrolled, metrics in (
                (True, (2, 1, OVERFLOW_HOURS, 11, 1)),
                (False, (1, 0, 1.0, 0, 0)),
                (None, (3, 1, OVERFLOW_HOURS + 1, 11, 1)),
            )
        ],
    },
    "window edges": {
        "active_clients_rolling": [
            (f"201701{day}", None, 1, weekly, monthly)
            for day, weekly, monthly in (
                ("01", 1, 1),
                ("07", 2, 2),
                ("08", 2, 3),
                ("28", 1, 4),
                ("29", 2, 4),
            )
        ],
    },
    "changing engines": {
        "default_engine_switches": [("x", "y", 1, 1, 1), ("y", "x", 1, 1, 0)],
        # The latest summary row is 14 days before one visit and 15 days before the other.
        "content_search_vs_default": [("x", "q", 1, 1, 1.0), (None, "q", 1, 1, 1.0)],
    },
    "switching on and off": {
        "addon_state_spells": [
            ("a", "enabled", NOON, NOON + 2 * HOUR, 2),
            ("a", "disabled", NOON + 2 * HOUR, NOON + 3 * HOUR, 1),
            ("a", "enabled", NOON + 3 * HOUR, None, 1),
        ],
    },
    "a new version": {
        # The 7-day lookback from the 11th includes the 4th but not the 3rd; the three pings from "b" count once.
        "ping_field_drift": [
            ("addon", "partner_version", "20170204", 1, 1.0, "1", 1.0),
            ("addon", "partner_version", DAY, 2, 0.5, "1", -0.5),
            *(
                ("addon", field, day, clients, 0.0, None, 0.0)
                for field in ("geo", "locale", "channel", "os")
                for day, clients in (("20170204", 1), (DAY, 2))
            ),
        ],
        "addon_version_adoption": [
            ("20170203", "9", 1, 1, 1.0),
            ("20170204", "1", 1, 1, 1.0),
            (DAY, "1", 1, 0, 0.5),
            (DAY, "2", 1, 1, 0.5),
        ],
        "submission_delay_profile": [
            ("testpilot", None, "future", 2, 2, 1 / 3),
            ("testpilot", None, "same_day", 4, 2, 2 / 3),
        ],
        "daily_volume_anomalies": [
            *(
                ("addon", f"2017020{day}", int(day < 5), None, None)
                for day in range(3, 10)
            ),
            ("addon", "20170210", 0, 0, "normal"),
            ("addon", DAY, 4, 0, "high"),
            *(
                (
                    kind,
                    f"201702{day:02d}",
                    0,
                    *((0, "normal") if day >= 10 else (None, None)),
                )
                for kind in ("experiment", "container")
                for day in range(3, 12)
            ),
        ],
    },
    "opening tabs": {
        # The gap before the second container opens is exactly 30 minutes; the gap before the third is 1 ms longer.
        "container_switches": [(0, 1, 1, 1, 1.0)],
        "container_user_daily": [
            ("u", DAY, 3, 3, 2, None, None, None, True),
            ("u", "20170212", 1, 1, 1, None, None, None, False),
        ],
        "container_feature_use": [
            ("open-tab", None, 4, 1, 1, 1.0),
            (None, None, 1, 0, 0, 0.0),
        ],
        "experiment_overlap": [(CONTAINERS_ADDON_ID, PARTNER, 1, 2, 1, 0, 0.5)],
    },
    "four clicks": {
        "landing_position_curve": [
            (None, 3, 0, 1, 1 / 3, 1 / 3),
            (None, 3, 1, 2, 2 / 3, 1.0),
        ],
        "search_time_percentiles": [("selection_time", None, 3, 20, 30, 30, 30)],
        "search_outcomes": [(DAY, None, 4, 1, 4, 0, 0, 0, 0, 0)],
        "search_table_load": [
            (
                "p",
                "2017-02-11 09:30:00",
                True,
                None,
                3,
                False,
                None,
                "click",
                None,
                False,
                position,
            )
            + (False, False, None, time, None, None)
            for position, time in ((0, 10), (1, 20), (1, 30), (None, -1))
        ],
        "search_conversion_audit": [
            ("selection_index", 0, 1, 3, "1.5"),
            *(
                (name, 0, 0, 4, None)
                for name in ("final_result_list_backend_result_count", "selection_time")
            ),
            *(
                (name, 4, 0, 0, None)
                for name in (
                    "selection_query_length",
                    "total_signal_count",
                    "selection_element",
                )
            ),
            *(
                (f"final_result_list_{name}", 4, 0, 0, None)
                for name in ("show_time", "contains_history")
            ),
        ],
    },
    "tampered bodies": {
        "addon_events_daily": [
            (
                "a",
                format_client_timestamp(NOON),
                *[None] * 5,
                True,
                "1.2",
                "enabled",
                PARTNER,
                "@testpilot-addon",
                DAY,
            )
        ]
        * 2,
        "ping_routing_audit": [(DAY, "addon", 2, 1 / 3), (DAY, "unreadable", 4, 2 / 3)],
        "ping_quarantine": [
            (document_id, "testpilot", DAY, ["unreadable"])
            for document_id in (
                "closes the list",
                "closes with two",
                "ends the wrapper",
                "too deep",
            )
        ],
        "ping_path_inventory": [
            ("testpilot", "@testpilot-addon", path, json_type, 2, DAY, DAY)
            for json_type, paths in (
                ("string", "clientId creationDate meta/submissionDate payload/test"),
                (
                    "object",
                    "meta environment environment/addons environment/addons/activeAddons payload",
                ),
                ("array", "payload/events"),
            )
            for path in paths.split()
        ],
    },
    "confusable shapes": {
        "ping_path_inventory": [
            ("testpilottest", None, "a", "number", 2, DAY, "20170212"),
            ("testpilottest", None, "b", "number", 3, DAY, "20170212"),
            ("testpilottest", None, "a", "object", 1, DAY, DAY),
            ("testpilottest", None, "list", "array", 3, DAY, DAY),
            *(
                ("testpilottest", None, path, "number", 1, DAY, DAY)
                for path in ("a: BIGINT, b", "A", "a/b")
            ),
        ],
    },
    "late and resent": {
        # A ping stored at midnight counts as late; one stored an hour before midnight does not.
        "late_ping_rerun": [(DAY, 1, 2, True), ("20170212", 1, 1, False)],
        "ping_store_scan": [
            ("d", NOON, True, "a", PARTNER, None),
            ("d", NOON + 12 * HOUR, True, "a", PARTNER, 1),
        ],
        "container_column_added": [
            *((f"201702{day}", 1, 0, None) for day in ("03", "04", "19")),
            ("20170220", 1, 1, 2),
        ],
        "daily_backfill_restart": [
            ("partner_testpilottest", DAY, 2, 1),
            ("partner_testpilottest", "20170212", 1, 1),
            *(
                ("containers_testpilottest", f"201702{day}", 1, int(day != "04"))
                for day in ("03", "04", "19", "20")
            ),
        ],
        # February 4 is on the retention boundary, exactly 30 days before the last run.
        "daily_table_expiry": [
            ("partner_testpilottest", DAY, "enabled", False, 2, 1),
            ("partner_testpilottest", "20170212", "enabled", False, 1, 1),
            ("containers_testpilottest", "20170203", "open-tab", True, 1, 1),
            ("containers_testpilottest", "20170204", None, False, 1, 0),
            *(
                ("containers_testpilottest", day, "open-tab", False, 1, 1)
                for day in ("20170219", "20170220")
            ),
        ],
    },
    "mistyped fields": {
        "container_events_daily": [
            ("u", None, 2, None, "open-tab", *[None] * 5, CONTAINERS_ADDON_ID, DAY)
        ],
        "experiment_session_summary": [
            ("a", "s", 3, 1, NOON, NOON + HOUR, 2, 1, ["", "q"]),
            ("a", "S", 1, 0, None, None, 0, 0, []),
        ],
        "column_spec_audit": [
            ("notes", "n", "n", "long", 1, 1, DAY, "mistyped"),
            ("notes", "t", "t", "string", 1, 0, DAY, "ok"),
            ("notes", "gone", "gone", "string", 0, 0, None, "never_filled"),
            ("notes", None, "payload/test", "string", 2, 0, DAY, "undeclared"),
        ],
        # A later null overwrites the count for "h", and the counts for "z" sum to zero.
        "search_counts_daily": [("a", DAY, "g", "bar", 6), ("a", DAY, None, None, 1)],
    },
    "tied copies": {
        # Deduplication prefers the earliest stored_at over an earlier submission day; null bodies sort last on ties.
        "ping_resend_removal": [
            ("d", "testpilottest", DAY, "Browser", NOON, 2, 3, 2),
            ("D", "testpilottest", DAY, "Browser", NOON, None, 1, 1),
        ],
    },
    "clocks and weeks": {
        "client_clock_offsets": [
            ("b", 1, -31, -31, "ahead"),
            ("c", 1, -30, -30, "plausible"),
            ("d", 3, 31, 40, "behind"),
            ("e", 2, 31, 31, "plausible"),
            ("f", 3, 30, 40, "plausible"),
        ],
        "client_growth_accounting": [
            ("20170130", False, 1, 1, 0, 0, 0),
            ("20170206", False, 1, 0, 1, 0, 0),
            ("20170213", False, 0, 0, 0, 0, 1),
            ("20170220", False, 1, 0, 0, 1, 0),
        ],
    },
    "clashing declarations": {
        "configured_tables_load": [
            ("notes", "Title", DAY, "x", 1),
            ("notes", "Title", DAY, None, 1),
            ("notes", "title", DAY, "1", 1),
            ("notes", "title", DAY, "true", 1),
            ("notes", "submission", DAY, None, 2),
            ("../a:b", "", DAY, "1", 1),
            ("sound", "n", DAY, "1", 1),
        ],
    },
}


@pytest.mark.parametrize(
    ("job", "data"),
    [
        (discover_folder_jobs()[name], data)
        for data in EXPECTED
        for name in EXPECTED[data]
    ],
)
def test_job_matches_hand_computed_result(job, data, result):
    assert_same_rows(result.to_pylist(), EXPECTED[data][job.__name__])
