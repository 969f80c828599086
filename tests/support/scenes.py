"""Synthetic datasets small enough that expected results can be computed by hand."""

from datetime import timedelta

from tests.support.rows import (
    NOON,
    PARTNER,
    addon_ping,
    format_client_timestamp,
    column_spec,
    container_ping,
    experiment_ping,
    session,
    upload,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
MAX_INT64 = 2**63 - 1


def _search_session(client_id: str, day: str, search_count: int, **columns) -> dict:
    return session(
        client_id,
        day,
        [("g", "bar", search_count)],
        normalized_channel="release",
        **columns,
    )


def _container_open_ping(container_id: int, offset: timedelta, **options) -> dict:
    return container_ping(
        counters={"userContextId": container_id}, created=NOON + offset, **options
    )


def _visit_ping(day: str) -> dict:
    payload = {
        "test": PARTNER,
        "payload": {"event": "engineVisited", "contentSearch": "q"},
    }
    return upload({"clientId": "a", "payload": payload}, day=day)


def _session_event_ping(
    session_id: str | None, event: str, created: str, **fields
) -> dict:
    payload = {
        "test": PARTNER,
        "payload": {"event": event, "sessionId": session_id, **fields},
    }
    return upload({"clientId": "a", "creationDate": created, "payload": payload})


def _addon_version_ping(client_id: str, day: str, version: str) -> dict:
    return addon_ping(client_id, day=day, addons={PARTNER: {"version": version}})


def _modified_json_ping(old: str, new: str, document_id: str, suffix: str = "") -> dict:
    """Build a valid add-on ping, then replace `old` with `new` in its JSON body and append `suffix`."""
    ping = addon_ping(addons={PARTNER: {"version": "1.2"}}, document_id=document_id)
    return ping | {"body": ping["body"].replace(old, new) + suffix}


_ENGINE_SEARCH_COUNTS = [
    ("a", 4),
    (None, 2),
    ("b", 2),
    ("B", 2),
    ("d", 1),
    ("c", 1),
    ("z", -1),
]

SCENARIOS = {
    # "a" starts on Saturday the 11th, "b" on Sunday and "c" on Monday; "d" never enrolls; "x" and "y" send no pings.
    "three participants": {
        "pings": [
            *(
                addon_ping(client, event)
                for client, event in (
                    ("a", "enabled"),
                    ("b", "enabled"),
                    ("c", "rated"),
                )
            ),
            experiment_ping("a", "resultVisited", created=NOON - HOUR),
            experiment_ping("a", "partnerInstalled"),
            experiment_ping("a", "partnerEnabled", created=NOON + HOUR),
            experiment_ping(
                "a", "partnerUninstalled", day="20170218", addons={"x": {}, "y": None}
            ),
            experiment_ping(
                "b", "partnerEnabled", day="20170212", addons={"x": {}, PARTNER: {}}
            ),
            experiment_ping("b", "enabled ", day="20170218"),
            experiment_ping("c", "partnerUninstalled", day="20170213"),
            experiment_ping("d"),
        ],
        "main_summary": [
            _search_session("a", "20170127", 100),
            _search_session("a", "20170128", 2, subsession_length=3600),
            _search_session("a", "20170211", 5, subsession_length=MAX_INT64),
            _search_session(
                "a", "20170211", 0, subsession_length=60, is_default_browser=True
            ),
            _search_session("a", "20170224", 1),
            _search_session("a", "20170225", 100),
            _search_session("d", "20170210", 50),
            _search_session("x", "20170210", 4),
            _search_session("x", "20170211", 3),
            _search_session("y", "20170211", 9),
        ],
    },
    "an absurd day": {
        "pings": [addon_ping(), experiment_ping()],
        "main_summary": [
            session(
                searches=[(name, "bar", n) for name, n in _ENGINE_SEARCH_COUNTS],
                subsession_length=MAX_INT64,
                os="Linux",
            ),
            session(subsession_length=60, is_default_browser=True, os="Linux"),
            session(None, subsession_length=3600, os="Linux"),
        ],
    },
    "window edges": {
        "main_summary": [
            session(day, f"201701{day}") for day in ("01", "07", "08", "28", "29")
        ],
    },
    "changing engines": {
        "pings": [
            addon_ping(),
            experiment_ping(),
            _visit_ping("20170311"),
            _visit_ping("20170312"),
        ],
        "main_summary": [
            session(day=day, default_search_engine=engine)
            for day, engine in (
                ("20170210", "x"),
                ("20170224", "z"),
                ("20170224", "y"),
                ("20170225", "x"),
            )
        ],
    },
    "switching on and off": {
        "pings": [
            *(addon_ping(created=NOON + hours * HOUR) for hours in (3, 0, 1, 1, 2)),
            addon_ping(event="disabled", created=NOON + 2 * HOUR),
        ],
    },
    "a new version": {
        "pings": [
            _addon_version_ping("b", "20170203", "9"),
            _addon_version_ping("a", "20170204", "1"),
            _addon_version_ping("a", "20170211", "1"),
            *[_addon_version_ping("b", "20170211", "2")] * 3,
        ],
    },
    "opening tabs": {
        "pings": [
            *[_container_open_ping(0, timedelta())] * 2,
            _container_open_ping(1, HOUR / 2),
            _container_open_ping(2, HOUR + timedelta(milliseconds=1), day="20170212"),
            container_ping(None, None),
            experiment_ping("a", day="20170213"),
            experiment_ping("b"),
        ],
    },
    "four clicks": {
        "search_export": [
            {
                "udid": "p|1",
                "start_time": "2017-02-11 09:30:00",
                "selection_type": "click",
            }
            | {
                "final_result_list_backend_result_count": "3",
                "selection_index": position,
                "selection_time": time,
            }
            for position, time in (
                ("0", "10"),
                (" 1 ", "20"),
                ("+1", "30"),
                ("1.5", "-1"),
            )
        ],
    },
    "tampered bodies": {
        "pings": [
            _modified_json_ping(
                "}]", '}, {"event": 1, "event": 2}]', "repeat in a later event"
            ),
            _modified_json_ping(
                '{"version"',
                '{"name": "a", "name": "b", "version"',
                "repeat in the entry",
            ),
            _modified_json_ping("", "", "closes the list", '],"x":[1'),
            _modified_json_ping("", "", "closes with two", ',{}],"x":[1'),
            _modified_json_ping("", "", "ends the wrapper", '],"complete":true} junk'),
            _modified_json_ping(
                '"meta"', '"deep": ' + "[" * 1200 + "]" * 1200 + ', "meta"', "too deep"
            ),
        ],
    },
    # The keys mimic Spark's schema string syntax.
    "confusable shapes": {
        "pings": [
            upload({"a": 1, "b": 2}),
            upload({"b": 3, "a": 4}, day="20170212"),
            upload({"a: BIGINT, b": 1}),
            upload({"A": 1, "b": 2}),
            upload({"a/b": 1, "a": {"b": 2}}),
            upload(
                {
                    "list": [
                        {"k": 1, "K": 2.5},
                        {"K": "x", "k": 1e300},
                        10**37,
                        0.001,
                        None,
                    ]
                }
            ),
            upload({"list": [{"k": 1, "\ud800": 2}]}),
            upload('{"list": ' + '[{"n":' * 450 + "1" + "}]" * 450 + "}"),
        ],
    },
    "late and resent": {
        "pings": [
            experiment_ping(document_id="d"),
            experiment_ping(
                document_id="d", stored_at=NOON + 12 * HOUR, addons={"x": {}}
            ),
            experiment_ping(day="20170212", stored_at=NOON + 35 * HOUR),
            container_ping(day="20170203"),
            container_ping(None, None, day="20170204"),
            *(
                container_ping(counters={"pinnedTabsCount": 2}, day=day)
                for day in ("20170219", "20170220")
            ),
        ],
    },
    "mistyped fields": {
        "pings": [
            container_ping(
                counters={
                    "userContextId": "3",
                    "clickedContainerTabCount": 2,
                    "shownContainersCount": 1.5,
                }
            ),
            _session_event_ping(
                "s",
                "engineVisited",
                format_client_timestamp(NOON + HOUR),
                subsessionId="1",
                contentSearch="q",
            ),
            _session_event_ping(
                "s",
                "engineVisited",
                format_client_timestamp(NOON),
                subsessionId="1",
                contentSearch="",
            ),
            _session_event_ping("s", "resultVisited", "noon"),
            _session_event_ping("S", "EngineVisited", "noon"),
            _session_event_ping(None, "engineVisited", format_client_timestamp(NOON)),
            upload({"n": 1, "t": "x", "payload": {"test": "@notes"}}),
            upload({"n": "2", "t": None, "payload": {"test": "@notes"}}),
        ],
        "column_specs": [
            column_spec("notes", "n", "n", "long"),
            *(column_spec("notes", name, name) for name in ("t", "gone")),
        ],
        "main_summary": [
            session(searches=[("g", "bar", 1), ("g", "bar", 4), ("z", "bar", 1), None]),
            session(
                searches=[
                    ("g", "bar", 2),
                    ("h", "bar", 5),
                    ("h", "bar", None),
                    ("z", "bar", -1),
                    (None, None, 1),
                ]
            ),
            _search_session("a", "20170230", 9),
        ],
    },
    "tied copies": {
        "pings": [
            *(upload(body, document_id="d") for body in (None, "é")),
            upload("x", day="20170210", document_id="d", stored_at=NOON + HOUR),
            upload(None, document_id="D"),
        ],
    },
    # The 5th of February is a Sunday.
    "clocks and weeks": {
        "pings": [
            experiment_ping(client, created=NOON - lag * MINUTE)
            for client, lags in {
                "b": [-31],
                "c": [-30],
                "d": [31, 40, 90],
                "e": [31, 90],
                "f": [30, 40, 90],
            }.items()
            for lag in lags
        ],
        "main_summary": [
            session(day=day) for day in ("20170205", "20170206", "20170212", "20170220")
        ],
    },
    "clashing declarations": {
        "pings": [
            upload({"n": 1, "t": "x", "payload": {"test": "@notes"}}),
            upload({"n": 2, "flag": True, "payload": {"test": "@other"}}),
        ],
        "column_specs": [
            column_spec("notes", "Title", "t"),
            column_spec("notes", "title", "n", "long"),
            column_spec("notes", "title", "t"),
            column_spec("notes", "title", "flag", "boolean", test="@other"),
            column_spec("notes", "submission", "/a//ı/"),
            column_spec("../a:b", "", "n", "long"),
            column_spec("sound", "n", "n", "long"),
        ],
    },
}
