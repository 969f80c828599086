"""Generate a small synthetic dataset with many ties, boundary values, nulls and malformed records.

Values are sampled from short lists to cause frequent collisions. Timestamps fall on a half-hour boundary
or one millisecond to either side. The data is skewed so that one client accounts for a third of the rows.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from beaconframe.sources.search_export import EXPORT_COLUMNS
from tests.support.cipher import RETIRED_KEY, encrypt
from tests.support.rows import (
    NOON,
    PARTNER,
    format_client_timestamp,
    column_spec,
    session,
    upload,
    write_data_dir,
)

PING_CLIENTS = [f"client-{i}" for i in range(30)] + [
    "",
    "CLIENT-1",
    "ü",
    "\U0001f600",
    "￮",
    None,
]
SUMMARY_CLIENTS = PING_CLIENTS[3:] + [f"outsider-{i}" for i in range(30)]
ENGINES = [
    "alder",
    "alder",
    "Alder",
    "alder ",
    "birch",
    "cedar",
    "elm",
    "é",
    "é",
    "",
    None,
]
INVALID_DAYS = ["20171341", "2017211", "unknown", "", " 20170211", "2018/02%20"]
EVENTS = [
    "enabled",
    "disabled",
    "partnerEnabled",
    "partnerDisabled",
    "partnerInstalled",
    "resultVisited",
] * 3
EVENTS += ["partnerUninstalled", "engineVisited", "Enabled", "enabled ", "", None]
JSON_INTEGERS = [0, 1, 2, 3] * 6 + [
    -1,
    2**40,
    2**63,
    "3",
    1.0,
    True,
    [1],
    {"n": 1},
    None,
]
INTEGER_CELLS = ["0", "1", "2", "3", "7", "250"] * 3 + [
    " 12 ",
    "+5",
    "-7",
    "\t4\n",
    "007",
    "4294967296",
]
INTEGER_CELLS += ["1.5", "1e3", "1_000", "12L", "9" * 20, "٣", "\x011", "", None]
FLAG_CELLS = ["true", "false", " FALSE ", "0", "00", " ", "", None]
TEXT_CELLS = ["urlbar"] * 5 + [
    "URLBAR",
    'say "hi", twice',
    "back\\",
    "two\nlines",
    " padded ",
    "#",
    "",
    None,
]


class _EdgeCaseGenerator:
    def __init__(self):
        self.random = random.Random(7)
        self.pick = self.random.choice
        self.udids = [f"install-{i}|{i % 2}" for i in range(34)]
        self.ciphertexts = [encrypt(udid) for udid in self.udids]
        self.odd_ciphertexts = [
            None,
            "",
            "!!damaged",
            "YWJj",
            encrypt("|tail"),
            encrypt("old id", RETIRED_KEY),
        ]

    def rarely(self, default, alternatives: list, probability: float = 0.05):
        return (
            self.pick(alternatives) if self.random.random() < probability else default
        )

    def client(self, client_ids: list) -> str | None:
        return self.rarely(self.pick(client_ids), ["clone"], 1 / 3)

    def time(self, day_offsets: list[int]) -> datetime:
        jitter = timedelta(milliseconds=self.pick([0, 0, 0, 1, -1]))
        return (
            NOON
            + timedelta(
                days=self.pick(day_offsets), minutes=30 * self.random.randrange(19, 28)
            )
            + jitter
        )

    def ping(self) -> dict:
        client = self.client(PING_CLIENTS)
        stored_at = self.time([-20, -14, -7, -1, -1, 0, 0, 0, 1, 8, 13])
        age = timedelta(
            hours=self.pick([0, 0, 0.5, 1, 24, 24.5, -0.5, 24 * 9, -24 * 400])
        )
        day = f"{stored_at - timedelta(days=self.rarely(0, [1, 3])):%Y%m%d}"
        doc_type, payload = self.payload(client)
        addons = {
            name: {"version": self.pick(["1.9", "1.10", None])}
            for name in (PARTNER, "x@y.example", "z")
        }
        addons = {
            name: self.rarely(entry, [None, 3, {}])
            for name, entry in addons.items()
            if self.pick([0, 1, 1])
        }
        invalid_timestamps = [
            None,
            "2017-02-30T00:00:00.000Z",
            "2017-02-11 09:30:00",
            "2017-02-11T09:30:00Z",
        ]
        body = {
            "clientId": client,
            "creationDate": self.rarely(
                format_client_timestamp(stored_at - age), invalid_timestamps
            ),
            "meta": {
                "geoCountry": self.pick(["DE", "NA", "??", None]),
                "normalizedChannel": self.pick(["release", "beta", None]),
                "submissionDate": self.rarely(
                    day, [None, "unknown"] if client == "clone" else INVALID_DAYS, 0.03
                ),
            },
            "environment": {
                "settings": {
                    "telemetryEnabled": self.rarely(
                        self.pick([True, False]), ["true", 1, None]
                    )
                },
                "addons": self.rarely(
                    {"activeAddons": self.rarely(addons, [None, [], "none"])}, [None, 7]
                ),
            },
            "payload": payload,
        }
        text = self.rarely(
            json.dumps(body),
            [json.dumps(body, indent=1, sort_keys=True).replace("@", "\\u0040")],
            0.1,
        )
        text = self.rarely(
            text,
            [
                None,
                "",
                "null",
                f"[{text}]",
                text[:-1],
                text[:40],
                f"{text} x",
                text * 2,
            ],
            0.03,
        )
        app_name = self.rarely("Browser", ["browser", "Mail/Reader"], 0.02)
        doc_type = self.rarely(doc_type, ["crash", "testpilot", "testpilottest"], 0.03)
        return upload(
            text,
            doc_type,
            self.rarely(day, INVALID_DAYS, 0.02),
            app_name=app_name,
            stored_at=stored_at,
        )

    def payload(self, client: str | None) -> tuple[str, dict]:
        kind = self.random.choices(
            ["addon", "experiment", "container", "other"], [3, 6, 3, 1]
        )[0]
        if kind == "addon":
            event = {
                "event": self.pick(["enabled", "enabled", "disabled", "rated", None]),
                "object": PARTNER,
            }
            other = {"event": "enabled", "object": "other"}
            events = self.rarely(
                [event, other],
                [None, [], [other, event], [None, event], [event, 5], "x"],
                0.1,
            )
            return "testpilot", {"test": "@testpilot-addon", "events": events}
        if kind == "experiment":
            udid_index = (
                PING_CLIENTS.index(client) % 33 if client in PING_CLIENTS else 0
            )
            inner_payload = {
                "event": self.pick(EVENTS),
                "partnerSession": self.rarely(
                    self.ciphertexts[self.rarely(udid_index, [udid_index + 1], 0.1)],
                    self.odd_ciphertexts,
                ),
                "sessionId": self.pick(["s1", "s2", None]),
                "subsessionId": self.pick(["t1", "t2", "t3", None]),
                "contentSearch": self.pick(ENGINES),
            }
            return "testpilottest", {"test": PARTNER, "payload": inner_payload}
        if kind == "container":
            counters = (
                "userContextId",
                "totalContainersCount",
                "totalContainerTabsCount",
                "pinnedTabsCount",
            )
            inner_payload = {name: self.pick(JSON_INTEGERS) for name in counters} | {
                "uuid": self.client(["user-1", "user-2", "user-3", "", None]),
                "event": self.pick(["open-tab"] * 5 + ["sort-tabs", "Open-Tab", None]),
                "eventSource": self.pick(["tab-bar", "menu", None]),
            }
            return "testpilottest", {
                "test": "@testpilot-containers",
                "payload": inner_payload,
            }
        nested_fields = {
            "a": {"b": {"c": {"d": {"e": {"f": {"g": self.pick(JSON_INTEGERS)}}}}}}
        }
        inner_payload = {
            "Title": "upper",
            "title": self.pick(ENGINES),
            "a.b@c": self.pick(JSON_INTEGERS),
            "": {},
            **nested_fields,
        }
        return "testpilottest", {
            "test": self.pick(["@notes", "@notes", "@Notes", None]),
            "payload": inner_payload,
        }

    def session(self) -> dict:
        stored_at = self.time(
            [
                -45,
                -42,
                -41,
                -40,
                -35,
                -34,
                -33,
                -28,
                -21,
                -20,
                -15,
                -14,
                -8,
                -7,
                -1,
                0,
                1,
                6,
                13,
            ]
        )
        day = f"{stored_at - timedelta(days=self.rarely(0, [1, 3])):%Y%m%d}"
        searches = [
            self.rarely(
                (
                    self.pick(ENGINES),
                    self.pick(["bar", None]),
                    self.pick([1, 1, 2, 5, 0, -1, None]),
                ),
                [None],
            )
            for _ in range(self.pick([0, 1, 2, 3, 30]))
        ]
        return session(
            self.client(SUMMARY_CLIENTS),
            self.rarely(day, [None, *INVALID_DAYS]),
            self.rarely(searches, [None], 0.2),
            normalized_channel=self.pick(["release"] * 12 + ["beta", None]),
            os=self.pick(["Windows"] * 12 + ["Linux", None]),
            country=self.pick(["NA"] * 12 + ["DE", None]),
            is_default_browser=self.pick([True, False, None]),
            subsession_length=self.pick(
                [60, 1800, 3600] * 4 + [0, -50, 86400, 86401, 2**32, None]
            ),
            default_search_engine=self.pick(ENGINES),
            submission_date_s3=self.rarely(f"{stored_at:%Y%m%d}", INVALID_DAYS, 0.01),
            stored_at=stored_at,
        )

    def box_use(self) -> dict:
        invalid_timestamps = [
            None,
            "",
            "2017-02-30 00:00:00",
            "2017-02-11T09:30:00",
            "2017-02-11 25:00:00",
            "20170211",
        ]
        return {name: self.pick(INTEGER_CELLS) for name in EXPORT_COLUMNS} | {
            "udid": self.rarely(
                self.pick(self.udids), ["install-0", "stranger|1", "|1", "", None], 0.4
            ),
            "start_time": self.rarely(
                f"{self.time([-14, 0, 1, 9, 13]):%Y-%m-%d %H:%M:%S}", invalid_timestamps
            ),
            "selection_type": self.pick(
                [
                    "query",
                    "enter",
                    "click",
                    "autocomplete",
                    "abandon",
                    "Query",
                    "",
                    None,
                ]
            ),
            "entry_point": self.pick(TEXT_CELLS),
            "selection_class": self.pick([*TEXT_CELLS, "long " * 1000]),
            "selection_source": self.pick(["backend", "history", "", None]),
            "selection_element": self.pick(FLAG_CELLS),
            "final_result_list_contains_history": self.pick(FLAG_CELLS),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        """Append exact duplicates and resubmitted rows whose ``stored_at`` is up to one day later."""
        delays = [
            timedelta(minutes=minutes) for minutes in (0, 0, 30, 60, 120, 150, 1440)
        ]
        duplicates = self.random.choices(rows[: len(rows) // 8], k=len(rows) // 6)
        return rows + [
            row | {"stored_at": row["stored_at"] + self.pick(delays)}
            for row in duplicates
        ]


def write_edge_case_dataset(data_dir: Path) -> str:
    generator = _EdgeCaseGenerator()
    return write_data_dir(
        data_dir,
        pings=generator.with_copies([generator.ping() for _ in range(1800)]),
        main_summary=generator.with_copies([generator.session() for _ in range(1200)]),
        search_export=[{}, *(generator.box_use() for _ in range(800))],
        deletion_requests=[
            {"client_id": generator.session()["client_id"]} for _ in range(12)
        ],
        column_specs=[
            column_spec("notes", "body", "payload/payload/title"),
            column_spec("notes", "upper title", "payload/payload/Title"),
            column_spec("notes", "as.number", "payload/payload/a.b@c", "long"),
            column_spec("notes", "as_flag", "payload/payload/a.b@c", "boolean"),
            column_spec("notes", "inside", "payload/payload/a.b@c/n", "long"),
            column_spec("notes", "absent", "payload/nowhere/at/all"),
            column_spec("notes", "skipped", "clientId", "decimal"),
            column_spec("unused", "client_id", "clientId", test="@nobody"),
        ],
    )
