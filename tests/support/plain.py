"""Load a data directory into Python objects for brute-force reference implementations of the jobs."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date, datetime
from functools import cache, cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.support.cipher import decrypt
from tests.support.rows import PARTNER


def group_rows(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def nulls_first_key(values: Iterable) -> list:
    return [(value is not None, value) for value in values]


def parse_valid_day(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text) if re.fullmatch("[0-9]{8}", text or "") else None
        )
    except ValueError:
        return None


def _parse_search_day(text: str | None) -> str | None:
    try:
        return (
            f"{datetime.strptime(text, '%Y-%m-%d %H:%M:%S'):%Y%m%d}"
            if len(text or "") == 19
            else None
        )
    except ValueError:
        return None


def _get_typed_field(value, path: str, expected_type: type = str):
    for key in path.split("/"):
        value = value.get(key) if isinstance(value, dict) else None
    return value if type(value) is expected_type else None


class ReferenceData:
    def __init__(self, data_dir: str):
        self.folder = data_dir
        key = min(self._rows("id_key"), key=lambda line: line.line_no).line_text
        self._decrypt = cache(lambda encoded: decrypt(encoded, key))

    def _rows(self, table: str) -> list[SimpleNamespace]:
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        ]

    @cached_property
    def pings(self) -> list[SimpleNamespace]:
        return [self._parsed(row) for row in self._rows("pings")]

    def _parsed(self, ping: SimpleNamespace) -> SimpleNamespace:
        try:
            body = json.loads(ping.body or "")
        except ValueError:
            body = None
        ping.field = lambda path, expected_type=str: _get_typed_field(
            body, path, expected_type
        )
        first_event = (ping.field("payload/events", list) or [None])[0]
        addons = ping.field("environment/addons/activeAddons", dict)
        ping.client, ping.test = ping.field("clientId"), ping.field("payload/test")
        ping.has_addon = None if addons is None else PARTNER in addons
        ping.version = _get_typed_field(addons, f"{PARTNER}/version")
        ping.encrypted = ping.field("payload/payload/partnerSession")
        ping.udid = self._decrypt(ping.encrypted)
        ping.partner_id = ping.udid and ping.udid.split("|")[0]
        ping.kind, ping.event = None, ping.field("payload/payload/event")
        origin = ping.app_name, ping.doc_type, ping.test
        if (
            origin == ("Browser", "testpilot", "@testpilot-addon")
            and _get_typed_field(first_event, "object") == PARTNER
        ):
            ping.kind, ping.event = "addon", _get_typed_field(first_event, "event")
        elif origin == ("Browser", "testpilottest", PARTNER) and ping.event is not None:
            ping.kind = "experiment"
        elif origin == ("Browser", "testpilottest", "@testpilot-containers"):
            ping.kind = "container"
        return ping

    def of_kind(self, kind: str) -> list[SimpleNamespace]:
        return [ping for ping in self.pings if ping.kind == kind]

    def by_client(self, kind: str) -> dict[str, list]:
        return group_rows(
            (ping for ping in self.of_kind(kind) if ping.client is not None),
            lambda ping: ping.client,
        )

    @cached_property
    def enrolled(self) -> set[str]:
        return self.by_client("addon").keys() & self.by_client("experiment").keys()

    @cached_property
    def first_uses(self) -> dict[str, date]:
        first_use_by_client = {}
        for client, pings in self.by_client("experiment").items():
            submission_dates = {ping.field("meta/submissionDate") for ping in pings} - {
                None
            }
            if client in self.enrolled and (
                first_use := parse_valid_day(min(submission_dates, default=None))
            ):
                first_use_by_client[client] = first_use
        return first_use_by_client

    @cached_property
    def sessions(self) -> list[SimpleNamespace]:
        rows = self._rows("main_summary")
        for row in rows:
            non_null_entries = filter(None, row.search_counts or [])
            row.entries = {
                (entry["engine"], entry["source"]): entry["count"] or 0
                for entry in non_null_entries
            }
            row.searches, row.seconds = (
                sum(row.entries.values()),
                row.subsession_length or 0,
            )
            row.day = parse_valid_day(row.submission_date)
        return rows

    @cached_property
    def dated_sessions(self) -> dict[str, list]:
        """Return sessions with a valid date and a non-null client ID, grouped by client."""
        valid_sessions = (
            row for row in self.sessions if row.day and row.client_id is not None
        )
        return group_rows(valid_sessions, lambda row: row.client_id)

    def total_between(
        self,
        client: str,
        metric: str,
        anchor_date: date,
        min_offset: int,
        max_offset: int,
    ) -> int:
        """Sum a client's seconds or searches over an inclusive range of day offsets from ``anchor_date``."""
        rows = self.dated_sessions.get(client, [])
        return sum(
            getattr(row, metric)
            for row in rows
            if min_offset <= (row.day - anchor_date).days <= max_offset
        )

    @cached_property
    def box_uses(self) -> list[SimpleNamespace]:
        rows = self._rows("search_export")
        for row in rows:
            row.partner_id = row.udid.split("|")[0] if row.udid else None
            row.day = _parse_search_day(row.start_time)
            row.is_search = row.selection_type in ("query", "enter", "click")
        return rows
