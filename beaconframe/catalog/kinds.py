"""Ping kind definitions, and functions to classify and filter uploads by kind."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconframe.catalog import fields
from beaconframe.functions.crypto import PartnerKey
from beaconframe.operators.conversion import ColumnSpec, read_json_fields

BROWSER = "Browser"


@dataclass(frozen=True)
class PingKind:
    """A category of uploads, identified by application, doc type and sending add-on (``test``).

    ``sender`` and ``event`` are the fields that hold the sender ID and the event name. If ``required``
    is set, that field must be non-null. If ``required_value`` is also set, the field must equal it.
    """

    name: str
    doc_type: str
    test: str
    sender: ColumnSpec = fields.CLIENT_ID
    event: ColumnSpec = fields.PAYLOAD_EVENT
    required: ColumnSpec | None = None
    required_value: str | None = None
    app_name: str = BROWSER
    events: tuple[str, ...] = ()

    def only(self, *events: str) -> "PingKind":
        """Return a copy restricted to ``events``, so most other pings can be filtered out before parsing."""
        return replace(self, events=events)

    def matches(self) -> Column:
        """Return whether a row from ``classify_pings`` or ``select_pings`` is of this kind."""
        return F.col("kind") == self.name

    def filed_here(self) -> Column:
        """Return the metadata-only predicate, which is pushed down to the scan as partition or file filters."""
        return (F.col("app_name") == self.app_name) & (
            F.col("doc_type") == self.doc_type
        )


# The three ping kinds, with their doc types and add-on IDs.
ADDON = PingKind(
    "addon",
    doc_type="testpilot",
    test="@testpilot-addon",
    event=fields.FIRST_EVENT_NAME,
    required=fields.FIRST_EVENT_OBJECT,
    required_value=fields.PARTNER_ADDON,
)
EXPERIMENT = PingKind(
    "experiment", "testpilottest", fields.PARTNER_ADDON, required=fields.PAYLOAD_EVENT
)
CONTAINER = PingKind(
    "container", "testpilottest", "@testpilot-containers", sender=fields.CONTAINER_USER
)

ALL_KINDS = (ADDON, EXPERIMENT, CONTAINER)
SEARCH_KINDS = (ADDON, EXPERIMENT)
EXPERIMENT_DOC_TYPES = (ADDON.doc_type, EXPERIMENT.doc_type)


def classify_pings(uploads: DataFrame, kinds: Sequence[PingKind]) -> DataFrame:
    """Add ``readable``, ``test`` and ``kind`` to every upload. ``kind`` is null if none of ``kinds`` matches."""
    helper_columns = _helper_columns(kinds)
    kind_names = (
        F.when(
            _matches_doc_type_and_test(kind) & _has_required_fields(kind, index),
            kind.name,
        )
        for index, kind in enumerate(kinds)
    )
    classified = read_json_fields(uploads, [fields.TEST, *helper_columns]).withColumn(
        "kind", F.coalesce(*kind_names)
    )
    return classified.drop(*(column.name for column in helper_columns))


def select_pings(
    uploads: DataFrame,
    kinds: Sequence[PingKind],
    columns: Sequence[ColumnSpec] = (),
    key: PartnerKey | None = None,
) -> DataFrame:
    """Filter uploads to the given kinds and add ``kind``, ``event`` and the requested ``columns``.

    JSON parsing is expensive, so a substring prefilter first drops bodies that cannot match: those that
    contain neither the requested test or event name nor an escape sequence that could encode it.
    """
    helper_columns = _helper_columns(kinds)
    candidates = uploads.filter(reduce(or_, map(_matches_prefilter, kinds)))
    parsed = read_json_fields(candidates, [fields.TEST, *helper_columns, *columns], key)

    source_conditions = [_matches_doc_type_and_test(kind) for kind in kinds]
    kind_conditions = (
        source_conditions[index] & _has_required_fields(kind, index)
        for index, kind in enumerate(kinds)
    )

    def select_by_kind(values: Sequence[Column]) -> Column:
        return F.coalesce(*map(F.when, source_conditions[:-1], values), values[-1])

    derived_columns = {
        "kind": select_by_kind([F.lit(kind.name) for kind in kinds]),
        "event": select_by_kind(
            [F.col(f"_event{index}") for index in range(len(kinds))]
        ),
    }
    return (
        parsed.filter(reduce(or_, kind_conditions))
        .withColumns(derived_columns)
        .drop(*(column.name for column in helper_columns))
    )


def select_client_pings(
    uploads: DataFrame,
    kinds: Sequence[PingKind],
    columns: Sequence[ColumnSpec] = (),
    key: PartnerKey | None = None,
) -> DataFrame:
    """Like ``select_pings``, but add ``client_id`` and drop pings where it is null."""
    return select_pings(uploads, kinds, [fields.CLIENT_ID, *columns], key).filter(
        F.isnotnull("client_id")
    )


def _helper_columns(kinds: Sequence[PingKind]) -> list[ColumnSpec]:
    """Return specs for each kind's event and required field, named by the kind's index."""
    event_columns = [
        kind.event.named(f"_event{index}") for index, kind in enumerate(kinds)
    ]
    return event_columns + [
        kind.required.named(f"_required{index}")
        for index, kind in enumerate(kinds)
        if kind.required
    ]


def _matches_prefilter(kind: PingKind) -> Column:
    substrings = *(kind.events or [kind.test]), "\\"
    return kind.filed_here() & reduce(or_, map(F.col("body").contains, substrings))


def _matches_doc_type_and_test(kind: PingKind) -> Column:
    return kind.filed_here() & (F.col("test") == kind.test)


def _has_required_fields(kind: PingKind, index: int) -> Column:
    has_event = (
        F.col(f"_event{index}").isin(*kind.events) if kind.events else F.lit(True)
    )
    if kind.required is None:
        return has_event
    required_column = F.col(f"_required{index}")
    return has_event & (
        required_column.isNotNull()
        if kind.required_value is None
        else required_column == kind.required_value
    )
