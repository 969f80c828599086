"""Column specs for the ping body fields used by tables and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, TimestampType

from beaconframe.functions.days import parse_client_time
from beaconframe.functions.text import partner_id
from beaconframe.operators.conversion import (
    ANY,
    BOOLEAN,
    LIST,
    LONG,
    OBJECT,
    TEXT,
    ColumnSpec,
)

PARTNER_ADDON = "testpilot@partner.example"
ACTIVE_ADDONS_PATH = "environment/addons/activeAddons"
EVENTS_PATH = "payload/events"
_PARTNER_SESSION_PATH = "payload/payload/partnerSession"
# Parse only the partner add-on's entry. It is read as a variant so that a JSON null still counts as present.
_PARTNER_ADDON_SCHEMA = StructType().add(PARTNER_ADDON, ANY)


def _first_event_field(name: str, json_key: str) -> ColumnSpec:
    def extract_value(events: Column) -> Column:
        return F.try_variant_get(F.get(events, 0), f"$.{json_key}", "string")

    return ColumnSpec(name, EVENTS_PATH, TEXT, extract_value, read_as=LIST)


def _has_partner_addon(addons: Column) -> Column:
    return F.when(addons.isNotNull(), addons[PARTNER_ADDON].isNotNull())


def _partner_version(addons: Column) -> Column:
    return F.try_variant_get(addons[PARTNER_ADDON], "$.version", "string")


def _addon_ids(addons: Column) -> Column:
    return F.array_distinct(F.map_keys(addons))


# Fields common to all pings.
CLIENT_ID = ColumnSpec("client_id", "clientId")
CREATION_DATE = ColumnSpec("creation_date", "creationDate")
CREATED = ColumnSpec("created", "creationDate", TimestampType(), parse_client_time)
SUBMISSION_DATE = ColumnSpec("date", "meta/submissionDate")
GEO = ColumnSpec("geo", "meta/geoCountry")
CHANNEL = ColumnSpec("channel", "meta/normalizedChannel")
OS = ColumnSpec("os", "meta/os")
LOCALE = ColumnSpec("locale", "environment/settings/locale")
TELEMETRY_ENABLED = ColumnSpec(
    "telemetry_enabled", "environment/settings/telemetryEnabled", BOOLEAN
)
ADDON_IDS = ColumnSpec(
    "addon_ids", ACTIVE_ADDONS_PATH, ArrayType(TEXT), _addon_ids, read_as=OBJECT
)
HAS_ADDON = ColumnSpec(
    "has_addon",
    ACTIVE_ADDONS_PATH,
    BOOLEAN,
    _has_partner_addon,
    read_as=_PARTNER_ADDON_SCHEMA,
)
PARTNER_VERSION = ColumnSpec(
    "partner_version",
    ACTIVE_ADDONS_PATH,
    TEXT,
    _partner_version,
    read_as=_PARTNER_ADDON_SCHEMA,
)
TEST = ColumnSpec("test", "payload/test")

# Fields sent by the add-on that enables and disables experiments. Only the first event in the array is used.
FIRST_EVENT_NAME = _first_event_field("event", "event")
FIRST_EVENT_OBJECT = _first_event_field("event_object", "object")

# Fields sent by the experiments themselves.
PAYLOAD_EVENT = ColumnSpec("event", "payload/payload/event")

# Search experiment fields.
ENCRYPTED_UDID = ColumnSpec("enc_partner_udid", _PARTNER_SESSION_PATH)
PARTNER_UDID = ColumnSpec("partner_udid", _PARTNER_SESSION_PATH, encrypted=True)
PARTNER_ID = ColumnSpec(
    "partner_client_id", _PARTNER_SESSION_PATH, TEXT, partner_id, encrypted=True
)
SESSION_ID = ColumnSpec("session_id", "payload/payload/sessionId")
SUBSESSION_ID = ColumnSpec("subsession_id", "payload/payload/subsessionId")
CONTENT_SEARCH = ColumnSpec("content_search_engine", "payload/payload/contentSearch")


def container_field(name: str, data_type: DataType = LONG) -> ColumnSpec:
    """Build the spec for a container experiment field, using the payload key as the column name."""
    return ColumnSpec(name, f"payload/payload/{name}", data_type)


CONTAINER_USER = container_field("uuid", TEXT)
CONTAINER_ID = container_field("userContextId")
EVENT_SOURCE = container_field("eventSource", TEXT)
