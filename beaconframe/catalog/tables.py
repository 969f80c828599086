"""Names, schemas and default file counts of the typed tables written by the load jobs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog import fields, labels
from beaconframe.catalog.fields import container_field
from beaconframe.catalog.kinds import (
    ADDON,
    CONTAINER,
    EXPERIMENT,
    PingKind,
    select_pings,
)
from beaconframe.functions.crypto import PartnerKey
from beaconframe.functions.text import is_filled, is_one_of, partner_id, to_integer
from beaconframe.operators.conversion import (
    BOOLEAN,
    LONG,
    TEXT,
    ColumnSpec,
    read_flat_fields,
    build_schema,
)
from beaconframe.sinks.tables import DayPartitionedTable, FullRefreshTable, table_path


@dataclass(frozen=True)
class PingTable:
    """A table with one row per ping of a kind, in submission day partitions of at most ``max_files`` files."""

    name: str
    kind: PingKind
    columns: tuple[ColumnSpec, ...]
    day_column: str = "submission"
    max_files: int | None = 1

    @property
    def sender_column(self) -> str:
        return self.kind.sender.name

    def convert(self, uploads: DataFrame, key: PartnerKey | None = None) -> DataFrame:
        """Convert batch or streaming uploads to table rows, with the day partition column last."""
        # Declared names are arbitrary, so use positional names to avoid collisions with the upload columns.
        temp_columns = [
            column.named(f"_column{index}") for index, column in enumerate(self.columns)
        ]
        output_columns = [
            F.col(temp.name).alias(column.name)
            for temp, column in zip(temp_columns, self.columns)
        ]
        pings = select_pings(uploads, [self.kind], temp_columns, key)
        return pings.select(
            *output_columns, F.col("submission_date").alias(self.day_column)
        )

    def stored(self, spark: SparkSession, base_path: str) -> DayPartitionedTable:
        schema = build_schema(self.columns).add(self.day_column, TEXT)
        return DayPartitionedTable(
            spark, table_path(base_path, self.name), schema, self.day_column
        )

    def with_max_files(self, max_files: int | None) -> "PingTable":
        return replace(self, max_files=max_files)

    def with_columns(self, extra_columns: Sequence[ColumnSpec]) -> "PingTable":
        return replace(self, columns=(*self.columns, *extra_columns))

    def without_decrypted_columns(self) -> "PingTable":
        """Return a copy with only the columns that can be built and exposed without the decryption key."""
        return replace(
            self,
            columns=tuple(column for column in self.columns if not column.encrypted),
        )


@dataclass(frozen=True)
class ExportTable:
    """A table with one row per record of an all-string export, fully refreshed on each load."""

    name: str
    columns: tuple[ColumnSpec, ...]

    def convert(self, raw_export: DataFrame) -> DataFrame:
        return read_flat_fields(raw_export, self.columns)

    def stored(self, spark: SparkSession, base_path: str) -> FullRefreshTable:
        return FullRefreshTable(
            spark, table_path(base_path, self.name), build_schema(self.columns)
        )


# Columns of the three ping tables, in schema order. The first two tables share the browser environment fields.
_ENVIRONMENT_FIELDS = (
    fields.GEO,
    fields.LOCALE,
    fields.CHANNEL,
    fields.OS,
    fields.TELEMETRY_ENABLED,
    fields.HAS_ADDON,
    fields.PARTNER_VERSION,
)

ADDON_TABLE = PingTable(
    "partner_testpilot",
    ADDON,
    (
        fields.CLIENT_ID,
        fields.CREATION_DATE,
        *_ENVIRONMENT_FIELDS,
        fields.FIRST_EVENT_NAME,
        fields.FIRST_EVENT_OBJECT,
        fields.TEST,
    ),
    max_files=1,
)

EXPERIMENT_TABLE = PingTable(
    "partner_testpilottest",
    EXPERIMENT,
    (
        fields.CLIENT_ID,
        fields.ENCRYPTED_UDID,
        fields.PARTNER_UDID,
        fields.PARTNER_ID,
        fields.SESSION_ID,
        fields.SUBSESSION_ID,
        fields.SUBMISSION_DATE,
        fields.CREATION_DATE.named("client_timestamp"),
        *_ENVIRONMENT_FIELDS,
        fields.PAYLOAD_EVENT,
        fields.CONTENT_SEARCH,
        fields.TEST,
    ),
    max_files=80,
)

CONTAINER_TABLE = PingTable(
    "containers_testpilottest",
    CONTAINER,
    (
        fields.CONTAINER_USER,
        fields.CONTAINER_ID,
        container_field("clickedContainerTabCount"),
        fields.EVENT_SOURCE,
        fields.PAYLOAD_EVENT,
        container_field("hiddenContainersCount"),
        container_field("shownContainersCount"),
        container_field("totalContainersCount"),
        container_field("totalContainerTabsCount"),
        container_field("totalNonContainerTabsCount"),
        fields.TEST,
    ),
    day_column="submission_date",
    max_files=80,
)

PING_TABLES = (ADDON_TABLE, EXPERIMENT_TABLE, CONTAINER_TABLE)


def _integer_field(name: str, source_column: str) -> ColumnSpec:
    return ColumnSpec(name, source_column, LONG, to_integer)


def _presence_flag(name: str, source_column: str) -> ColumnSpec:
    return ColumnSpec(name, source_column, BOOLEAN, is_filled)


def _selection_type_flag(name: str, *selection_types: str) -> ColumnSpec:
    return ColumnSpec(
        name,
        "selection_type",
        BOOLEAN,
        lambda column: is_one_of(column, *selection_types),
    )


# Search table columns, each mapped to its source column in the export.
SEARCH_TABLE = ExportTable(
    "partner_search",
    (
        ColumnSpec("client_id_partner", "udid", TEXT, partner_id),
        ColumnSpec("date", "start_time"),
        _selection_type_flag("is_search", *labels.SEARCH_SELECTION_TYPES),
        ColumnSpec("entry_point", "entry_point"),
        _integer_field(
            "num_partner_results_shown", "final_result_list_backend_result_count"
        ),
        _presence_flag(
            "were_browser_results_shown", "final_result_list_contains_history"
        ),
        _integer_field("final_query_length", "selection_query_length"),
        ColumnSpec("landing_type", "selection_type"),
        ColumnSpec("landing_rich_type", "selection_class"),
        _presence_flag("landed_on_inner_link", "selection_element"),
        _integer_field("landing_position", "selection_index"),
        _selection_type_flag("autocompleted", labels.AUTOCOMPLETE),
        _selection_type_flag("navigated_to_search_page", labels.TO_SEARCH_PAGE),
        _integer_field("count", "total_signal_count"),
        _integer_field("selection_time", "selection_time"),
        _integer_field("final_result_list_show_time", "final_result_list_show_time"),
        ColumnSpec("selection_source", "selection_source"),
    ),
)
