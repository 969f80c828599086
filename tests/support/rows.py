"""Builders for test input rows. All IDs, names and text values are synthetic."""

import itertools
import json
from collections.abc import Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from beaconframe.runtime import as_struct
from beaconframe.sources import inputs
from beaconframe.sources.search_export import EXPORT_SCHEMA
from tests.support.cipher import KEY, RETIRED_KEY

PARTNER = "testpilot@partner.example"
DAY = "20170211"
NOON = datetime(2017, 2, 11, 12, tzinfo=timezone.utc)
SCHEMAS = {
    "pings": inputs.UPLOAD_SCHEMA,
    "main_summary": inputs.SUMMARY_SCHEMA,
    "search_export": EXPORT_SCHEMA,
    "id_key": inputs.KEY_LINE_SCHEMA,
    "column_specs": inputs.COLUMN_SPEC_SCHEMA,
    "deletion_requests": inputs.DELETION_REQUEST_SCHEMA,
}

_spec_id_counter = itertools.count()


def format_client_timestamp(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def upload(
    body: dict | str | None, doc_type: str = "testpilottest", day: str = DAY, **columns
) -> dict:
    return {
        "document_id": f"document-{next(_spec_id_counter)}",
        "doc_type": doc_type,
        "submission_date": day,
        "app_name": "Browser",
        "stored_at": NOON,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    } | columns


def _build_ping(
    doc_type,
    client,
    payload,
    day=DAY,
    created=NOON,
    stated_day=None,
    addons=None,
    **columns,
) -> dict:
    body = {
        "clientId": client,
        "creationDate": format_client_timestamp(created),
        "meta": {"submissionDate": stated_day or day},
        "environment": {"addons": {"activeAddons": addons}},
        "payload": payload,
    }
    return upload(body, doc_type, day, **columns)


def addon_ping(
    client: str | None = "a", event: str | None = "enabled", **kwargs
) -> dict:
    payload = {
        "test": "@testpilot-addon",
        "events": [{"event": event, "object": PARTNER}],
    }
    return _build_ping("testpilot", client, payload, **kwargs)


def experiment_ping(
    client: str | None = "a", event: str | None = "enabled", session=None, **kwargs
) -> dict:
    payload = {"test": PARTNER, "payload": {"event": event, "partnerSession": session}}
    return _build_ping("testpilottest", client, payload, **kwargs)


def container_ping(
    user: str | None = "u", event: str | None = "open-tab", counters=None, **kwargs
) -> dict:
    payload = {
        "test": "@testpilot-containers",
        "payload": {"uuid": user, "event": event, **(counters or {})},
    }
    return _build_ping("testpilottest", "a", payload, **kwargs)


def telemetry_setting_ping(client: str = "a", enabled: bool = True, **columns) -> dict:
    return upload(
        {
            "clientId": client,
            "environment": {"settings": {"telemetryEnabled": enabled}},
        },
        "crash",
        **columns,
    )


def session(
    client: str | None = "a",
    day: str | None = DAY,
    searches: Sequence | None = None,
    **columns,
) -> dict:
    return {
        "document_id": f"report-{next(_spec_id_counter)}",
        "client_id": client,
        "submission_date": day,
        "submission_date_s3": DAY,
        "stored_at": NOON,
        "search_counts": searches,
    } | columns


def column_spec(
    table: str, column: str, path: str, value_type: str = "string", test: str = "@notes"
) -> dict:
    field_names = (field.split()[0] for field in inputs.COLUMN_SPEC_SCHEMA.split(","))
    return dict(
        zip(
            field_names,
            (
                next(_spec_id_counter),
                table,
                "testpilottest",
                test,
                column,
                path,
                value_type,
            ),
        )
    )


def _to_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(as_struct(SCHEMAS[table])))


def frame(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(table, rows), as_struct(SCHEMAS[table])
    )


def write_parquet_file(path: Path, table: str, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_data_dir(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write the input tables to ``data_dir``. ``id_key`` defaults to the test keys; other omitted tables are empty."""
    tables.setdefault(
        "id_key",
        [{"line_no": 2, "line_text": RETIRED_KEY}, {"line_no": 1, "line_text": KEY}],
    )
    for table in SCHEMAS:
        write_parquet_file(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)
