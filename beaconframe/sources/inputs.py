"""Readers for the input tables in a data directory, each stored as ``NAME.parquet`` (a file or directory).

Explicit schemas avoid sampling files for schema inference, and keep day partition values as
strings instead of letting Spark infer a numeric type.
"""

from pyspark.sql import DataFrame, SparkSession

from beaconframe.functions.crypto import PartnerKey
from beaconframe.sources.search_export import EXPORT_SCHEMA

UPLOAD_SCHEMA = """
    document_id string, doc_type string, submission_date string, app_name string,
    stored_at timestamp, body string
"""
SUMMARY_SCHEMA = """
    document_id string, client_id string, submission_date string, normalized_channel string,
    os string, country string, is_default_browser boolean, subsession_length bigint,
    default_search_engine string,
    search_counts array<struct<engine: string, source: string, count: bigint>>,
    submission_date_s3 string, stored_at timestamp
"""
COLUMN_SPEC_SCHEMA = """
    spec_id bigint, table_name string, doc_type string, test_name string, column_name string,
    field_path string, value_type string
"""
KEY_LINE_SCHEMA = "line_no bigint, line_text string"
DELETION_REQUEST_SCHEMA = "request_id bigint, client_id string, requested_at timestamp"


def input_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def _read_input(
    spark: SparkSession, data_dir: str, table: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(input_path(data_dir, table))


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw pings: one row per upload, with the JSON body unparsed."""
    return _read_input(spark, data_dir, "pings", UPLOAD_SCHEMA)


def read_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the session summary for all clients: one row per browser subsession."""
    return _read_input(spark, data_dir, "main_summary", SUMMARY_SCHEMA)


def read_export_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw partner export as string columns: one row per search box interaction."""
    return _read_input(spark, data_dir, "search_export", EXPORT_SCHEMA)


def read_deletion_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read client data deletion requests: one row per delivery."""
    return _read_input(spark, data_dir, "deletion_requests", DELETION_REQUEST_SCHEMA)


def read_column_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table definitions for additional experiments: one row per column."""
    return _read_input(spark, data_dir, "column_specs", COLUMN_SPEC_SCHEMA)


def read_key(spark: SparkSession, data_dir: str) -> PartnerKey:
    """Read the active key from the first line in the ``id_key`` table. Later lines hold retired keys."""
    lines = _read_input(spark, data_dir, "id_key", KEY_LINE_SCHEMA)
    return _parse_key_from_first_line(lines.orderBy("line_no").select("line_text"))


def read_key_file(spark: SparkSession, path: str) -> PartnerKey:
    """Read the active key from the first line of a text file."""
    return _parse_key_from_first_line(spark.read.text(path))


def _parse_key_from_first_line(lines: DataFrame) -> PartnerKey:
    first_row = lines.first()
    return PartnerKey(lines.sparkSession, first_row[0] if first_row else "")
