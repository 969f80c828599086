"""Validate and deduplicate raw uploads."""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog import fields
from beaconframe.catalog.kinds import EXPERIMENT_DOC_TYPES
from beaconframe.catalog.tables import CONTAINER_TABLE
from beaconframe.functions.text import nulls_last
from beaconframe.jobs import folder_job
from beaconframe.operators.conversion import (
    ANY,
    BOOLEAN,
    LIST,
    LONG,
    OBJECT,
    ColumnSpec,
    read_json_fields,
)
from beaconframe.plans.loads.daily import overwrite_upload_partitions
from beaconframe.runtime import new_scratch_path
from beaconframe.sinks.tables import NO_FILE_LIMIT, DayPartitionedTable, write_split
from beaconframe.sources import folders
from beaconframe.sources.inputs import read_uploads

# Expected JSON type of each validated field, keyed by field path.
EXPECTED_FIELD_TYPES = {
    fields.TELEMETRY_ENABLED.path: BOOLEAN,
    fields.ACTIVE_ADDONS_PATH: OBJECT,
    fields.EVENTS_PATH: LIST,
    **{
        column.path: LONG
        for column in CONTAINER_TABLE.columns
        if column.data_type == LONG
    },
}


class ValidationResult(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def with_validation_errors(uploads: DataFrame) -> DataFrame:
    """Add a ``reasons`` column with each upload's sorted validation errors (empty if valid)."""
    variant_specs = [
        ColumnSpec(f"_value{i}", path, ANY)
        for i, path in enumerate(EXPECTED_FIELD_TYPES)
    ]

    def has_wrong_type(spec: ColumnSpec) -> Column:
        value = F.col(spec.name)
        expected_type = EXPECTED_FIELD_TYPES[spec.path]
        # Casting would accept "3" as a number, while schema_of_variant would traverse an entire object.
        if expected_type in (LIST, OBJECT):
            type_mismatch = value.try_cast(expected_type).isNull()
        else:
            type_mismatch = (
                F.schema_of_variant(value) != expected_type.simpleString().upper()
            )
        return value.isNotNull() & ~F.is_variant_null(value) & type_mismatch

    error_conditions = {
        "bad_created": F.isnull("created"),
        "day_mismatch": ~F.col("date").eqNullSafe(F.col("submission_date")),
        "no_client": F.isnull("client_id"),
        "no_test": F.isnull("test"),
        "wrong_type": reduce(or_, map(has_wrong_type, variant_specs)),
    }
    errors = F.array_compact(
        F.array(
            *(F.when(error_conditions[name], name) for name in sorted(error_conditions))
        )
    )
    reasons = F.when(F.col("readable"), errors).otherwise(F.lit(["unreadable"]))
    pings = read_json_fields(
        uploads,
        [
            fields.CLIENT_ID,
            fields.CREATED,
            fields.SUBMISSION_DATE,
            fields.TEST,
            *variant_specs,
        ],
    )
    return pings.select(*uploads.columns, reasons.alias("reasons"))


def validate_uploads(uploads: DataFrame, path: str) -> ValidationResult:
    """Split experiment uploads into accepted and quarantined tables under ``path``.

    A single write produces both tables, so each upload is parsed once and lands in exactly one.
    """
    validated = with_validation_errors(
        uploads.filter(F.col("doc_type").isin(*EXPERIMENT_DOC_TYPES))
    )
    outcome = F.when(F.size("reasons") == 0, "accepted").otherwise("quarantined")
    write_split(validated.withColumn("outcome", outcome), path, "outcome")
    table_paths = (f"{path}/outcome={name}" for name in ValidationResult._fields)
    return ValidationResult(
        *(
            folders.read_parquet(uploads.sparkSession, table_path, validated.schema)
            for table_path in table_paths
        )
    )


def deduplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Keep the earliest stored upload per document, adding ``copies`` and ``days_seen`` counts."""
    record = F.struct(
        "stored_at", "submission_date", "doc_type", "app_name", *nulls_last("body")
    )
    documents = uploads.groupBy("document_id").agg(
        F.min(record).alias("kept"),
        F.count("*").alias("copies"),
        F.size(F.collect_set("submission_date")).cast("bigint").alias("days_seen"),
    )
    record_columns = (
        f"kept.{name}"
        for name in ("doc_type", "submission_date", "app_name", "stored_at", "body")
    )
    return documents.select("document_id", *record_columns, "copies", "days_seen")


def write_deduplicated_uploads(uploads: DataFrame, path: str) -> DataFrame:
    """Write deduplicated uploads partitioned by submission date, as a drop-in replacement for raw uploads."""
    deduplicated = deduplicate_uploads(uploads)
    table = DayPartitionedTable(
        uploads.sparkSession, path, deduplicated.schema, "submission_date"
    )
    overwrite_upload_partitions(table, deduplicated, uploads, NO_FILE_LIMIT)
    return table.read().select(deduplicated.columns)


@folder_job
def ping_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate experiment uploads against the declared fields and list quarantined uploads with reasons."""
    result = validate_uploads(
        read_uploads(spark, folder), new_scratch_path(spark, "screened")
    )
    return result.quarantined.select(
        "document_id", "doc_type", "submission_date", "reasons"
    )


@folder_job
def ping_resend_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate documents across all days so that resent pings don't inflate counts."""
    deduplicated = write_deduplicated_uploads(
        read_uploads(spark, folder), new_scratch_path(spark, "documents")
    )
    return deduplicated.withColumn(
        "body", F.octet_length("body").cast("bigint")
    ).withColumnRenamed("body", "body_bytes")
