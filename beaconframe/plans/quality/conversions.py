"""Audits of silent data loss during ID decryption and type conversion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog import fields
from beaconframe.catalog.kinds import EXPERIMENT, select_pings
from beaconframe.catalog.tables import SEARCH_TABLE
from beaconframe.functions.crypto import PartnerKey, decode_ciphertext
from beaconframe.functions.text import is_filled, to_integer
from beaconframe.functions.usage import total
from beaconframe.jobs import folder_job
from beaconframe.operators.conversion import ColumnSpec
from beaconframe.runtime import create_local_df
from beaconframe.sources.inputs import read_export_cells, read_key, read_uploads


def count_decryption_outcomes(uploads: DataFrame, key: PartnerKey) -> DataFrame:
    """Count experiment pings and distinct clients by day, add-on version and ID decryption status."""
    columns = [
        fields.CLIENT_ID,
        fields.PARTNER_VERSION,
        fields.ENCRYPTED_UDID,
        fields.PARTNER_ID,
    ]
    encrypted_id = F.col("enc_partner_udid")
    partner_id = F.col("partner_client_id")
    status = (
        F.when(partner_id != "", "ok")
        .when(partner_id == "", "empty_id")
        .when(encrypted_id.isNull(), "missing")
        .when(decode_ciphertext(encrypted_id).isNull(), "malformed")
        .otherwise("not_text")
    )
    return (
        select_pings(uploads, [EXPERIMENT], columns, key)
        .groupBy("submission_date", "partner_version", status.alias("status"))
        .agg(
            F.count("*").alias("ping_count"),
            F.count_distinct("client_id").alias("client_count"),
        )
    )


def _is_invalid_integer(text: Column) -> Column:
    return to_integer(text).isNull()


def _is_falsy_text(text: Column) -> Column:
    return text.rlike(r"(?i)\A *(false|0)? *\z")


# Maps each permissive conversion to a predicate for non-empty values it probably converts incorrectly.
_SUSPECT_VALUE_CHECKS = {to_integer: _is_invalid_integer, is_filled: _is_falsy_text}


def audit_conversions(raw_export: DataFrame) -> DataFrame:
    """Count empty, suspect and valid values per converted export column, with the most frequent suspect value."""
    converted_columns = [
        column
        for column in SEARCH_TABLE.columns
        if column.transform in _SUSPECT_VALUE_CHECKS
    ]

    def check_column(column: ColumnSpec) -> Column:
        text = F.col(column.path)
        suspect = F.when(
            is_filled(text) & _SUSPECT_VALUE_CHECKS[column.transform](text), text
        ).alias("suspect")
        return F.struct(
            F.lit(column.path).alias("column_name"),
            is_filled(text).alias("filled"),
            suspect,
        )

    check_results = raw_export.select(
        F.inline(F.array(*map(check_column, converted_columns)))
    )
    result_counts = check_results.groupBy("column_name", "filled", "suspect").count()
    names_df = create_local_df(
        raw_export.sparkSession,
        [(column.path,) for column in converted_columns],
        "column_name string",
    )
    count = F.col("count")
    filled = F.col("filled")
    is_suspect = F.isnotnull("suspect")
    return (
        result_counts.unionByName(names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total(F.when(~filled, count)).alias("empty_cells"),
            total(F.when(is_suspect, count)).alias("suspect_cells"),
            total(F.when(filled & ~is_suspect, count)).alias("good_cells"),
            F.min(F.when(is_suspect, F.struct(-count, "suspect")))["suspect"].alias(
                "top_suspect"
            ),
        )
    )


@folder_job
def id_decrypt_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many partner IDs fail to decrypt, and why; a retired key shows up as ``not_text``."""
    return count_decryption_outcomes(
        read_uploads(spark, folder), read_key(spark, folder)
    )


@folder_job
def search_conversion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report source values that the search load incorrectly coerces to null or true."""
    return audit_conversions(read_export_cells(spark, folder))
