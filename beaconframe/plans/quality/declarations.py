"""Validate the declared table schemas of additional experiments against the pings they send."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog.fields import ACTIVE_ADDONS_PATH
from beaconframe.catalog.kinds import BROWSER
from beaconframe.functions.usage import total
from beaconframe.jobs import folder_job
from beaconframe.operators.skew import Lookup
from beaconframe.plans.loads.configured import MAX_DECLARED_COLUMNS
from beaconframe.plans.quality.inventory import (
    build_field_inventory,
    filter_parseable_pings,
)
from beaconframe.runtime import collect_bounded
from beaconframe.sources.inputs import read_column_specs, read_uploads

# Maps each supported JSON type to its declared column type.
_VALUE_TYPES = {"string": "string", "number": "long", "boolean": "boolean"}


def audit_declarations(uploads: DataFrame, column_specs: DataFrame) -> DataFrame:
    """Return one row per declared column and per unmapped field in a declared table's pings.

    ``status`` is ``ok``, ``mistyped`` (some pings have a different JSON type), ``never_filled``,
    or ``undeclared``. For undeclared fields, ``value_type`` is the inferred type.
    """
    specs = column_specs.withColumnRenamed("test_name", "test")
    join_keys = ["doc_type", "test"]
    inferred_type = F.map_from_arrays(
        F.lit(list(_VALUE_TYPES)), F.lit(list(_VALUE_TYPES.values()))
    )[F.col("json_type")]
    observed_fields = (
        build_field_inventory(_filter_declared_pings(uploads, specs), unentered=())
        .filter(F.col("json_type") != "null")
        .join(specs.select("table_name", *join_keys).distinct(), join_keys)
        .withColumn("fitting_type", inferred_type)
    )
    is_declared = F.isnotnull("column_name")
    # A column may select one add-on's entry; other add-ons' entries should not count as missing columns.
    is_declarable = F.isnotnull("fitting_type") & ~F.col("field_path").startswith(
        f"{ACTIVE_ADDONS_PATH}/"
    )
    type_matches = F.col("value_type").eqNullSafe(F.col("fitting_type"))
    status = (
        F.when(~is_declared, "undeclared")
        .when(F.col("mistyped_pings") > 0, "mistyped")
        .when(F.col("filled_pings") == 0, "never_filled")
        .otherwise("ok")
    )
    return (
        specs.join(observed_fields, ["table_name", *join_keys, "field_path"], "full")
        .filter(is_declared | is_declarable)
        .withColumn("value_type", F.coalesce("value_type", "fitting_type"))
        .groupBy("table_name", "column_name", "field_path", "value_type")
        .agg(
            total(F.when(type_matches, F.col("ping_count"))).alias("filled_pings"),
            total(F.when(~type_matches, F.col("ping_count"))).alias("mistyped_pings"),
            F.min("first_day").alias("first_day"),
        )
        .withColumn("status", status)
    )


def _filter_declared_pings(uploads: DataFrame, specs: DataFrame) -> DataFrame:
    """Keep parseable pings matching ``specs``, so other doc types aren't read and other tests aren't traversed."""
    origin = F.struct("doc_type", "test").alias("origin")
    origins = Lookup(specs.select(origin).distinct(), "origin")
    doc_types = collect_bounded(
        origins.rows.select("origin.doc_type"), MAX_DECLARED_COLUMNS, "declared origins"
    )
    scan_filter = (F.col("app_name") == BROWSER) & F.col("doc_type").isin(
        sorted({row[0] for row in doc_types})
    )
    return origins.join(
        filter_parseable_pings(uploads.filter(scan_filter)).select("*", origin),
        "left_semi",
    )


@folder_job
def column_spec_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find declared columns that are never populated or have type mismatches, and fields with no column."""
    return audit_declarations(
        read_uploads(spark, folder), read_column_specs(spark, folder)
    )
