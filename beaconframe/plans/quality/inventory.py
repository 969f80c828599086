"""Discover the field paths and JSON types present in pings without a predefined schema."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog import fields
from beaconframe.jobs import folder_job
from beaconframe.operators.conversion import OBJECT, read_json_fields
from beaconframe.sources.inputs import read_uploads

# Objects whose keys are data rather than field names.
OPAQUE_PATHS = (fields.ACTIVE_ADDONS_PATH,)

# Maps Spark type name prefixes to JSON types. Objects and arrays are detected first; all other types are numbers.
_JSON_TYPES = {"STRI": "string", "BOOL": "boolean", "VOID": "null"}
# Spark can fail to infer an object's schema if one of its keys contains an unpaired surrogate.
_SURROGATE_ESCAPE = r"\\u[dD][89a-fA-F]"


def filter_parseable_pings(uploads: DataFrame) -> DataFrame:
    """Keep uploads whose body the loads can parse, and extract their ``test`` field."""
    return read_json_fields(
        uploads.select("doc_type", "submission_date", "body"), [fields.TEST]
    ).filter("readable")


def build_field_inventory(
    pings: DataFrame, unentered: Collection[str] = OPAQUE_PATHS
) -> DataFrame:
    """Aggregate ``filter_parseable_pings`` output into counts and date ranges by doc type, test, path and JSON type.

    Bodies with the same keys and types have the same fields, so only one body per schema is traversed.
    """
    body = F.col("body")
    schema_key = F.when(body.rlike(_SURROGATE_ESCAPE), body).otherwise(
        F.schema_of_variant(F.try_parse_json(body))
    )
    schema_groups = pings.groupBy("doc_type", "test", schema_key.alias("shape")).agg(
        F.any_value("body").alias("body"),
        F.count("*").alias("ping_count"),
        F.min("submission_date").alias("first_day"),
        F.max("submission_date").alias("last_day"),
    )
    return (
        schema_groups.withColumn(
            "field", F.explode(_extract_json_fields(body, unentered))
        )
        .withColumn("parts", F.split("field", " ", 2))
        .groupBy(
            "doc_type",
            "test",
            F.col("parts")[1].alias("field_path"),
            F.col("parts")[0].alias("json_type"),
        )
        .agg(
            F.sum("ping_count").alias("ping_count"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )


def _extract_json_fields(body: Column, unentered: Collection[str]) -> Column:
    """Return a body's distinct fields as ``<json_type> <path>`` strings, using a per-row breadth-first traversal.

    Nesting depth can't exceed the number of opening braces, so that many iterations reach every level.
    """

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(
            path.alias("path"),
            value.alias("value"),
            value.try_cast(OBJECT).alias("members"),
        )

    def get_children(path: Column, members: Column) -> Column:
        return F.transform(
            F.map_entries(members),
            lambda entry: make_node(F.concat_ws("/", path, entry.key), entry.value),
        )

    def format_field(field: Column) -> Column:
        type_map = F.create_map(
            *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
        )
        scalar_type = F.coalesce(
            type_map[F.left(F.schema_of_variant(field.value), F.lit(4))],
            F.lit("number"),
        )
        is_array = F.isnotnull(field.value.try_cast("array<variant>"))
        json_type = (
            F.when(F.isnotnull(field.members), "object")
            .when(is_array, "array")
            .otherwise(scalar_type)
        )
        return F.concat_ws(" ", json_type, field.path)

    def visit_level(acc: Column, _: Column) -> Column:
        objects = F.filter(
            acc.level,
            lambda field: F.isnotnull(field.members)
            & ~field.path.isin(list(unentered)),
        )
        next_level = F.flatten(
            F.transform(objects, lambda field: get_children(field.path, field.members))
        )
        found = F.concat(acc.found, F.transform(acc.level, format_field))
        return F.when(
            F.size(acc.level) > 0,
            F.struct(next_level.alias("level"), found.alias("found")),
        ).otherwise(acc)

    top_level = get_children(
        F.lit(None).cast("string"), F.try_parse_json(body).try_cast(OBJECT)
    )
    iterations = F.array_repeat(
        F.lit(0), F.octet_length(body) - F.octet_length(F.replace(body, F.lit("{")))
    )
    initial_state = F.struct(
        top_level.alias("level"), F.array().cast("array<string>").alias("found")
    )
    return F.aggregate(
        iterations, initial_state, visit_level, lambda acc: F.array_distinct(acc.found)
    )


@folder_job
def ping_path_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List each experiment's fields and first-seen dates, for writing column specs and detecting schema drift."""
    return build_field_inventory(filter_parseable_pings(read_uploads(spark, folder)))
