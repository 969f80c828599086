"""Client enrollment and first-use dates for the search experiment.

A client is *enrolled* if it sent both an add-on ping and an experiment ping. Its ``min_date`` is the
minimum date reported by its experiment pings, compared as strings. If that is a valid date, the client
is a *participant* and ``first_use`` is the parsed date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog import fields
from beaconframe.catalog.kinds import (
    ADDON,
    EXPERIMENT,
    SEARCH_KINDS,
    select_client_pings,
)
from beaconframe.catalog.tables import ADDON_TABLE, EXPERIMENT_TABLE, PingTable
from beaconframe.functions.crypto import PartnerKey
from beaconframe.functions.days import parse_day
from beaconframe.jobs import folder_job
from beaconframe.operators.conversion import ColumnSpec
from beaconframe.sources import folders
from beaconframe.sources.inputs import read_uploads

# Reduce both sides to one row per client first to avoid join fan-out on high-volume clients.
FIRST_USE_QUERY = """
    SELECT client_id, min_date
    FROM (SELECT client_id, min(date) AS min_date FROM partner_testpilottest GROUP BY client_id)
    JOIN (SELECT DISTINCT client_id FROM partner_testpilot) USING (client_id)
"""


def extract_search_events(
    uploads: DataFrame,
    columns: Sequence[ColumnSpec] = (),
    key: PartnerKey | None = None,
) -> DataFrame:
    """Extract add-on and experiment pings that have a client ID in a single pass over raw uploads."""
    pings = select_client_pings(
        uploads, SEARCH_KINDS, [fields.SUBMISSION_DATE, *columns], key
    )
    column_names = [column.name for column in columns]
    return pings.select(
        "kind",
        "client_id",
        "submission_date",
        "stored_at",
        "date",
        "event",
        *column_names,
    )


def read_stored_search_events(spark: SparkSession, base_path: str) -> DataFrame:
    """Read pings that have a client ID from the daily add-on and experiment tables, keeping all columns."""

    def read_events(table: PingTable) -> DataFrame:
        stored_table = table.stored(spark, base_path)
        folders.require_path(spark, stored_table.path, "loaded table")
        return stored_table.read().withColumn("kind", F.lit(table.kind.name))

    events = read_events(ADDON_TABLE).unionByName(
        read_events(EXPERIMENT_TABLE), allowMissingColumns=True
    )
    return events.filter(F.isnotnull("client_id")).withColumnRenamed(
        "submission", "submission_date"
    )


def aggregate_enrollment_by_client(events: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per client with ``enrolled``, ``min_date``, ``first_use`` and any extra ``aggregates``."""
    clients = events.groupBy("client_id").agg(
        (F.bool_or(ADDON.matches()) & F.bool_or(EXPERIMENT.matches())).alias(
            "enrolled"
        ),
        F.min(F.when(EXPERIMENT.matches(), F.col("date"))).alias("min_date"),
        *aggregates,
    )
    return clients.withColumn(
        "first_use", F.when(F.col("enrolled"), parse_day("min_date"))
    )


def get_enrolled_clients(events: DataFrame) -> DataFrame:
    return (
        aggregate_enrollment_by_client(events)
        .filter("enrolled")
        .select("client_id", "enrolled")
    )


def participants(events: DataFrame, *aggregates: Column) -> DataFrame:
    return (
        aggregate_enrollment_by_client(events, *aggregates)
        .filter(F.isnotnull("first_use"))
        .drop("enrolled")
    )


@folder_job
def client_first_use(spark: SparkSession, folder: str) -> DataFrame:
    """Query each enrolled client's earliest reported date using temporary views of the two ping tables."""
    uploads = read_uploads(spark, folder)
    for table in (ADDON_TABLE, EXPERIMENT_TABLE):
        table.without_decrypted_columns().convert(uploads).createOrReplaceTempView(
            table.name
        )
    return spark.sql(FIRST_USE_QUERY)
