"""Incrementally maintain a table of each client's first and last activity and latest settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.functions.days import is_valid_day
from beaconframe.functions.text import nulls_last
from beaconframe.functions.usage import hours, duration_seconds, total
from beaconframe.jobs import folder_job
from beaconframe.operators.skew import Lookup
from beaconframe.plans.loads.daily import SAMPLE_DAY
from beaconframe.plans.profile.sessions import FILED_AFTER
from beaconframe.runtime import new_scratch_path
from beaconframe.sinks.keyed import KeyedTable
from beaconframe.sinks.tables import table_path
from beaconframe.sources.inputs import read_summary

_SETTINGS = ("channel", "os", "search_default")
_STATE_SCHEMA = """
    client_id string, first_day string, last_day string, subsessions bigint, seconds decimal(38, 0),
    last_stored_at timestamp, channel string, os string, search_default string
"""


def get_client_state_table(spark: SparkSession, base_path: str) -> KeyedTable:
    return KeyedTable(
        spark, table_path(base_path, "client_state"), _STATE_SCHEMA, ("client_id",)
    )


def upsert_client_state(
    table: KeyedTable, batch_label: str, summary: DataFrame
) -> None:
    """Upsert a batch of summary rows, skipping it if ``batch_label`` is already committed.

    Each summary row is treated as a client state with one subsession. The merge is commutative,
    so batches can arrive out of order without older settings overwriting newer ones.
    Only existing rows for clients in the batch are merged.
    """
    if table.has(batch_label):
        return
    valid_day = F.when(is_valid_day("submission_date"), F.col("submission_date"))
    incoming_states = summary.filter(F.isnotnull("client_id")).select(
        "client_id",
        valid_day.alias("first_day"),
        valid_day.alias("last_day"),
        F.lit(1).alias("subsessions"),
        duration_seconds().alias("seconds"),
        F.col("stored_at").alias("last_stored_at"),
        F.col("normalized_channel").alias("channel"),
        "os",
        F.col("default_search_engine").alias("search_default"),
    )
    batch_lookup = Lookup(_merge_states(incoming_states), "client_id")
    table.upsert(
        batch_label,
        _merge_states(batch_lookup.rows.unionByName(table.read(only=batch_lookup))),
    )


def _merge_states(states: DataFrame) -> DataFrame:
    latest_settings = F.min(
        F.struct(-F.unix_micros("last_stored_at"), *nulls_last(*_SETTINGS))
    )
    return states.groupBy("client_id").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("subsessions").alias("subsessions"),
        total("seconds").alias("seconds"),
        F.max("last_stored_at").alias("last_stored_at"),
        *(latest_settings[name].alias(name) for name in _SETTINGS),
    )


@folder_job
def client_state_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the summary in three out-of-order batches, replay the last one, and return the table."""
    summary = read_summary(spark, folder)
    partition_date = F.col("submission_date_s3")
    batch_filters = {
        "earliest": partition_date <= FILED_AFTER,
        "middle": (partition_date > FILED_AFTER) & (partition_date <= SAMPLE_DAY),
        "latest": partition_date > SAMPLE_DAY,
    }
    table = get_client_state_table(spark, new_scratch_path(spark, "clients"))
    for batch_label in ("earliest", "latest", "middle", "middle"):
        upsert_client_state(
            table, batch_label, summary.filter(batch_filters[batch_label])
        )
    return (
        table.read()
        .withColumn("seconds", hours(F.col("seconds")))
        .withColumnRenamed("seconds", "session_hours")
    )
