"""Backfill late-arriving pings that reached the store after their partition was loaded."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog.kinds import select_pings
from beaconframe.catalog.tables import EXPERIMENT_TABLE, PingTable
from beaconframe.functions.crypto import PartnerKey
from beaconframe.functions.days import format_day, utc_date
from beaconframe.jobs import folder_job
from beaconframe.plans.loads.daily import collect_distinct_days, load_days
from beaconframe.runtime import materialize, new_scratch_path
from beaconframe.sinks.tables import NO_FILE_LIMIT
from beaconframe.sources.inputs import read_key, read_uploads


def is_late_arrival() -> Column:
    return format_day(utc_date("stored_at")) > F.col("submission_date")


def reload_late_partitions(
    table: PingTable,
    uploads: DataFrame,
    base: str,
    key: PartnerKey | None = None,
    since: datetime | None = None,
) -> list[str]:
    """Fully reload each partition of the table that has a late ping, and return the reloaded days.

    A ping is late if it was stored after its submission day ended. Scheduled runs pass the start time
    of the previous run as ``since`` to skip partitions that have already been backfilled.
    """
    late_uploads = uploads.filter(is_late_arrival())
    if since is not None:
        late_uploads = late_uploads.filter(F.col("stored_at") >= F.lit(since))
    days = collect_distinct_days(select_pings(late_uploads, [table.kind]))
    if days:
        load_days(table, uploads, base, key, days)
    return days


@folder_job
def late_ping_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Load the experiment table from on-time pings, backfill the late ones, and compare daily row counts."""
    uploads = read_uploads(spark, folder)
    key = read_key(spark, folder)
    base = new_scratch_path(spark, "late")
    table = EXPERIMENT_TABLE.with_max_files(NO_FILE_LIMIT)
    stored_table = load_days(table, uploads.filter(~is_late_arrival()), base, key)

    def count_rows_by_day(alias: str) -> DataFrame:
        return stored_table.read().groupBy("submission").agg(F.count("*").alias(alias))

    counts_before = materialize(count_rows_by_day("rows_first"))
    reloaded_days = reload_late_partitions(table, uploads, base, key)
    comparison = counts_before.join(
        count_rows_by_day("rows_final"), "submission", "right"
    ).fillna({"rows_first": 0})
    return comparison.withColumn("rerun", F.col("submission").isin(reloaded_days))
