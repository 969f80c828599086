"""Retention policy for the stored ping tables: expired partitions are kept only as aggregates without IDs."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog.tables import PING_TABLES, PingTable
from beaconframe.functions.days import validate_day, parse_day
from beaconframe.jobs import folder_job
from beaconframe.plans.loads.daily import (
    collect_distinct_days,
    load_tables,
    without_file_limits,
)
from beaconframe.runtime import as_struct, create_local_df, run_concurrently
from beaconframe.sinks.tables import NO_FILE_LIMIT, DayPartitionedTable, table_path
from beaconframe.sources.folders import ScratchDirectory
from beaconframe.sources.inputs import read_key, read_uploads

RETENTION_DAYS = 30
ARCHIVE_SCHEMA = "event string, ping_count bigint, senders bigint, submission string"
# Default as-of days for the folder job. The last is repeated to simulate a scheduler retry.
SAMPLE_RUN_DAYS = ("20170220", "20170306", "20170306")


def archive_expired_days(
    spark: SparkSession,
    base: str,
    as_of: str,
    retention_days: int = RETENTION_DAYS,
    tables: Sequence[PingTable] = PING_TABLES,
) -> list[str]:
    """Archive the totals of expired partitions and return the partition paths.

    A partition expires if its day is a valid date more than ``retention_days`` before ``as_of``.
    The returned paths are safe to delete. Deletion is left to the owner of ``base``, and every run returns
    them until they are deleted. A day is re-archived only if it has more pings than its archived totals,
    so a partially written archive is completed and a partially deleted partition never corrupts its totals.
    """
    if retention_days < 0:
        raise ValueError("retention_days must not be negative")
    today = date.fromisoformat(validate_day(as_of))
    archive_tasks = [
        partial(_archive_expired_partitions, spark, base, table, today, retention_days)
        for table in tables
    ]
    return [
        path
        for expired_paths in run_concurrently(spark, archive_tasks)
        for path in expired_paths
    ]


def read_event_history(
    spark: SparkSession, base: str, tables: Sequence[PingTable] = PING_TABLES
) -> DataFrame:
    """Return ping and sender counts per table, day and event. Archived days are read only from the archive."""

    def read_table_history(table: PingTable) -> DataFrame:
        archived = get_archive_table(spark, base, table).read()
        is_archived = F.col("submission").isin(
            collect_distinct_days(archived, "submission")
        )
        unarchived = _totals(
            _read_stored_pings(spark, base, table).filter(~is_archived)
        )
        history = archived.withColumn("expired", F.lit(True)).unionByName(
            unarchived.withColumn("expired", F.lit(False))
        )
        table_name = F.lit(table.name).alias("table_name")
        return history.select(
            table_name, "submission", "event", "expired", "ping_count", "senders"
        )

    return reduce(DataFrame.unionByName, map(read_table_history, tables))


def get_archive_table(
    spark: SparkSession, base: str, table: PingTable
) -> DayPartitionedTable:
    return DayPartitionedTable(
        spark,
        table_path(base, f"{table.name}_totals"),
        as_struct(ARCHIVE_SCHEMA),
        "submission",
    )


def _archive_expired_partitions(
    spark: SparkSession, base: str, table: PingTable, today: date, retention_days: int
) -> list[str]:
    partition_paths = table.stored(spark, base).day_folders()
    archive = get_archive_table(spark, base, table)
    partitions = create_local_df(
        spark, [(day,) for day in partition_paths], "submission string"
    )
    age_days = F.date_diff(F.lit(today), parse_day("submission"))
    expired_days = collect_distinct_days(
        partitions.filter(age_days > retention_days), "submission"
    )
    if not expired_days:
        return []

    table.stored(spark, base).require_no_stream()
    pings = _read_stored_pings(spark, base, table)
    is_expired = F.col("submission").isin(expired_days)
    negated_archive_counts = archive.read().select("submission", -F.col("ping_count"))
    signed_counts = (
        pings.select("submission", F.lit(1).alias("pings"))
        .union(negated_archive_counts)
        .filter(is_expired)
    )
    unarchived_counts = (
        signed_counts.groupBy("submission")
        .agg(F.sum("pings").alias("pings"))
        .filter("pings > 0")
    )
    if days_to_archive := collect_distinct_days(unarchived_counts, "submission"):
        archive.write(
            _totals(pings.filter(F.col("submission").isin(days_to_archive))),
            NO_FILE_LIMIT,
        )
    return [partition_paths[day] for day in expired_days]


def _read_stored_pings(spark: SparkSession, base: str, table: PingTable) -> DataFrame:
    df = table.stored(spark, base).read()
    return df.select(
        F.col(table.day_column).alias("submission"),
        "event",
        F.col(table.sender_column).alias("sender"),
    )


def _totals(pings: DataFrame) -> DataFrame:
    aggregates = F.count("*").alias("ping_count"), F.count_distinct("sender").alias(
        "senders"
    )
    return pings.groupBy("submission", "event").agg(*aggregates)


@folder_job
def daily_table_expiry(
    spark: SparkSession, folder: str, as_of_days: Sequence[str] = SAMPLE_RUN_DAYS
) -> DataFrame:
    """Load the three ping tables, apply retention for each as-of day, and return the totals for all days.

    The tables are in a scratch directory owned by this job, so it deletes the expired partitions itself.
    """
    scratch_dir = ScratchDirectory(spark, "expiry")
    load_tables(
        without_file_limits(PING_TABLES),
        read_uploads(spark, folder),
        scratch_dir.path,
        read_key(spark, folder),
    )
    for as_of in as_of_days:
        for expired_path in archive_expired_days(spark, scratch_dir.path, as_of):
            scratch_dir.remove(expired_path)
    return read_event_history(spark, scratch_dir.path)
