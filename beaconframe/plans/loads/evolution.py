"""Schema evolution: add columns to a daily table from a given day without rewriting earlier partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog.fields import container_field
from beaconframe.catalog.tables import CONTAINER_TABLE, PingTable
from beaconframe.functions.crypto import PartnerKey
from beaconframe.jobs import folder_job
from beaconframe.operators.conversion import ColumnSpec
from beaconframe.plans.loads.daily import load_days
from beaconframe.runtime import new_scratch_path
from beaconframe.sinks.tables import NO_FILE_LIMIT, DayPartitionedTable
from beaconframe.sources.inputs import read_uploads

PINNED_TABS = container_field("pinnedTabsCount")
PINNED_TABS_SINCE = "20170220"


def load_with_added_columns(
    table: PingTable,
    new_columns: Sequence[ColumnSpec],
    start_day: str,
    uploads: DataFrame,
    base: str,
    key: PartnerKey | None = None,
) -> DayPartitionedTable:
    """Load partitions from ``start_day`` onward with the extended schema and return the full table.

    The table is read with the extended schema set explicitly. This fills the new columns with nulls in
    older partitions and avoids the scan of every file footer that schema merging would require.
    """
    return load_days(
        table.with_columns(new_columns),
        uploads.filter(F.col("submission_date") >= start_day),
        base,
        key,
    )


@folder_job
def container_column_added(spark: SparkSession, folder: str) -> DataFrame:
    """Load the container table, adding the pinned tabs column from its start day, and return daily totals."""
    uploads = read_uploads(spark, folder)
    base = new_scratch_path(spark, "evolution")
    table = CONTAINER_TABLE.with_max_files(NO_FILE_LIMIT)
    load_days(table, uploads.filter(F.col("submission_date") < PINNED_TABS_SINCE), base)
    stored_table = load_with_added_columns(
        table, [PINNED_TABS], PINNED_TABS_SINCE, uploads, base
    )
    return (
        stored_table.read()
        .groupBy("submission_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count(PINNED_TABS.name).alias("pinned_rows"),
            F.sum(PINNED_TABS.name).alias("pinned_total"),
        )
    )
