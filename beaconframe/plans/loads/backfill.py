"""Backfill a long date range in batches, so that an interrupted run can be resumed."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog.tables import PING_TABLES, PingTable
from beaconframe.functions.crypto import PartnerKey
from beaconframe.jobs import folder_job
from beaconframe.plans.loads.daily import (
    collect_distinct_days,
    load_tables,
    aggregate_stored_partitions,
    without_file_limits,
)
from beaconframe.runtime import create_local_df, new_scratch_path
from beaconframe.sinks.tables import table_path
from beaconframe.sources import folders
from beaconframe.sources.inputs import read_key, read_uploads

_PROGRESS_SCHEMA = "submission_date string"


@dataclass(frozen=True)
class Backfill:
    """A resumable backfill. Days written to all tables are checkpointed; other days are fully overwritten.

    Checkpoints are stored under ``name``. Use a new name to reload completed days, for example
    after fixing a column. ``days_per_step`` should be large enough to keep the cluster busy.
    """

    uploads: DataFrame
    key: PartnerKey
    base: str
    name: str = "history"
    tables: tuple[PingTable, ...] = PING_TABLES
    days_per_step: int = 32

    def run(
        self,
        first_day: str | None = None,
        last_day: str | None = None,
        max_writes: int | None = None,
    ) -> bool:
        """Load the pending days in a range (all by default) and return whether the range is complete.

        ``max_writes`` stops the run early after that many writes, each of one batch to one table.
        """
        spark = self.uploads.sparkSession
        pending = self.pending_days(first_day, last_day)
        for batch_index, start in enumerate(range(0, len(pending), self.days_per_step)):
            days = pending[start : start + self.days_per_step]
            tables = (
                self.tables
                if max_writes is None
                else self.tables[: max_writes - batch_index * len(self.tables)]
            )
            load_tables(tables, self.uploads, self.base, self.key, days)
            if len(tables) < len(self.tables):
                return False
            completed_days = create_local_df(
                spark, [(day,) for day in days], _PROGRESS_SCHEMA
            )
            completed_days.coalesce(1).write.mode("append").parquet(self._progress_path)
        return True

    def pending_days(
        self, first_day: str | None = None, last_day: str | None = None
    ) -> list[str]:
        """Return the days in the inclusive range that have uploads and are not yet checkpointed."""
        days = self.uploads.select("submission_date").distinct()
        if first_day is not None:
            days = days.filter(F.col("submission_date") >= first_day)
        if last_day is not None:
            days = days.filter(F.col("submission_date") <= last_day)
        completed_days = folders.read_parquet(
            self.uploads.sparkSession, self._progress_path, _PROGRESS_SCHEMA
        )
        return sorted(
            set(collect_distinct_days(days))
            - set(collect_distinct_days(completed_days))
        )

    @property
    def _progress_path(self) -> str:
        return table_path(self.base, f"backfill_{self.name}")


@folder_job
def daily_backfill_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the three ping tables with a restart halfway, and count rows and senders per partition.

    The interruption occurs during the middle day, after it has been written to the first table only.
    """
    base = new_scratch_path(spark, "backfill")
    tables = without_file_limits(PING_TABLES)
    backfill = Backfill(
        read_uploads(spark, folder), read_key(spark, folder), base, tables=tables
    )
    days = backfill.pending_days()
    if midpoint := len(days) // 2:
        replace(backfill, days_per_step=midpoint).run(
            last_day=days[midpoint], max_writes=len(tables) + 1
        )
    backfill.run()

    def build_aggregates(table: PingTable) -> list[Column]:
        return [
            F.count("*").alias("row_count"),
            F.count_distinct(table.sender_column).alias("senders"),
        ]

    return aggregate_stored_partitions(spark, base, tables, build_aggregates)
