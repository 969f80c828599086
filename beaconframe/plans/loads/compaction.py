"""Compact the small files that appends create in the ping tables, without changing the data."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, chain, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beaconframe.catalog.tables import PING_TABLES, PingTable
from beaconframe.functions.days import SECONDS_PER_DAY
from beaconframe.jobs import folder_job
from beaconframe.plans.loads.daily import (
    collect_distinct_days,
    aggregate_stored_partitions,
)
from beaconframe.runtime import create_local_df, run_concurrently, new_scratch_path
from beaconframe.sinks.erased import ErasedSenders
from beaconframe.sinks.tables import NO_FILE_LIMIT, DayPartitionedTable, table_path
from beaconframe.sources import folders
from beaconframe.sources.inputs import read_key, read_uploads

TARGET_FILE_BYTES = 128 * 2**20

_SETTLED = "_settled"


@dataclass(frozen=True)
class Compaction:
    """Rewrite day partitions that have more files than their size requires at ``target_bytes`` per file.

    Overwriting a partition is not atomic, and its raw pings may no longer be available, so its rows are
    backed up first. A run deletes its own backup on success; after an interruption, the next run uses
    the backup to restore partitions with missing rows. No other job may write to the table during a run.
    """

    spark: SparkSession
    base: str
    table: PingTable
    target_bytes: int = TARGET_FILE_BYTES

    def run(self, max_steps: int | None = None) -> list[str]:
        """Compact the table and return the compacted days. Stop after ``max_steps`` writes and deletes, if set."""
        if self.target_bytes < 1:
            raise ValueError("target_bytes must be at least 1")
        self._stored.require_no_stream()
        self._settle_stopped_runs()
        return sorted(chain.from_iterable(islice(self._steps(), max_steps)))

    @property
    def _stored(self) -> DayPartitionedTable:
        return self.table.stored(self.spark, self.base)

    @property
    def _copies_path(self) -> str:
        return table_path(self.base, f"compaction_{self.table.name}")

    def _steps(self) -> Iterator[list[str]]:
        """Run one write or delete at a time, yielding the days completed by each."""
        sizes = self._stored.file_sizes()
        file_limits = {
            day: -(-size.bytes // self.target_bytes) for day, size in sizes.items()
        }
        for sink, days in self._by_schema(
            [day for day, size in sizes.items() if size.files > file_limits[day]]
        ):
            backup = folders.ScratchDirectory(self.spark, "copy", self._copies_path)
            sink.read().filter(F.col(sink.day_column).isin(days)).write.mode(
                "append"
            ).parquet(backup.path)
            yield []
            backup_df = self.spark.read.schema(sink.schema).parquet(backup.path)
            sink.write_as_partitioned(
                _into_files(
                    backup_df, sink.day_column, {day: file_limits[day] for day in days}
                )
            )
            yield []
            backup.remove(backup.path)
            yield days

    def _by_schema(
        self, days: Sequence[str]
    ) -> Iterator[tuple[DayPartitionedTable, list[str]]]:
        """Group days by their stored schema, so that rewriting a partition never adds or drops columns."""
        sink = self._stored
        partition_paths = sink.day_folders()

        def read_schema(day: str) -> StructType:
            return (
                self.spark.read.option("mergeSchema", True)
                .parquet(partition_paths[day])
                .schema
            )

        days_by_schema = defaultdict(list)
        for day, schema in zip(
            days,
            run_concurrently(self.spark, [partial(read_schema, day) for day in days]),
        ):
            days_by_schema[tuple(schema)].append(day)
        for columns, schema_days in days_by_schema.items():
            yield replace(
                sink, schema=StructType([*columns, sink.schema[sink.day_column]])
            ), schema_days

    def _settle_stopped_runs(self) -> None:
        for name in folders.list_dir(self.spark, self._copies_path):
            backup_path = f"{self._copies_path}/{name}"
            files = folders.list_dir(self.spark, backup_path)
            if _SETTLED not in files:
                if any(file.endswith(".parquet") for file in files):
                    self._restore_short_days(self.spark.read.parquet(backup_path))
                folders.write_new_file(self.spark, f"{backup_path}/{_SETTLED}", b"")

    def _restore_short_days(self, backup_df: DataFrame) -> None:
        """Restore days with fewer rows than the backup. A partial backup is safe, as the table was still intact."""
        sink = self._stored
        day_column = self.table.day_column
        backup_df = ErasedSenders(
            self.spark, self.base, self.table.sender_column
        ).removed_from(backup_df)
        row_deltas = backup_df.select(day_column, F.lit(1).alias("sign")).union(
            sink.read().select(day_column, F.lit(-1))
        )
        if incomplete_days := collect_distinct_days(
            row_deltas.groupBy(day_column)
            .agg(F.sum("sign").alias("lost"))
            .filter("lost > 0"),
            day_column,
        ):
            sink.write(
                backup_df.filter(F.col(day_column).isin(incomplete_days)), NO_FILE_LIMIT
            )


def compact_tables(
    spark: SparkSession,
    base: str,
    target_bytes: int = TARGET_FILE_BYTES,
    tables: Sequence[PingTable] = PING_TABLES,
) -> dict[str, list[str]]:
    """Compact tables concurrently and return the compacted days per table. Needs no raw pings or partner key."""
    runs = [Compaction(spark, base, table, target_bytes).run for table in tables]
    return {
        table.name: days for table, days in zip(tables, run_concurrently(spark, runs))
    }


def _into_files(
    df: DataFrame, day_column: str, file_counts: Mapping[str, int]
) -> DataFrame:
    """Repartition into one Spark partition per output file, hashing the whole row to avoid skew by sender."""
    file_ranges = list(
        zip(
            file_counts,
            accumulate(file_counts.values(), initial=0),
            file_counts.values(),
        )
    )
    layout = create_local_df(
        df.sparkSession,
        file_ranges,
        f"{day_column} string, _first_file int, _files int",
    )
    partition_id = F.col("_first_file") + F.pmod(
        F.hash(*(f"`{name}`" for name in df.columns)), F.col("_files")
    )
    return (
        df.join(layout, day_column)
        .repartitionById(sum(file_counts.values()), partition_id)
        .drop("_first_file", "_files")
    )


@folder_job
def daily_table_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Append half-day batches to the three ping tables, compact them with a restart, and summarize each partition.

    The interruption leaves the first table untouched, the second backed up and the third overwritten.
    """
    uploads = read_uploads(spark, folder)
    key = read_key(spark, folder)
    base = new_scratch_path(spark, "compaction")
    before_noon = (
        F.pmod(F.unix_seconds("stored_at"), SECONDS_PER_DAY) < SECONDS_PER_DAY // 2
    )
    for batch in (uploads.filter(before_noon), uploads.filter(~before_noon)):
        appends = [
            partial(table.stored(spark, base).append, table.convert(batch, key))
            for table in PING_TABLES
        ]
        run_concurrently(spark, appends)

    sizes_before = _get_file_sizes(spark, base, "before")
    interrupted_runs = [
        partial(Compaction(spark, base, table).run, steps)
        for steps, table in enumerate(PING_TABLES)
    ]
    run_concurrently(spark, interrupted_runs)
    compact_tables(spark, base)
    sizes_after = _get_file_sizes(spark, base, "after").drop("bytes_after")

    def build_aggregates(table: PingTable) -> list[Column]:
        return [
            F.count("*").alias("row_count"),
            F.count_distinct(table.sender_column).alias("senders"),
        ]

    join_keys = ["table_name", "submission"]
    return (
        aggregate_stored_partitions(spark, base, PING_TABLES, build_aggregates)
        .join(sizes_before, join_keys)
        .join(sizes_after, join_keys)
    )


def _get_file_sizes(spark: SparkSession, base: str, suffix: str) -> DataFrame:
    table_sizes = run_concurrently(
        spark, [table.stored(spark, base).file_sizes for table in PING_TABLES]
    )
    rows = [
        (table.name, day, *size)
        for table, sizes in zip(PING_TABLES, table_sizes)
        for day, size in sizes.items()
    ]
    schema = f"table_name string, submission string, files_{suffix} bigint, bytes_{suffix} bigint"
    return create_local_df(spark, rows, schema)
