"""Scheduled loads for the search and container experiments."""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog.declared import DeclaredTable
from beaconframe.catalog.tables import (
    ADDON_TABLE,
    CONTAINER_TABLE,
    EXPERIMENT_TABLE,
    SEARCH_TABLE,
    PingTable,
)
from beaconframe.functions.crypto import PartnerKey
from beaconframe.functions.days import validate_day, yesterday
from beaconframe.jobs import folder_job
from beaconframe.runtime import collect_bounded, run_concurrently, new_scratch_path
from beaconframe.sinks.erased import ErasedSenders
from beaconframe.sinks.tables import NO_FILE_LIMIT, DayPartitionedTable
from beaconframe.sources.folders import working_folder
from beaconframe.sources.inputs import read_export_cells, read_key, read_uploads
from beaconframe.sources.search_export import read_export_csv, write_export_csv

MAX_DAYS = 100_000
# Default day for single-day runs over a data folder.
SAMPLE_DAY = "20170211"


class DailyTables(NamedTuple):
    addons: DataFrame
    experiments: DataFrame
    searches: DataFrame


def collect_distinct_days(
    df: DataFrame, day_column: str = "submission_date"
) -> list[str]:
    return sorted(
        row[0]
        for row in collect_bounded(df.select(day_column).distinct(), MAX_DAYS, "days")
    )


def overwrite_upload_partitions(
    sink: DayPartitionedTable, df: DataFrame, uploads: DataFrame, max_files: int | None
) -> None:
    """Overwrite every day that has uploads. Skip collecting the days for a new table, which has none to clear."""
    if sink.days():
        sink.replace_days(df, collect_distinct_days(uploads), max_files)
    else:
        sink.write(df, max_files)


def build_table_rows(
    table: PingTable | DeclaredTable,
    uploads: DataFrame,
    base: str,
    key: PartnerKey | None,
) -> DataFrame:
    """Convert uploads to table rows, excluding senders recorded as erased under ``base``."""
    df = table.convert(uploads, key)
    if table.sender_column is None:
        return df
    return ErasedSenders(uploads.sparkSession, base, table.sender_column).removed_from(
        df
    )


def load_days(
    table: PingTable | DeclaredTable,
    uploads: DataFrame,
    base: str,
    key: PartnerKey | None = None,
    days: Collection[str] | None = None,
) -> DayPartitionedTable:
    """Overwrite the partitions for ``days`` (by default, all days with uploads) in one pass over those days."""
    sink = table.stored(uploads.sparkSession, base)
    if days is None:
        overwrite_upload_partitions(
            sink, build_table_rows(table, uploads, base, key), uploads, table.max_files
        )
    else:
        selected_uploads = uploads.filter(F.col("submission_date").isin(list(days)))
        sink.replace_days(
            build_table_rows(table, selected_uploads, base, key), days, table.max_files
        )
    return sink


def load_tables(
    tables: Sequence[PingTable | DeclaredTable],
    uploads: DataFrame,
    base: str,
    key: PartnerKey | None = None,
    days: Collection[str] | None = None,
) -> dict[str, DayPartitionedTable]:
    """Run ``load_days`` for several tables concurrently. Each load parses only uploads that may match its table."""
    loads = [partial(load_days, table, uploads, base, key, days) for table in tables]
    return {
        table.name: sink
        for table, sink in zip(tables, run_concurrently(uploads.sparkSession, loads))
    }


def without_file_limits(tables: Sequence[PingTable]) -> tuple[PingTable, ...]:
    """Return the tables with their per-partition file limits removed."""
    return tuple(table.with_max_files(NO_FILE_LIMIT) for table in tables)


def aggregate_stored_partitions(
    spark: SparkSession,
    base: str,
    tables: Sequence[PingTable],
    build_aggregates: Callable[[PingTable], list[Column]],
) -> DataFrame:
    """Return one row of aggregates per non-empty partition, keyed by ``table_name`` and ``submission``."""

    def aggregate_table(table: PingTable) -> DataFrame:
        group_keys = F.lit(table.name).alias("table_name"), F.col(
            table.day_column
        ).alias("submission")
        return (
            table.stored(spark, base)
            .read()
            .groupBy(*group_keys)
            .agg(*build_aggregates(table))
        )

    return reduce(DataFrame.unionByName, map(aggregate_table, tables))


def load_day(
    table: PingTable,
    uploads: DataFrame,
    base: str,
    key: PartnerKey | None = None,
    day: str | None = None,
    save: bool = True,
) -> DataFrame:
    """Return a table's rows for one day (yesterday by default), writing them first if ``save`` is true."""
    day = yesterday() if day is None else validate_day(day)
    if save:
        df = load_days(table, uploads, base, key, [day]).read_day(day)
    else:
        df = build_table_rows(
            table, uploads.filter(F.col("submission_date") == day), base, key
        )
    return df.drop(table.day_column)


def load_searches(
    cells: DataFrame, base: str, save: bool = True, max_files: int | None = 1
) -> DataFrame:
    """Return the typed search table, overwriting the stored table first if ``save`` is true."""
    searches = SEARCH_TABLE.convert(cells)
    if not save:
        return searches
    sink = SEARCH_TABLE.stored(cells.sparkSession, base)
    sink.replace(searches, max_files)
    return sink.read()


def run_daily(
    uploads: DataFrame,
    key: PartnerKey,
    export_path: str,
    base: str,
    day: str | None = None,
    save: bool = True,
    *,
    addon_files: int | None = ADDON_TABLE.max_files,
    experiment_files: int | None = EXPERIMENT_TABLE.max_files,
    search_files: int | None = 1,
    multi_line: bool = False,
) -> DailyTables:
    """Run the search experiment's daily job: load one day of both ping tables and fully refresh the search table.

    The search table is unpartitioned because each partner export contains the complete history. Set
    ``multi_line`` if the export's fields can contain line breaks.
    """
    spark = uploads.sparkSession
    day = yesterday() if day is None else validate_day(day)
    cells = read_export_csv(spark, export_path, multi_line)
    loads = [
        partial(
            load_day,
            ADDON_TABLE.with_max_files(addon_files),
            uploads,
            base,
            key,
            day,
            save,
        ),
        partial(
            load_day,
            EXPERIMENT_TABLE.with_max_files(experiment_files),
            uploads,
            base,
            key,
            day,
            save,
        ),
        partial(load_searches, cells, base, save, search_files),
    ]
    return DailyTables(*run_concurrently(spark, loads))


def run_containers(
    uploads: DataFrame,
    base: str,
    day: str | None = None,
    save: bool = True,
    max_files: int | None = CONTAINER_TABLE.max_files,
) -> DataFrame:
    """Run the container experiment's daily job."""
    return load_day(
        CONTAINER_TABLE.with_max_files(max_files), uploads, base, day=day, save=save
    )


@folder_job
def daily_load(spark: SparkSession, folder: str, day: str = SAMPLE_DAY) -> DataFrame:
    """Run the daily job twice to simulate a scheduler retry, and summarize the three stored tables."""
    uploads = read_uploads(spark, folder)
    key = read_key(spark, folder)
    base = new_scratch_path(spark, "daily")
    no_file_limits = dict.fromkeys(
        ["addon_files", "experiment_files", "search_files"], NO_FILE_LIMIT
    )
    with _export_as_csv(spark, folder) as export_path:
        for _ in range(2):
            tables = run_daily(
                uploads, key, export_path, base, day, multi_line=True, **no_file_limits
            )
    summaries = [
        _summarize_table(tables.addons, "testpilot", day, "client_id"),
        _summarize_table(tables.experiments, "testpilottest", day, "partner_client_id"),
        _summarize_table(tables.searches, "search", None, "client_id_partner"),
    ]
    return reduce(DataFrame.unionByName, summaries)


@folder_job
def addon_events_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full history of pings that enable or disable the search experiment."""
    return _load_history(spark, folder, ADDON_TABLE)


@folder_job
def experiment_events_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full history of pings sent by the search add-on, with partner ids decrypted."""
    return _load_history(spark, folder, EXPERIMENT_TABLE, read_key(spark, folder))


@folder_job
def container_events_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full history of the container experiment's table."""
    return _load_history(spark, folder, CONTAINER_TABLE)


@folder_job
def search_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the search table from the CSV export."""
    with _export_as_csv(spark, folder) as export_path:
        cells = read_export_csv(spark, export_path, multi_line=True)
        return load_searches(
            cells, new_scratch_path(spark, "search"), max_files=NO_FILE_LIMIT
        )


def _load_history(
    spark: SparkSession, folder: str, table: PingTable, key: PartnerKey | None = None
) -> DataFrame:
    base = new_scratch_path(spark, table.kind.name)
    return load_days(
        table.with_max_files(NO_FILE_LIMIT), read_uploads(spark, folder), base, key
    ).read()


@contextmanager
def _export_as_csv(spark: SparkSession, folder: str) -> Iterator[str]:
    """Stage the folder's export as CSV and yield its path. One file per task keeps multi-line reads parallel."""
    with working_folder(spark, "export") as staging_dir:
        write_export_csv(read_export_cells(spark, folder), f"{staging_dir}/csv")
        yield f"{staging_dir}/csv"


def _summarize_table(
    df: DataFrame, table_name: str, day: str | None, id_column: str
) -> DataFrame:
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.lit(day).cast("string").alias("submission"),
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.count_distinct(id_column).alias("ids"),
    )
