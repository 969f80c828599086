"""Parquet tables that are overwritten in full or by day partition.

``max_files`` limits the number of files, and therefore write tasks, per table or day partition.
``NO_FILE_LIMIT`` removes the limit; use it once the table or partition exceeds a few GB.
"""

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beaconframe.functions.days import validate_day
from beaconframe.runtime import create_empty_df, session_settings
from beaconframe.sources import folders

NO_FILE_LIMIT = None

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class PartitionSize(NamedTuple):
    files: int
    bytes: int


def table_path(base: str, name: str, version: int = 1) -> str:
    """Return ``BASE/NAME/vN``. Names can come from configuration, so validate them to prevent path traversal."""
    if not name.strip(".") or any(char in name for char in "/\\:*?[]{}"):
        raise ValueError(f"{name!r} can't be used as a table's folder name")
    return f"{base.rstrip('/')}/{name}/v{version}"


def write_split(rows: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite ``path``, partitioning by a low-cardinality column.

    Concurrent writers let each task keep one file open per value instead of sorting its rows first.
    """
    with session_settings(
        rows.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": 8}
    ):
        rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy(partition_column).parquet(path)


@dataclass(frozen=True)
class FullRefreshTable:
    """A table that is fully overwritten on every run."""

    spark: SparkSession
    path: str
    schema: StructType

    def replace(self, rows: DataFrame, max_files: int | None = 1) -> None:
        typed_df = rows.to(self.schema)
        # Unlike coalesce, repartition preserves upstream parallelism.
        output_df = (
            typed_df if max_files is NO_FILE_LIMIT else typed_df.repartition(max_files)
        )
        output_df.write.mode("overwrite").parquet(self.path)

    def read(self) -> DataFrame:
        return folders.read_parquet(self.spark, self.path, self.schema)


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table partitioned into ``day_column=DAY`` directories. ``schema`` includes the partition column."""

    spark: SparkSession
    path: str
    schema: StructType
    day_column: str

    def read(self) -> DataFrame:
        """Read all partitions, with the day column last. Columns missing from older partitions read as null."""
        df = folders.read_parquet(self.spark, self.path, self.schema)
        # Spark reads an empty partition value back as null, but the day column must be non-null.
        return df.withColumn(self.day_column, F.coalesce(self.day_column, F.lit("")))

    def read_day(self, day: str) -> DataFrame:
        """Read a single day partition without listing the others."""
        partition_path = f"{self.path}/{self.day_column}={validate_day(day)}"
        if not folders.exists(self.spark, partition_path):
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(partition_path)
        )

    def days(self) -> list[str]:
        """Return the days that have a partition, in sorted order."""
        return sorted(self.day_folders())

    def day_folders(self) -> dict[str, str]:
        return folders.partitions(self.spark, self.path, self.day_column)

    def file_sizes(self) -> dict[str, PartitionSize]:
        """Return the data file count and total bytes per day, without opening any files."""
        if not self.days():
            return {}
        reader = self.spark.read.format("binaryFile").schema(
            f"{_LISTING_SCHEMA}, `{self.day_column}` string"
        )
        files_by_day = reader.load(self.path).groupBy(
            F.coalesce(self.day_column, F.lit(""))
        )
        return {
            day: PartitionSize(*size)
            for day, *size in files_by_day.agg(F.count("*"), F.sum("length")).collect()
        }

    def is_fed_by_stream(self) -> bool:
        """Check for a streaming metadata log. If one exists, Spark ignores any files not listed in it."""
        return folders.exists(self.spark, f"{self.path}/_spark_metadata")

    def require_no_stream(self) -> None:
        if self.is_fed_by_stream():
            raise ValueError(
                f"{self.path} is written by a stream; load into another base"
            )

    def append(self, rows: DataFrame) -> None:
        """Append rows to their day partitions as new files. Unlike the other writes, this is not idempotent."""
        self.require_no_stream()
        self._into_files(rows, NO_FILE_LIMIT).write.partitionBy(self.day_column).mode(
            "append"
        ).parquet(self.path)

    def write(self, rows: DataFrame, max_files: int | None = 1) -> None:
        """Overwrite only the day partitions present in ``rows``, in a single job."""
        self.write_as_partitioned(self._into_files(rows, max_files))

    def write_as_partitioned(self, rows: DataFrame) -> None:
        """Like ``write``, but without a shuffle: each input partition writes one file per day it contains."""
        self.require_no_stream()
        writer = rows.write.partitionBy(self.day_column)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def replace_days(
        self, rows: DataFrame, days: Collection[str], max_files: int | None = 1
    ) -> None:
        """Overwrite the partitions for ``days`` with ``rows``, truncating any that receive no rows.

        If a partition's old files still exist after the write, it received no rows and is then truncated.
        """
        old_files = self._one_file_per_folder(days)
        self.write(rows.filter(F.col(self.day_column).isin(list(days))), max_files)
        for partition_path, old_file in old_files.items():
            if folders.exists(self.spark, old_file):
                empty_df = create_empty_df(self.spark, self.schema).drop(
                    self.day_column
                )
                empty_df.write.mode("overwrite").parquet(partition_path)

    def _one_file_per_folder(self, days: Collection[str]) -> dict[str, str]:
        partition_paths = self.day_folders()
        return {
            partition_paths[day]: f"{partition_paths[day]}/{name}"
            for day in partition_paths.keys() & set(days)
            for name in folders.list_dir(self.spark, partition_paths[day])
            if name.endswith(".parquet")
        }

    def _into_files(self, rows: DataFrame, max_files: int | None) -> DataFrame:
        if max_files is NO_FILE_LIMIT:
            return rows.hint("rebalance", self.day_column)
        if max_files < 1:
            raise ValueError("max_files must be at least 1")
        # Salt by input partition ID: a day with few input splits gets few files, a large one up to max_files.
        return rows.repartition(self.day_column, F.spark_partition_id() % max_files)
