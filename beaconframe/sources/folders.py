"""Helpers for listing and reading directories, including Spark partitions, on any Hadoop file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beaconframe.runtime import create_empty_df, new_scratch_path

_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise if an input path is missing. Treating it as empty would overwrite valid data with an empty result."""
    if not exists(spark, path):
        raise FileNotFoundError(f"there is no {description} at {path}")


def create(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, for readers that don't know Hadoop's default file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


class ScratchDirectory:
    """A new, randomly named directory, created under the shared scratch directory by default.

    It contains only files written by this run, so it is the only place where a job may delete files.
    """

    def __init__(self, spark: SparkSession, prefix: str, parent: str | None = None):
        self._spark = spark
        self.path = (
            f"{parent}/{prefix}-{uuid.uuid4().hex}"
            if parent
            else new_scratch_path(spark, prefix)
        )
        create(spark, self.path)

    def remove(self, path: str) -> None:
        """Recursively delete this directory or a path inside it. Raise ``ValueError`` for any other path."""
        if not f"{qualify_path(self._spark, path)}/".startswith(
            f"{qualify_path(self._spark, self.path)}/"
        ):
            raise ValueError(f"{path} was not made by this run")
        fs, hadoop_path = _get_fs_and_path(self._spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def working_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary directory under the shared scratch directory and delete it on exit."""
    scratch_dir = ScratchDirectory(spark, prefix)
    try:
        yield scratch_dir.path
    finally:
        scratch_dir.remove(scratch_dir.path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to fetch them in one Py4J call instead of three per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(child.rpartition("/")[2] for child in listing.split("\0") if child)


def partitions(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """Map each unescaped partition value to its ``column=value`` directory directly under ``path``."""
    partition_paths = {}
    for name in list_dir(spark, path):
        key, _, value = name.partition("=")
        if key == column:
            partition_paths[
                "" if value == _EMPTY_PARTITION_VALUE else unquote(value)
            ] = f"{path}/{name}"
    return partition_paths


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a directory of incoming Parquet files as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a job's output with an explicit schema. Return an empty DataFrame if the path doesn't exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_empty_df(spark, schema)
    )
