"""The raw ping store: JSON Lines files partitioned by doc type, submission date and application."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.runtime import as_struct, create_empty_df
from beaconframe.sources import folders
from beaconframe.sources.inputs import UPLOAD_SCHEMA

PARTITION_COLUMNS = ("doc_type", "submission_date", "app_name")

# Spark's default JSON timestamp format only has millisecond precision.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class PingStore:
    """Stores one upload per line with its body as a string, so malformed bodies are preserved verbatim."""

    spark: SparkSession
    path: str

    def append(self, uploads: DataFrame) -> None:
        """Append uploads. Rebalancing writes one file per small partition and splits large partitions."""
        writer = uploads.hint("rebalance", *PARTITION_COLUMNS).write.mode("append")
        writer.options(**_JSON_OPTIONS).partitionBy(*PARTITION_COLUMNS).json(self.path)

    def fetch(
        self,
        doc_type: str | None = None,
        day: str | None = None,
        app_name: str | None = None,
    ) -> DataFrame:
        """Read uploads that exactly match the partition filters. An omitted filter matches all values.

        Only matching directories are traversed. Filtering a read of the whole store would prune the
        same files, but only after listing all of them.
        """
        folders.require_path(self.spark, self.path, "ping store")
        paths = [self.path]
        for column, filter_value in zip(PARTITION_COLUMNS, (doc_type, day, app_name)):
            paths = [
                child
                for parent in paths
                for value, child in folders.partitions(
                    self.spark, parent, column
                ).items()
                if filter_value in (None, value)
            ]
        if not paths:
            return create_empty_df(self.spark, UPLOAD_SCHEMA)
        reader = self.spark.read.schema(UPLOAD_SCHEMA).options(
            **_JSON_OPTIONS, basePath=self.path
        )
        partition_values = {
            name: F.coalesce(name, F.lit("")) for name in PARTITION_COLUMNS
        }
        return (
            reader.json(paths)
            .withColumns(partition_values)
            .select(as_struct(UPLOAD_SCHEMA).names)
        )
