"""Base classes for streaming jobs: query startup, checkpoint recovery and idempotent sinks."""

from abc import ABC, abstractmethod
from contextlib import ExitStack
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from beaconframe.runtime import session_settings
from beaconframe.sinks.keyed import KeyedTable
from beaconframe.sinks.tables import table_path
from beaconframe.sources.folders import stream_parquet
from beaconframe.sources.inputs import UPLOAD_SCHEMA

STREAM_SETTINGS = {
    # Keep state on executor disks instead of the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    # Tracking the state row count would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
    # Merge sessions before the shuffle so a high-volume user's pings aren't all merged in one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True,
    # No job's result depends on the watermark advancing, so state eviction can wait for the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": False,
}


class StreamJob(ABC):
    """One or more streaming queries whose output tables and checkpoints are stored under ``base``."""

    name: ClassVar[str]

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def follow(self, input_dir: str) -> list[DataFrame]:
        """Return the input streams for files arriving in ``input_dir``. Defaults to Parquet uploads."""
        return [stream_parquet(self.spark, input_dir, UPLOAD_SCHEMA)]

    @abstractmethod
    def writers(self, *input_streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the configured stream writers, not yet started, keyed by output name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result of all batches processed so far."""

    @property
    def path(self) -> str:
        return table_path(self.base, self.name)

    def progress_path(self, output_name: str) -> str:
        return f"{self.base}/stream_progress/{self.name}/{output_name}"

    def start(
        self, *input_streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the queries, with ``every`` as the trigger interval or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        queries = []
        with session_settings(
            self.spark, STREAM_SETTINGS
        ), ExitStack() as cleanup_on_error:
            for output_name, writer in self.writers(*input_streams).items():
                queries.append(
                    writer.trigger(**trigger).start(
                        checkpointLocation=self.progress_path(output_name)
                    )
                )
                cleanup_on_error.callback(queries[-1].stop)
            cleanup_on_error.pop_all()
        return queries

    def catch_up(self, *input_streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(*input_streams)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


class KeyedStreamJob(StreamJob):
    """A streaming job that upserts each micro-batch into a single keyed table."""

    schema: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.path, self.schema, self.keys)

    def read(self) -> DataFrame:
        return self.table.read()

    def store(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert a batch's changed rows, unless a previous attempt already committed them."""
        if not self.table.upsert(f"batch-{batch_id}", updates):
            # Force evaluation with a no-op write: Spark only commits a batch's state when its rows are consumed.
            updates.write.format("noop").mode("overwrite").save()

    def upserting(self, aggregated: DataFrame) -> DataStreamWriter:
        return aggregated.writeStream.outputMode("update").foreachBatch(self.store)


def create_append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Create a Parquet file sink writer. The sink's commit log hides duplicate files from retried batches."""
    return df.writeStream.format("parquet").option("path", path)
