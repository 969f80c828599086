"""Streaming jobs that ingest uploads into the typed tables and deduplicate resent pings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from beaconframe.catalog import fields
from beaconframe.catalog.tables import PING_TABLES, PingTable
from beaconframe.functions.crypto import PartnerKey
from beaconframe.jobs import folder_job
from beaconframe.runtime import new_scratch_path
from beaconframe.sources import folders
from beaconframe.sources.inputs import UPLOAD_SCHEMA, read_key, read_uploads
from beaconframe.streaming.job import StreamJob, create_append_writer
from beaconframe.streaming.replay import (
    assign_unordered_batches,
    assign_batches_by_stored_at,
    replay,
)

DOCUMENT_KEY = ["document_id", "doc_type", "app_name"]


class PingTableFeed(StreamJob):
    """Append each ping exactly once to its table's submission day partition, however late it arrives.

    The tables share the daily job's schema and partitioning but need a separate base path: Spark reads
    a streaming sink through its metadata log and would ignore files from other writers.
    """

    name = "ping_tables"

    def __init__(self, spark: SparkSession, base: str, key: PartnerKey):
        super().__init__(spark, base)
        self.key = key

    def writers(self, uploads: DataFrame) -> dict[str, DataStreamWriter]:
        def create_writer(table: PingTable) -> DataStreamWriter:
            target = table.stored(self.spark, self.base)
            if target.days() and not target.is_fed_by_stream():
                raise ValueError(
                    f"{target.path} holds loaded days; give the stream another base"
                )
            # Rebalance to avoid small files: otherwise every task writes a file for every day in a backlog.
            df = table.convert(uploads, self.key).hint("rebalance", table.day_column)
            return create_append_writer(df, target.path).partitionBy(table.day_column)

        return {table.name: create_writer(table) for table in PING_TABLES}

    def read(self) -> DataFrame:
        """Return one row per stored ping across all ping tables."""

        def read_common_columns(table: PingTable) -> DataFrame:
            partner_id = (
                F.col("partner_client_id")
                if fields.PARTNER_ID in table.columns
                else F.lit(None)
            )
            return (
                table.stored(self.spark, self.base)
                .read()
                .select(
                    F.lit(table.kind.name).alias("kind"),
                    F.col(table.day_column).alias("submission"),
                    F.col(table.sender_column).alias("sender"),
                    "event",
                    partner_id.cast("string").alias("partner_client_id"),
                )
            )

        return reduce(DataFrame.unionByName, map(read_common_columns, PING_TABLES))


class UniquePings(StreamJob):
    """Deduplicate uploads, emitting each document in the micro-batch where it first appears.

    Duplicates can arrive arbitrarily late, so there is no watermark and keys stay in state indefinitely.
    """

    name = "unique_pings"

    def writers(self, uploads: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "documents": create_append_writer(
                uploads.dropDuplicates(DOCUMENT_KEY), self.path
            )
        }

    def read(self) -> DataFrame:
        return folders.read_parquet(self.spark, self.path, UPLOAD_SCHEMA)


@folder_job
def stream_daily_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream uploads into the three ping tables and return all ingested pings."""
    job = PingTableFeed(
        spark, new_scratch_path(spark, "stream"), read_key(spark, data_dir)
    )
    uploads = read_uploads(spark, data_dir)
    return replay(job, uploads, assign_batches_by_stored_at(uploads))


@folder_job
def stream_unique_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pings as they arrive and return the unique documents."""
    job = UniquePings(spark, new_scratch_path(spark, "stream"))
    documents = replay(job, read_uploads(spark, data_dir), assign_unordered_batches())
    return documents.select(*DOCUMENT_KEY, "submission_date", "stored_at")
