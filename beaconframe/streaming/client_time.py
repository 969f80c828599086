"""Streaming aggregations over client event time: hourly counts and session windows.

Client clocks can be off by years, so only on-time pings (created in the 24 hours before they were
stored) advance the watermark. As long as uploads arrive in ``stored_at`` order, no on-time ping
arrives behind the watermark.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from beaconframe.catalog import fields, labels
from beaconframe.catalog.kinds import CONTAINER, EXPERIMENT, select_pings
from beaconframe.functions.days import MICROS_PER_HOUR
from beaconframe.functions.text import is_one_of
from beaconframe.jobs import folder_job
from beaconframe.plans.containers.activity import MAX_INACTIVITY_MINUTES
from beaconframe.runtime import new_scratch_path
from beaconframe.sinks.tables import table_path
from beaconframe.sources import folders
from beaconframe.sources.inputs import UPLOAD_SCHEMA, read_uploads
from beaconframe.streaming.job import KeyedStreamJob, StreamJob, create_append_writer
from beaconframe.streaming.replay import assign_batches_by_stored_at, replay

MAX_DELAY_HOURS = 24
# Spark finalizes windows that end exactly at the watermark, so add a one-second margin.
_WATERMARK_DELAY = f"{MAX_DELAY_HOURS} hours 1 second"


def _delay_micros() -> Column:
    return F.unix_micros("stored_at") - F.unix_micros("created")


def timestamp_rejection_reason() -> Column:
    """Return the reason a ping's ``created`` timestamp is rejected, or null if the ping is on time."""
    delay = _delay_micros()
    is_late = delay > MAX_DELAY_HOURS * MICROS_PER_HOUR
    return (
        F.when(delay.isNull(), "undated")
        .when(delay < 0, "future")
        .when(is_late, "late")
    )


def _watermark_timely_pings(pings: DataFrame, *columns: str) -> DataFrame:
    on_time_pings = pings.filter(timestamp_rejection_reason().isNull()).select(
        "created", *columns
    )
    return on_time_pings.withWatermark("created", _WATERMARK_DELAY)


class EventWindows(KeyedStreamJob):
    """Count on-time experiment pings per hour and event, and quarantine the rest with a rejection reason."""

    name = "event_windows"
    schema = (
        "window_start timestamp, event string, ping_count bigint, max_delay_ms bigint"
    )
    keys = ("window_start", "event")

    def writers(self, uploads: DataFrame) -> dict[str, DataStreamWriter]:
        pings = select_pings(uploads, [EXPERIMENT], [fields.CREATED])
        hourly_counts = (
            _watermark_timely_pings(pings, "event", "stored_at")
            .groupBy(F.window("created", "1 hour"), "event")
            .agg(
                F.count("*").alias("ping_count"),
                F.floor(F.max(_delay_micros()) / 1000).alias("max_delay_ms"),
            )
            .withColumn("window_start", F.col("window.start"))
        )
        rejected = pings.select(
            *uploads.columns, timestamp_rejection_reason().alias("reason")
        ).filter(F.isnotnull("reason"))
        return {
            "hours": self.upserting(hourly_counts),
            "untimely": create_append_writer(rejected, self._untimely_path),
        }

    def read_untimely(self) -> DataFrame:
        return folders.read_parquet(
            self.spark, self._untimely_path, f"{UPLOAD_SCHEMA}, reason string"
        )

    @property
    def _untimely_path(self) -> str:
        return table_path(self.base, "untimely_events")


class ContainerSessions(StreamJob):
    """Sessionize container pings per user. A session is written once the watermark closes its window."""

    name = "container_sessions"
    _SCHEMA = "uuid string, started_at timestamp, ended_at timestamp, ping_count bigint, tabs_opened bigint"

    def writers(self, uploads: DataFrame) -> dict[str, DataStreamWriter]:
        pings = select_pings(
            uploads, [CONTAINER], [fields.CONTAINER_USER, fields.CREATED]
        ).filter(F.isnotnull("uuid"))
        open_tab_flag = is_one_of(F.col("event"), labels.OPEN_TAB).cast("int")
        sessions = (
            _watermark_timely_pings(pings, "uuid", "event")
            .groupBy(
                "uuid", F.session_window("created", f"{MAX_INACTIVITY_MINUTES} minutes")
            )
            .agg(
                F.max("created").alias("max"),
                F.count("*").alias("count"),
                F.sum(open_tab_flag).alias("sum"),
            )
        )
        return {"sessions": create_append_writer(self._as_rows(sessions), self.path)}

    def read(self) -> DataFrame:
        """Read closed sessions from the sink and open sessions from the state store. Call only between runs."""
        closed = folders.read_parquet(self.spark, self.path, self._SCHEMA)
        checkpoint = self.progress_path("sessions")
        if not folders.list_dir(self.spark, f"{checkpoint}/commits"):
            return closed
        return closed.unionByName(
            self._as_rows(
                self.spark.read.format("statestore").load(checkpoint).select("value.*")
            )
        )

    @staticmethod
    def _as_rows(sessions: DataFrame) -> DataFrame:
        """Project to the output schema. Input aggregates are named after their functions to match the state store."""
        return sessions.select(
            "uuid",
            F.col("session_window.start").alias("started_at"),
            F.col("max").alias("ended_at"),
            F.col("count").alias("ping_count"),
            F.col("sum").alias("tabs_opened"),
        )


@folder_job
def stream_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count experiment events in hourly windows of client event time."""
    uploads = read_uploads(spark, data_dir)
    return replay(
        EventWindows(spark, new_scratch_path(spark, "stream")),
        uploads,
        assign_batches_by_stored_at(uploads),
    )


@folder_job
def stream_container_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group container events into sessions per user as they arrive."""
    uploads = read_uploads(spark, data_dir)
    return replay(
        ContainerSessions(spark, new_scratch_path(spark, "stream")),
        uploads,
        assign_batches_by_stored_at(uploads),
    )
