"""Track when each client had the experiment enabled or disabled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog import fields, labels
from beaconframe.catalog.kinds import ADDON, select_client_pings
from beaconframe.functions.usage import hours, row_searches, duration_seconds, total
from beaconframe.jobs import folder_job
from beaconframe.operators.as_of import totals_as_of
from beaconframe.operators.conversion import ColumnSpec
from beaconframe.operators.timeline import Timeline
from beaconframe.sources.inputs import read_summary, read_uploads

NO_STATE = "none"


def get_toggle_pings(
    uploads: DataFrame, columns: Sequence[ColumnSpec] = ()
) -> DataFrame:
    """Return the add-on pings that have a client id and enable or disable the experiment."""
    return select_client_pings(
        uploads, [ADDON.only(labels.ENABLED, labels.DISABLED)], columns
    )


def _resolve_states_by_time(toggles: DataFrame, time_column: str) -> DataFrame:
    """Return one ``state`` per client and timestamp. Disabled takes precedence if both events share a timestamp."""
    state = F.when(
        F.bool_or(F.col("event") == labels.DISABLED), labels.DISABLED
    ).otherwise(labels.ENABLED)
    return (
        toggles.filter(F.isnotnull(time_column))
        .groupBy("client_id", time_column)
        .agg(state.alias("state"))
    )


def build_state_intervals(uploads: DataFrame) -> DataFrame:
    """Merge each client's consecutive equal states into client-time intervals, each ending when the next starts."""
    states = _resolve_states_by_time(
        get_toggle_pings(uploads, [fields.CREATED]), "created"
    )
    is_state_change = F.col("state") != F.col("previous.state")
    return (
        Timeline.of(states, "client_id", ["created"])
        .greatest_before("previous", F.struct("created", "state"))
        .least_after("ended_at", F.when(is_state_change, F.col("created")))
        .events()
        .groupBy("client_id", "state", "ended_at")
        .agg(F.min("created").alias("started_at"), F.count("*").alias("reports"))
        .select("client_id", "state", "started_at", "ended_at", "reports")
    )


def aggregate_usage_by_state(uploads: DataFrame, summary: DataFrame) -> DataFrame:
    """Aggregate usage by ``submission_date_s3`` and the client's state as of each summary row's ``stored_at``."""
    measures = {
        "subsessions": F.lit(1),
        "seconds": duration_seconds(),
        "searches": row_searches(),
    }
    client_totals = totals_as_of(
        summary.filter(F.isnotnull("client_id")).withColumns(measures),
        _resolve_states_by_time(get_toggle_pings(uploads), "stored_at"),
        key="client_id",
        time="stored_at",
        value="state",
        by=["submission_date_s3"],
        sums=list(measures),
    )
    return client_totals.groupBy(
        "submission_date_s3", F.coalesce("state", F.lit(NO_STATE)).alias("state")
    ).agg(
        F.sum("subsessions").alias("subsessions"),
        F.count("*").alias("client_count"),
        hours(total("seconds")).alias("session_hours"),
        F.sum("searches").alias("searches"),
    )


@folder_job
def addon_state_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals in which each client had the experiment enabled or disabled."""
    return build_state_intervals(read_uploads(spark, folder))


@folder_job
def usage_by_addon_state(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily browser usage by the last known experiment state."""
    return aggregate_usage_by_state(
        read_uploads(spark, folder), read_summary(spark, folder)
    )
