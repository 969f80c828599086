"""Container-tab usage reports: daily activity, feature usage and transitions between containers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconframe.catalog import fields, labels
from beaconframe.catalog.kinds import CONTAINER, select_pings
from beaconframe.functions.days import MICROS_PER_MINUTE
from beaconframe.functions.shares import share_of_group_total
from beaconframe.jobs import folder_job
from beaconframe.operators.timeline import Timeline
from beaconframe.runtime import materialize
from beaconframe.sources.inputs import read_uploads

# Inactivity timeout: a longer gap ends the activity session.
MAX_INACTIVITY_MINUTES = 30

# Maps each daily maximum column to its source counter.
_DAILY_MAX_COLUMNS = {
    "max_containers": "totalContainersCount",
    "max_container_tabs": "totalContainerTabsCount",
    "max_other_tabs": "totalNonContainerTabsCount",
}


def aggregate_daily_user_activity(uploads: DataFrame) -> DataFrame:
    """Return activity counts and maximum counter values per user and submission date."""
    columns = [
        fields.CONTAINER_USER,
        fields.CONTAINER_ID,
        *map(fields.container_field, _DAILY_MAX_COLUMNS.values()),
    ]
    first_day = F.min("submission_date").over(Window.partitionBy("uuid"))
    return (
        select_pings(uploads, [CONTAINER], columns)
        .filter(F.isnotnull("uuid"))
        .groupBy("uuid", "submission_date")
        .agg(
            F.count("*").alias("ping_count"),
            F.count_if(F.col("event") == labels.OPEN_TAB).alias("tabs_opened"),
            F.count_distinct("userContextId").alias("containers_used"),
            *(
                F.max(counter).alias(name)
                for name, counter in _DAILY_MAX_COLUMNS.items()
            ),
        )
        .withColumn("is_first_day", F.col("submission_date") == first_day)
    )


def summarize_feature_usage(uploads: DataFrame) -> DataFrame:
    """Count pings, users and returning users (seen on multiple days) per event and event source."""
    by_user = materialize(
        select_pings(
            uploads,
            [CONTAINER],
            [fields.CONTAINER_USER, fields.EVENT_SOURCE.named("event_source")],
        )
        .groupBy("event", "event_source", "uuid")
        .agg(
            F.count("*").alias("pings"),
            (F.min("submission_date") < F.max("submission_date")).alias("came_back"),
        )
    )
    total_users = by_user.agg(F.count_distinct("uuid")).scalar()
    return (
        by_user.groupBy("event", "event_source")
        .agg(
            F.sum("pings").alias("ping_count"),
            F.count("uuid").alias("user_count"),
            F.count_if(F.isnotnull("uuid") & F.col("came_back")).alias(
                "returning_users"
            ),
        )
        .withColumn("reach", F.try_divide("user_count", total_users))
    )


def count_container_transitions(uploads: DataFrame) -> DataFrame:
    """Count container transitions between a user's consecutive tab opens within the inactivity timeout."""
    columns = [
        fields.CONTAINER_USER,
        fields.CREATED,
        fields.CONTAINER_ID.named("container"),
    ]
    tab_opens = select_pings(
        uploads, [CONTAINER.only(labels.OPEN_TAB)], columns
    ).select("uuid", "created", "container")
    timeline = Timeline.of(
        tab_opens.dropna().distinct(), "uuid", ["created", "container"]
    )
    gap_micros = F.unix_micros("created") - F.unix_micros("previous.created")
    return (
        timeline.greatest_before("previous", F.struct("created", "container"))
        .events()
        .filter(gap_micros <= MAX_INACTIVITY_MINUTES * MICROS_PER_MINUTE)
        .groupBy(
            F.col("previous.container").alias("from_container"),
            F.col("container").alias("to_container"),
        )
        .agg(F.count("*").alias("moves"), F.count_distinct("uuid").alias("user_count"))
        .withColumn("share", share_of_group_total("moves", "from_container"))
    )


@folder_job
def container_user_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily activity per user, the container experiment's equivalent of the profile table."""
    return aggregate_daily_user_activity(read_uploads(spark, folder))


@folder_job
def container_feature_use(spark: SparkSession, folder: str) -> DataFrame:
    """Report usage and share of users for each container feature and event source."""
    return summarize_feature_usage(read_uploads(spark, folder))


@folder_job
def container_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Report how users switch between containers when opening tabs."""
    return count_container_transitions(read_uploads(spark, folder))
