"""Experiment event counts per client-day, both standalone and paired with same-day add-on pings.

A day with k add-on pings and m experiment pings has k * m pairs. Pair counts are computed by
multiplying the two counts, because materializing the pairs would be quadratic in a client's ping count.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog import fields, labels
from beaconframe.catalog.kinds import (
    ADDON,
    EXPERIMENT,
    SEARCH_KINDS,
    select_client_pings,
)
from beaconframe.jobs import folder_job
from beaconframe.operators.skew import Lookup
from beaconframe.plans.profile.sessions import CLIENT_DAY_KEY
from beaconframe.runtime import materialize
from beaconframe.sources.inputs import read_key, read_uploads

# Maps each counter column to the experiment event it counts.
EVENT_COUNTERS = {
    "partner_enabled": labels.ENABLED,
    "partner_disabled": labels.DISABLED,
    "test_enabled": labels.PARTNER_ENABLED,
    "test_disabled": labels.PARTNER_DISABLED,
    "test_installed": labels.PARTNER_INSTALLED,
    "test_uninstalled": labels.PARTNER_UNINSTALLED,
}


def count_events_by_client_day(
    events: DataFrame, counters: Mapping[str, str] = EVENT_COUNTERS, *aggregates: Column
) -> DataFrame:
    """Count events for each client-day that has an experiment ping, counting each ping once."""
    is_experiment = EXPERIMENT.matches()
    event = F.col("event")
    daily_counts = events.groupBy(CLIENT_DAY_KEY).agg(
        *(
            F.count_if(is_experiment & (event == label)).alias(name)
            for name, label in counters.items()
        ),
        F.count_if(is_experiment & ~event.isin(list(counters.values()))).alias(
            "other_events"
        ),
        F.count_if(ADDON.matches()).alias("addon_pings"),
        F.count_if(is_experiment).alias("experiment_pings"),
        *aggregates,
    )
    return daily_counts.filter("experiment_pings > 0")


def count_pairs_by_client_day(
    events: DataFrame, counters: Mapping[str, str] = EVENT_COUNTERS
) -> DataFrame:
    """Count pairs for each client-day that has both ping kinds, keeping one representative pair's attributes."""
    daily_counts = count_events_by_client_day(
        events,
        counters,
        F.max(F.when(ADDON.matches(), F.struct("has_addon", "partner_version"))).alias(
            "addon"
        ),
        F.max(F.when(EXPERIMENT.matches(), F.col("partner_client_id"))).alias(
            "partner_client_id"
        ),
    )
    addon_pings = F.col("addon_pings")
    return daily_counts.filter(addon_pings > 0).select(
        *CLIENT_DAY_KEY,
        "partner_client_id",
        "addon.*",
        (F.col("experiment_pings") * addon_pings).alias("pairs"),
        *((F.col(name) * addon_pings).alias(name) for name in counters),
    )


def count_pair_combinations(events: DataFrame) -> DataFrame:
    """Count pairs per client-day for each distinct combination of add-on state and experiment event."""
    state = F.when(ADDON.matches(), F.struct("partner_version", "has_addon"))
    action = F.when(
        EXPERIMENT.matches(),
        F.struct("partner_client_id", "event", "content_search_engine"),
    )
    ping_counts = materialize(
        events.groupBy(
            F.struct(*CLIENT_DAY_KEY).alias("client_day"),
            state.alias("state"),
            action.alias("action"),
        ).count()
    )
    states = ping_counts.filter(F.isnotnull("state")).select(
        "client_day", "state", F.col("count").alias("addon_pings")
    )
    actions = ping_counts.filter(F.isnotnull("action")).drop("state")
    return (
        Lookup(states, "client_day")
        .join(actions)
        .select(
            "client_day.*",
            "action.partner_client_id",
            "state.*",
            "action.event",
            "action.content_search_engine",
            (F.col("addon_pings") * F.col("count")).alias("pairs"),
        )
    )


@folder_job
def experiment_client_day(
    spark: SparkSession, folder: str, counters: Mapping[str, str] = EVENT_COUNTERS
) -> DataFrame:
    """Count experiment events by label per client-day, without the fan-out caused by pairing."""
    daily_counts = count_events_by_client_day(
        select_client_pings(read_uploads(spark, folder), SEARCH_KINDS), counters
    )
    return daily_counts.drop("experiment_pings").withColumnRenamed(
        "submission_date", "date"
    )


@folder_job
def experiment_event_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Join experiment events to the add-on state and version for the same client and day."""
    columns = [
        fields.PARTNER_VERSION,
        fields.HAS_ADDON,
        fields.PARTNER_ID,
        fields.CONTENT_SEARCH,
    ]
    return count_pair_combinations(
        select_client_pings(
            read_uploads(spark, folder), SEARCH_KINDS, columns, read_key(spark, folder)
        )
    )
