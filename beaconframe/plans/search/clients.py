"""Per-client partner search box usage joined with browser usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.functions.usage import hours
from beaconframe.jobs import folder_job
from beaconframe.operators.skew import Lookup
from beaconframe.plans.identity.links import resolve_id_owners, build_partner_links
from beaconframe.plans.profile.sessions import SESSION_COLUMNS, usage_aggregates
from beaconframe.plans.search.uses import box_uses
from beaconframe.runtime import materialize
from beaconframe.sources.inputs import (
    read_export_cells,
    read_key,
    read_summary,
    read_uploads,
)

_BOX_COUNT_COLUMNS = ("box_uses", "box_searches", "autocompleted")


def join_daily_box_and_browser_usage(
    interactions: DataFrame, id_owners: DataFrame, summary: DataFrame
) -> DataFrame:
    """Return one row per linked client and day with search box activity; unmatched browser metrics are null."""
    id_owners = materialize(id_owners)
    daily_box_usage = (
        interactions.filter(F.isnotnull("date"))
        .groupBy("partner_client_id", "date")
        .agg(
            F.count("*").alias("box_uses"),
            F.count_if("is_search").alias("box_searches"),
            F.count_if("autocompleted").alias("autocompleted"),
        )
        .join(id_owners, "partner_client_id")
        .groupBy("client_id", "date")
        .agg(*(F.sum(name).alias(name) for name in _BOX_COUNT_COLUMNS))
    )
    client_lookup = Lookup(id_owners.select("client_id").distinct(), "client_id")
    sessions = client_lookup.join(summary.select(*SESSION_COLUMNS), "left_semi")
    daily_browser_usage = sessions.groupBy(
        "client_id", F.col("submission_date").alias("date")
    ).agg(*usage_aggregates())
    return daily_box_usage.join(
        daily_browser_usage, ["client_id", "date"], "left"
    ).select(
        "client_id",
        "date",
        *_BOX_COUNT_COLUMNS,
        hours(F.col("seconds")).alias("session_hours"),
        F.col("searches").alias("browser_searches"),
    )


@folder_job
def profile_search_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Join the partner export to telemetry, resolving each shared partner ID to a single client."""
    id_owners = resolve_id_owners(
        build_partner_links(read_uploads(spark, folder), read_key(spark, folder))
    )
    return join_daily_box_and_browser_usage(
        box_uses(read_export_cells(spark, folder)),
        id_owners,
        read_summary(spark, folder),
    )
