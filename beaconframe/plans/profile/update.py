"""Incrementally update the stored profile by recomputing only clients with new rows."""

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.jobs import folder_job
from beaconframe.operators.skew import Lookup
from beaconframe.plans.profile.build import (
    PROFILE_NAME,
    PROFILE_SCHEMA,
    build_profile,
    extract_profile_events,
)
from beaconframe.plans.profile.enrollment import (
    extract_search_events,
    read_stored_search_events,
)
from beaconframe.plans.profile.sessions import select_recent_sessions
from beaconframe.runtime import new_scratch_path
from beaconframe.sinks.keyed import KeyedTable
from beaconframe.sinks.tables import table_path
from beaconframe.sources.inputs import read_key, read_summary, read_uploads

PROFILE_KEY = ["client_id", "date"]
FIRST_BUILD_AT = datetime(2017, 2, 12, tzinfo=timezone.utc)


def get_keyed_profile_table(spark: SparkSession, base_path: str) -> KeyedTable:
    """Return version 2 of the profile table, which holds the same rows but supports upserts by key."""
    return KeyedTable(
        spark,
        table_path(base_path, PROFILE_NAME, version=2),
        PROFILE_SCHEMA,
        tuple(PROFILE_KEY),
    )


def upsert_affected_clients(
    table: KeyedTable,
    batch_label: str,
    events: DataFrame,
    summary: DataFrame,
    deltas: Sequence[DataFrame],
) -> None:
    """Recompute and upsert the clients in ``deltas`` from their full ``events`` and ``summary`` history.

    Whole clients are recomputed rather than single days: one new ping can shift a client's first use,
    which can add or remove any number of its earlier days. Only changed rows are written.
    """
    if table.has(batch_label):
        return
    clients = reduce(DataFrame.union, (df.select("client_id") for df in deltas))
    affected_clients = Lookup(clients.dropna().distinct(), "client_id")
    # Summary rows enter the profile only through their client's events, so one filter covers both.
    rebuilt = build_profile(
        affected_clients.join(events, "left_semi"), select_recent_sessions(summary)
    )

    # Spark can't compare maps, so compare their entries, which are stored in order.
    row_values = F.struct(
        *rebuilt.drop(*PROFILE_KEY, "search_counts").columns,
        F.map_entries("search_counts"),
    )
    existing = table.read(only=affected_clients).select(
        *PROFILE_KEY, row_values.alias("old")
    )
    joined = rebuilt.withColumn("stays", F.lit(True)).join(
        existing, PROFILE_KEY, "full"
    )
    is_deleted = F.isnull("stays")
    table.upsert(
        batch_label,
        joined.filter(is_deleted | ~row_values.eqNullSafe(F.col("old"))),
        deleted=is_deleted,
    )


def update_profile(
    uploads: DataFrame,
    summary: DataFrame,
    base_path: str,
    since: datetime | None = None,
) -> DataFrame:
    """Merge rows stored at or after ``since`` (all rows by default) and return the updated profile.

    Run this after the loads: history is read from the stored ping tables, and only new uploads are parsed.
    """
    spark = summary.sparkSession
    table = get_keyed_profile_table(spark, base_path)
    events = read_stored_search_events(spark, base_path)
    if since is None:
        deltas = [events, table.read()]
    else:
        is_new = F.col("stored_at") >= F.lit(since)
        deltas = [extract_search_events(uploads.filter(is_new)), summary.filter(is_new)]
    upsert_affected_clients(
        table, f"update-{uuid.uuid4().hex}", events, summary, deltas
    )
    return table.read()


@folder_job
def profile_daily_upsert(
    spark: SparkSession, folder: str, first_build_at: datetime = FIRST_BUILD_AT
) -> DataFrame:
    """Build the profile as of ``first_build_at``, upsert later data, replay that batch, and flag new client-days."""
    events = extract_profile_events(
        read_uploads(spark, folder), read_key(spark, folder)
    )
    summary = read_summary(spark, folder)
    is_new = F.col("stored_at") >= F.lit(first_build_at)

    table = get_keyed_profile_table(spark, new_scratch_path(spark, "profile"))
    table.upsert(
        "first-build",
        build_profile(
            events.filter(~is_new), select_recent_sessions(summary.filter(~is_new))
        ),
    )
    initial_keys = table.read().select(*PROFILE_KEY, F.lit(False).alias("is_new"))
    for _ in range(2):
        upsert_affected_clients(
            table,
            "later-arrivals",
            events,
            summary,
            [events.filter(is_new), summary.filter(is_new)],
        )

    searches = F.aggregate(
        F.map_values("search_counts"), F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return (
        table.read()
        .join(initial_keys, PROFILE_KEY, "left")
        .select(
            *PROFILE_KEY,
            "session_hours",
            "is_default_browser",
            searches.alias("searches"),
            "test_installed",
            "test_uninstalled",
            F.coalesce("is_new", F.lit(True)).alias("is_new"),
        )
    )
