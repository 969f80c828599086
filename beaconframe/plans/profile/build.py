"""Build the profile table, which joins browser usage and add-on events by client and day."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog import fields
from beaconframe.catalog.tables import ADDON_TABLE, EXPERIMENT_TABLE
from beaconframe.functions.crypto import PartnerKey
from beaconframe.functions.usage import total
from beaconframe.jobs import folder_job
from beaconframe.operators.skew import Lookup
from beaconframe.plans.loads.daily import SAMPLE_DAY, load_tables, without_file_limits
from beaconframe.plans.profile.enrollment import (
    participants,
    extract_search_events,
    read_stored_search_events,
)
from beaconframe.plans.profile.events import EVENT_COUNTERS, count_pairs_by_client_day
from beaconframe.plans.profile.sessions import (
    BASELINE_DAYS,
    CLIENT_DAY_KEY,
    SESSION_COLUMNS,
    select_recent_sessions,
    aggregate_searches_by_engine,
    filter_sessions_around_first_use,
    get_partitioned_summary,
    aggregate_usage_by_client_day,
)
from beaconframe.runtime import as_struct, materialize, new_scratch_path
from beaconframe.sinks.tables import NO_FILE_LIMIT, FullRefreshTable, table_path
from beaconframe.sources.inputs import read_key, read_summary, read_uploads

PROFILE_NAME = "partner_profile_daily"
PROFILE_SCHEMA = """
    client_id string, partner_client_id string, date string, has_partner boolean,
    partner_version string, channel string, os string, is_default_browser boolean,
    session_hours double, search_default string,
    search_counts map<struct<engine: string, source: string>, bigint>,
    partner_enabled bigint, partner_disabled bigint, test_enabled bigint, test_disabled bigint,
    test_installed bigint, test_uninstalled bigint
"""


@dataclass(frozen=True)
class ProfileRules:
    """Profile settings: the usage window around first use (None means unbounded) and the event each counter tracks."""

    days_before: int | None = BASELINE_DAYS
    days_after: int | None = None
    counters: Mapping[str, str] = field(default_factory=EVENT_COUNTERS.copy)


DEFAULT_RULES = ProfileRules()


def get_profile_table(spark: SparkSession, base: str) -> FullRefreshTable:
    return FullRefreshTable(
        spark, table_path(base, PROFILE_NAME), as_struct(PROFILE_SCHEMA)
    )


def extract_profile_events(uploads: DataFrame, key: PartnerKey | None) -> DataFrame:
    """Extract the profile's events from raw uploads, parsing them only once. Partner IDs are null without a key."""
    addon_fields = [fields.HAS_ADDON, fields.PARTNER_VERSION]
    if key is None:
        events = materialize(extract_search_events(uploads, addon_fields))
        return events.withColumn("partner_client_id", F.lit(None).cast("string"))
    return materialize(
        extract_search_events(uploads, [*addon_fields, fields.PARTNER_ID], key)
    )


def build_profile_usage(
    events: DataFrame, sessions: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate daily usage per participant, with searches as a map from (engine, source) to count."""
    first_uses = Lookup(
        participants(events).select("client_id", "first_use"), "client_id"
    )
    joined = filter_sessions_around_first_use(
        sessions, first_uses, rules.days_before, rules.days_after
    )
    # Materialize so the summary is joined once and both aggregations read only the small participant subset.
    participant_sessions = materialize(joined.select(*SESSION_COLUMNS))
    entries = F.collect_list(F.struct(F.struct("engine", "source"), "searches"))
    search_maps = (
        aggregate_searches_by_engine(participant_sessions, CLIENT_DAY_KEY)
        .groupBy(CLIENT_DAY_KEY)
        .agg(F.map_from_entries(F.sort_array(entries)).alias("search_counts"))
    )
    return aggregate_usage_by_client_day(participant_sessions).join(
        search_maps, CLIENT_DAY_KEY, "left"
    )


def join_usage_and_pairs(usage: DataFrame, pairs: DataFrame) -> DataFrame:
    """Full outer join usage and pair counts on client and day. Both inputs are already partitioned by the join key."""
    schema = as_struct(PROFILE_SCHEMA)
    empty_search_map = F.create_map().cast(schema["search_counts"].dataType)
    return (
        usage.join(pairs, CLIENT_DAY_KEY, "full")
        .withColumn("search_counts", F.coalesce("search_counts", empty_search_map))
        .withColumnsRenamed({"submission_date": "date", "has_addon": "has_partner"})
        .select(schema.names)
    )


def build_profile(
    events: DataFrame, sessions: DataFrame, rules: ProfileRules = DEFAULT_RULES
) -> DataFrame:
    return join_usage_and_pairs(
        build_profile_usage(events, sessions, rules),
        count_pairs_by_client_day(events, rules.counters),
    )


def run_profile(
    summary: DataFrame,
    base: str,
    save: bool = True,
    max_files: int | None = 1,
    rules: ProfileRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the profile from the ping tables under ``base`` and, if ``save`` is set, overwrite the stored profile."""
    spark = summary.sparkSession
    profile = build_profile(
        read_stored_search_events(spark, base), select_recent_sessions(summary), rules
    )
    if not save:
        return profile
    profile_table = get_profile_table(spark, base)
    profile_table.replace(profile, max_files)
    return profile_table.read()


def with_searches_as_list(profile: DataFrame) -> DataFrame:
    """Convert the search map to a sorted array, since few tools support maps with struct keys."""
    entries = F.expr(
        "transform(map_entries(search_counts), e -> struct(e.key.engine, e.key.source, e.value AS count))"
    )
    return profile.withColumn("search_counts", F.sort_array(entries))


def reconcile_counts(events: DataFrame, sessions: DataFrame, day: str) -> DataFrame:
    """Count the rows of each stage. The two join inputs' rows minus ``profile_rows`` must equal ``matched_days``."""
    usage = build_profile_usage(events, sessions)
    pairs = count_pairs_by_client_day(events)
    is_matched = F.isnotnull("session_hours") & F.isnotnull("partner_enabled")
    stage_counts = [
        pairs.filter(F.col("submission_date") == day).agg(
            F.sum("pairs").alias("pairs_on_day")
        ),
        pairs.agg(F.count("*").alias("experiment_days")),
        # Count a column that the join also needs, so both can reuse the same aggregation.
        usage.selectExpr(
            "count(session_hours) AS summary_days",
            "count(DISTINCT client_id) AS summary_clients",
        ),
        join_usage_and_pairs(usage, pairs).agg(
            F.count("*").alias("profile_rows"),
            F.count_if(is_matched).alias("matched_days"),
        ),
    ]
    all_counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), stage_counts
    )
    return all_counts.select([total(name).alias(name) for name in all_counts.columns])


@folder_job
def profile_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Load both ping tables, build and store the profile from them, and return it."""
    uploads = read_uploads(spark, folder)
    key = read_key(spark, folder)
    base = new_scratch_path(spark, "profile")
    load_tables(
        without_file_limits([ADDON_TABLE, EXPERIMENT_TABLE]), uploads, base, key
    )
    return with_searches_as_list(
        run_profile(read_summary(spark, folder), base, max_files=NO_FILE_LIMIT)
    )


@folder_job
def profile_one_day_trial(
    spark: SparkSession, folder: str, day: str = SAMPLE_DAY
) -> DataFrame:
    """Build the profile from a single daily partition of the summary without saving it, as a cheap dry run."""
    events = extract_profile_events(
        read_uploads(spark, folder), read_key(spark, folder)
    )
    return with_searches_as_list(
        build_profile(events, get_partitioned_summary(spark, folder).read_day(day))
    )


@folder_job
def profile_count_checks(
    spark: SparkSession, folder: str, day: str = SAMPLE_DAY
) -> DataFrame:
    """Return row counts for each profile stage, to verify that the final join neither drops nor adds rows."""
    events = extract_profile_events(read_uploads(spark, folder), key=None)
    return reconcile_counts(
        events, select_recent_sessions(read_summary(spark, folder)), day
    )
