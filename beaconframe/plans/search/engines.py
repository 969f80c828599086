"""Reports on search engine share, default engines and default engine switches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconframe.catalog import fields
from beaconframe.catalog.kinds import EXPERIMENT, select_client_pings
from beaconframe.functions.days import is_valid_day, parse_day
from beaconframe.functions.shares import share_of_group_total
from beaconframe.jobs import folder_job
from beaconframe.plans.profile.enrollment import participants, extract_search_events
from beaconframe.plans.profile.sessions import (
    BASELINE_DAYS,
    dated_sessions,
    aggregate_searches_by_engine,
)
from beaconframe.sources.inputs import read_summary, read_uploads


def rank_top_engines(summary: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` engines per day and source, with each one's share of that source's searches.

    Group totals use a separate aggregation so that the ranking is the only window function. Spark
    can then apply the top-N limit in each task before the shuffle, regardless of engine cardinality.
    """
    sessions = summary.filter(is_valid_day("submission_date")).withColumnRenamed(
        "submission_date", "date"
    )
    engine_totals = aggregate_searches_by_engine(sessions, ["date"]).withColumn(
        "group", F.struct("date", "source")
    )
    rank_window = Window.partitionBy("group").orderBy(
        F.desc("searches"), F.asc_nulls_last("engine")
    )
    top_engines = engine_totals.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    group_totals = engine_totals.groupBy("group").agg(
        F.sum("searches").alias("all_searches")
    )
    share = (F.col("searches") / F.col("all_searches")).alias("share")
    return top_engines.join(group_totals, "group").select(
        "date", "source", "place", "engine", "searches", share
    )


def get_daily_default_engines(summary: DataFrame) -> DataFrame:
    """Return the latest stored default ``engine`` per client and ``day``, breaking ties by ascending name."""
    latest_engine = F.min(
        F.struct(-F.unix_micros("stored_at"), "default_search_engine")
    )["default_search_engine"]
    sessions_with_default = dated_sessions(summary).filter(
        F.isnotnull("default_search_engine")
    )
    return sessions_with_default.groupBy("client_id", "day").agg(
        latest_engine.alias("engine")
    )


def count_default_engine_switches(
    summary: DataFrame, first_use_dates: DataFrame
) -> DataFrame:
    """Count default engine changes between each client's successive observed days, by old and new engine."""
    client_window = Window.partitionBy("client_id").orderBy("day")
    in_post_enrollment_period = F.datediff("day", "first_use").between(
        0, BASELINE_DAYS - 1
    )
    return (
        get_daily_default_engines(summary)
        .withColumn("from_engine", F.lag("engine").over(client_window))
        .filter(F.col("engine") != F.col("from_engine"))
        .join(first_use_dates, "client_id", "left")
        .groupBy("from_engine", F.col("engine").alias("to_engine"))
        .agg(
            F.count("*").alias("switches"),
            F.count_distinct("client_id").alias("client_count"),
            F.count_if(in_post_enrollment_period).alias("after_enrollment"),
        )
    )


def count_visits_by_default_engine(
    uploads: DataFrame, summary: DataFrame, max_age_days: int = 14
) -> DataFrame:
    """Count search page visits by visited engine and last known default (null if older than ``max_age_days``).

    This is an as-of join: both sides are aggregated per client and day, unioned, and ordered with
    defaults first within each day, so the latest default can be forward-filled onto each visit.
    """
    visits = (
        select_client_pings(uploads, [EXPERIMENT], [fields.CONTENT_SEARCH])
        .select(
            "client_id",
            parse_day("submission_date").alias("day"),
            "content_search_engine",
        )
        .dropna()
        .groupBy("client_id", "day", "content_search_engine")
        .agg(F.count("*").alias("pings"))
    )
    client_window = Window.partitionBy("client_id").orderBy(
        "day", F.asc_nulls_last("engine")
    )
    observed_default = F.when(F.isnotnull("engine"), F.struct("day", "engine"))
    last_default = F.last(observed_default, ignorenulls=True).over(
        client_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    recent_default = F.when(
        F.datediff("day", "known.day") <= max_age_days, F.col("known.engine")
    )
    return (
        visits.unionByName(get_daily_default_engines(summary), allowMissingColumns=True)
        .withColumn("known", last_default)
        .filter(F.isnotnull("pings"))
        .groupBy(recent_default.alias("search_default"), "content_search_engine")
        .agg(
            F.sum("pings").alias("ping_count"),
            F.count_distinct("client_id").alias("client_count"),
        )
        .withColumn("share", share_of_group_total("ping_count", "search_default"))
    )


@folder_job
def search_engine_share(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top five search engines per day and search source."""
    return rank_top_engines(read_summary(spark, folder))


@folder_job
def default_engine_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Count default engine switches, overall and within each participant's first two weeks."""
    return count_default_engine_switches(
        read_summary(spark, folder),
        participants(extract_search_events(read_uploads(spark, folder))),
    )


@folder_job
def content_search_vs_default(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the search pages that clients visit with their default search engine."""
    return count_visits_by_default_engine(
        read_uploads(spark, folder), read_summary(spark, folder)
    )
