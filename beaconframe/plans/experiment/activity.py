"""Ping-based reports on add-on version adoption, sessions, experiment overlap and co-installed add-ons."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconframe.catalog import fields, labels
from beaconframe.catalog.kinds import EXPERIMENT, SEARCH_KINDS, select_client_pings
from beaconframe.functions.shares import share_of_group_total
from beaconframe.jobs import folder_job
from beaconframe.operators.conversion import read_json_fields
from beaconframe.operators.skew import HotKeys, Lookup, salted_join
from beaconframe.runtime import HOT_KEY_ROWS, materialize
from beaconframe.sources.inputs import read_uploads


def compute_version_adoption(uploads: DataFrame) -> DataFrame:
    """Count total and first-time clients per day and version, using each client's last stored ping that day."""
    last_version = F.max(F.struct("stored_at", "partner_version"))["partner_version"]
    first_day = F.min("submission_date").over(
        Window.partitionBy("client_id", "partner_version")
    )
    return (
        select_client_pings(uploads, SEARCH_KINDS, [fields.PARTNER_VERSION])
        .filter(F.isnotnull("partner_version"))
        .groupBy("client_id", "submission_date")
        .agg(last_version.alias("partner_version"))
        .withColumn("is_first", F.col("submission_date") == first_day)
        .groupBy("submission_date", "partner_version")
        .agg(
            F.count("*").alias("client_count"),
            F.count_if("is_first").alias("first_time_clients"),
        )
        .withColumn("share", share_of_group_total("client_count", "submission_date"))
    )


def aggregate_browser_sessions(uploads: DataFrame) -> DataFrame:
    """Aggregate experiment pings to one row per client and browser session, across submission dates."""
    columns = [
        fields.SESSION_ID,
        fields.SUBSESSION_ID,
        fields.CREATED,
        fields.CONTENT_SEARCH,
    ]
    return (
        select_client_pings(uploads, [EXPERIMENT], columns)
        .filter(F.isnotnull("session_id"))
        .groupBy("client_id", "session_id")
        .agg(
            F.count("*").alias("ping_count"),
            F.count_distinct("subsession_id").alias("subsessions"),
            F.min("created").alias("started_at"),
            F.max("created").alias("ended_at"),
            F.count_if(F.col("event") == labels.ENGINE_VISITED).alias("engine_visits"),
            F.count_if(F.col("event") == labels.RESULT_VISITED).alias("result_visits"),
            F.sort_array(F.collect_set("content_search_engine")).alias("engines"),
        )
    )


def compute_experiment_overlap(uploads: DataFrame) -> DataFrame:
    """Count shared clients, overall and on the same day, for each pair of overlapping experiments.

    Pings are first aggregated to one row per client and test. The self-join is salted, so a client
    that reports a very large number of tests is still distributed across tasks.
    """
    pings = read_json_fields(
        uploads.filter(EXPERIMENT.filed_here()), [fields.CLIENT_ID, fields.TEST]
    )
    memberships = materialize(
        pings.select("client_id", "test", "submission_date")
        .dropna()
        .distinct()
        .groupBy("client_id", F.col("test").alias("test_a"))
        .agg(F.collect_list("submission_date").alias("days_a"))
    )
    client_counts = memberships.groupBy("test_a").agg(F.count("*").alias("clients_a"))
    hot_clients = HotKeys.find(
        memberships, "client_id", math.isqrt(HOT_KEY_ROWS.of(uploads.sparkSession))
    )
    shared_clients = F.col("shared_clients")
    return (
        salted_join(
            memberships,
            memberships.toDF("client_id", "test_b", "days_b"),
            "client_id",
            hot=hot_clients,
        )
        .filter(F.col("test_a") < F.col("test_b"))
        .groupBy("test_a", "test_b")
        .agg(
            F.count("*").alias("shared_clients"),
            F.count_if(F.arrays_overlap("days_a", "days_b")).alias("same_day_clients"),
        )
        .join(client_counts, "test_a")
        .join(client_counts.toDF("test_b", "clients_b"), "test_b")
        .select(
            "test_a",
            "test_b",
            "clients_a",
            "clients_b",
            "shared_clients",
            "same_day_clients",
        )
        .withColumn(
            "jaccard",
            shared_clients / (F.col("clients_a") + F.col("clients_b") - shared_clients),
        )
    )


def compute_uninstall_lift(uploads: DataFrame) -> DataFrame:
    """Compute lift per co-installed add-on: its users' experiment uninstall rate divided by the overall rate."""
    client_addons = materialize(
        select_client_pings(uploads, [EXPERIMENT], [fields.ADDON_IDS])
        .select("client_id", "event", F.explode_outer("addon_ids").alias("addon_id"))
        .groupBy("client_id", "addon_id")
        .agg(
            F.bool_or(F.col("event") == labels.PARTNER_UNINSTALLED).alias(
                "saw_uninstall"
            )
        )
    )
    clients = Lookup(
        client_addons.groupBy("client_id").agg(
            F.bool_or("saw_uninstall").alias("uninstaller")
        ),
        "client_id",
    )
    baseline_rate = clients.rows.agg(F.avg(F.col("uninstaller").cast("int"))).scalar()
    return (
        clients.join(client_addons.filter(F.col("addon_id") != fields.PARTNER_ADDON))
        .groupBy("addon_id")
        .agg(
            F.count("*").alias("client_count"),
            F.count_if("uninstaller").alias("uninstallers"),
        )
        .withColumn(
            "lift",
            F.try_divide(F.col("uninstallers") / F.col("client_count"), baseline_rate),
        )
    )


@folder_job
def addon_version_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Report how quickly active clients adopt each version of the add-on."""
    return compute_version_adoption(read_uploads(spark, folder))


@folder_job
def experiment_session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report each browser session's time range, subsession count and search page visits."""
    return aggregate_browser_sessions(read_uploads(spark, folder))


@folder_job
def experiment_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many clients are in several experiments at once, which confounds the results."""
    return compute_experiment_overlap(read_uploads(spark, folder))


@folder_job
def other_addon_uninstalls(spark: SparkSession, folder: str) -> DataFrame:
    """Report experiment uninstall lift per co-installed add-on; a high lift suggests a conflict."""
    return compute_uninstall_lift(read_uploads(spark, folder))
