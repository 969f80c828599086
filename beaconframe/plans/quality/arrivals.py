"""Audits of upload routing, submission delays and daily volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconframe.catalog import fields
from beaconframe.catalog.kinds import (
    ADDON,
    ALL_KINDS,
    BROWSER,
    EXPERIMENT,
    EXPERIMENT_DOC_TYPES,
    classify_pings,
    select_pings,
)
from beaconframe.functions.days import format_day, parse_day, utc_date
from beaconframe.functions.shares import share_of_group_total
from beaconframe.jobs import folder_job
from beaconframe.operators.conversion import read_json_fields
from beaconframe.sources.inputs import read_uploads

BASELINE_WINDOW_DAYS = 7
ANOMALY_FACTOR = 2


def count_routing_outcomes(uploads: DataFrame) -> DataFrame:
    """Count daily uploads routed to each table or dropped by each filter, applying filters in order."""
    outcome = (
        F.when(F.col("app_name") != BROWSER, "other_app")
        .when(~F.col("doc_type").isin(*EXPERIMENT_DOC_TYPES), "other_doc_type")
        .when(~F.col("readable"), "unreadable")
        .when(F.isnotnull("kind"), F.col("kind"))
        .when(ADDON.filed_here() & (F.col("test") == ADDON.test), "other_object")
        .when(
            EXPERIMENT.filed_here() & (F.col("test") == EXPERIMENT.test), "null_event"
        )
        .otherwise("other_test")
    )
    return (
        classify_pings(uploads, ALL_KINDS)
        .groupBy("submission_date", outcome.alias("outcome"))
        .agg(F.count("*").alias("ping_count"))
        .withColumn("share", share_of_group_total("ping_count", "submission_date"))
    )


def summarize_submission_delays(uploads: DataFrame) -> DataFrame:
    """Count parseable pings by doc type, channel and delay bucket (calendar days from creation to submission)."""
    pings = read_json_fields(
        uploads, [fields.CLIENT_ID, fields.CHANNEL, fields.CREATED]
    ).filter("readable")
    delay = F.col("delay")
    delay_class = (
        F.when(delay.isNull(), "unknown")
        .when(delay < 0, "future")
        .when(delay == 0, "same_day")
        .when(delay == 1, "next_day")
        .when(delay <= 7, "within_week")
        .otherwise("older")
    )
    return (
        pings.withColumn(
            "delay", F.datediff(parse_day("submission_date"), utc_date("created"))
        )
        .groupBy("doc_type", "channel", delay_class.alias("delay_class"))
        .agg(
            F.count("*").alias("ping_count"),
            F.count_distinct("client_id").alias("client_count"),
        )
        .withColumn("share", share_of_group_total("ping_count", "doc_type", "channel"))
    )


def get_observed_period(uploads: DataFrame) -> DataFrame:
    """Return the range of valid submission dates as a single row with ``first_day`` and ``last_day``."""
    days = (
        uploads.select("submission_date")
        .distinct()
        .select(parse_day("submission_date").alias("day"))
    )
    return days.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def detect_volume_anomalies(uploads: DataFrame) -> DataFrame:
    """Compare daily ping counts per kind with the previous week's median, including days with no pings."""
    calendar = (
        get_observed_period(uploads)
        .select(
            F.explode(
                F.sequence(F.unix_date("first_day"), F.unix_date("last_day"))
            ).alias("day")
        )
        .select(
            F.explode(F.lit([kind.name for kind in ALL_KINDS])).alias("kind"),
            format_day(F.date_from_unix_date("day")).alias("date"),
        )
    )
    daily_counts = (
        select_pings(uploads, ALL_KINDS)
        .groupBy("kind", F.col("submission_date").alias("date"))
        .agg(F.count("*").alias("ping_count"))
    )
    count = F.col("ping_count")
    week = F.col("week")
    baseline = F.col("baseline")
    baseline_window = (
        Window.partitionBy("kind")
        .orderBy("date")
        .rowsBetween(-BASELINE_WINDOW_DAYS, -1)
    )
    status = (
        F.when(count * ANOMALY_FACTOR < baseline, "low")
        .when(count > baseline * ANOMALY_FACTOR, "high")
        .when(baseline.isNotNull(), "normal")
    )
    return (
        calendar.join(daily_counts, ["kind", "date"], "left")
        .fillna({"ping_count": 0})
        .withColumn("week", F.sort_array(F.collect_list(count).over(baseline_window)))
        .withColumn(
            "baseline",
            F.when(
                F.size(week) == BASELINE_WINDOW_DAYS,
                F.get(week, BASELINE_WINDOW_DAYS // 2),
            ),
        )
        .select("kind", "date", "ping_count", "baseline", status.alias("status"))
    )


@folder_job
def ping_routing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Account for every upload by its destination daily table or the filter that drops it."""
    return count_routing_outcomes(read_uploads(spark, folder))


@folder_job
def submission_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report ping submission delays, which indicate when a day's events are complete."""
    return summarize_submission_delays(read_uploads(spark, folder))


@folder_job
def daily_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days on which a table received less than half or more than twice its baseline row count."""
    return detect_volume_anomalies(read_uploads(spark, folder))
