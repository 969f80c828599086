"""Participant lifecycle metrics: enrollment funnel, cohort retention and time to uninstall."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconframe.catalog import fields, labels
from beaconframe.catalog.kinds import ADDON, EXPERIMENT, select_client_pings
from beaconframe.functions.days import format_day, week_start, parse_day, utc_date
from beaconframe.jobs import folder_job
from beaconframe.operators.timeline import Timeline
from beaconframe.plans.profile.enrollment import participants, extract_search_events
from beaconframe.plans.quality.arrivals import get_observed_period
from beaconframe.sources.inputs import read_uploads

# The ordered funnel steps after enabling the experiment, mapped to their events.
FUNNEL_STEPS = {
    "installed": labels.PARTNER_INSTALLED,
    "activated": labels.PARTNER_ENABLED,
    "visited": labels.RESULT_VISITED,
}


def build_funnel(uploads: DataFrame) -> DataFrame:
    """Count the clients that reach each funnel step, by start day, with no limit on the conversion window.

    An event completes its step only if an earlier event, by client time, completed the previous step.
    Timestamp ties are broken by step, so simultaneous events count as being in order.
    """
    kinds = [ADDON.only(labels.ENABLED), EXPERIMENT.only(*FUNNEL_STEPS.values())]
    step = F.array_position(F.lit(list(FUNNEL_STEPS.values())), F.col("event"))
    step_events = select_client_pings(uploads, kinds, [fields.CREATED]).select(
        "client_id", "created", step.alias("step")
    )

    timeline = Timeline.of(
        step_events.dropna().distinct(), "client_id", ["created", "step"]
    )
    is_start = reached = F.col("step") == 0
    step_flags = []
    for step_number, name in enumerate(FUNNEL_STEPS, start=1):
        timeline = timeline.greatest_before(f"before_{name}", reached)
        reached = (F.col("step") == step_number) & F.col(f"before_{name}")
        step_flags.append(F.bool_or(reached).alias(name))

    return (
        timeline.events()
        .groupBy("client_id")
        .agg(F.min(F.when(is_start, F.col("created"))).alias("start"), *step_flags)
        .filter(F.isnotnull("start"))
        .groupBy(format_day(utc_date("start")).alias("start_day"))
        .agg(
            F.count("*").alias("started"),
            *(F.count_if(name).alias(name) for name in FUNNEL_STEPS),
        )
    )


def _collect_dates_where(condition: Column) -> Column:
    """Aggregate the valid dates of matching experiment pings into a set, bounded in size by the number of days."""
    return F.collect_set(
        F.when(EXPERIMENT.matches() & condition, parse_day("submission_date"))
    )


def retention(events: DataFrame) -> DataFrame:
    """Count the participants per weekly cohort that send an experiment ping in each week since their first use."""
    cohort_week = format_day(week_start(F.col("first_use"))).alias("cohort_week")
    active_weeks = F.transform(
        "active_days", lambda day: F.floor(F.datediff(day, "first_use") / 7).cast("int")
    )
    # Add a null week for every participant to compute the cohort size in the same pass.
    week_number = F.explode(F.array_append(F.array_distinct(active_weeks), None)).alias(
        "week_number"
    )
    cohort_size = F.max("retained").over(Window.partitionBy("cohort_week"))
    return (
        participants(events, _collect_dates_where(F.lit(True)).alias("active_days"))
        .select(cohort_week, week_number)
        .groupBy("cohort_week", "week_number")
        .agg(F.count("*").alias("retained"))
        .select(
            "cohort_week", "week_number", cohort_size.alias("cohort_size"), "retained"
        )
        .filter("week_number >= 0")
        .withColumn("retention", F.col("retained") / F.col("cohort_size"))
    )


def compute_participant_outcomes(uploads: DataFrame) -> DataFrame:
    """Return each participant's ``days_to_uninstall`` (null if none) and ``days_observed`` since first use."""
    uninstall_days = _collect_dates_where(
        F.col("event") == labels.PARTNER_UNINSTALLED
    ).alias("uninstall_days")
    uninstall_date = F.array_min(
        F.filter("uninstall_days", lambda day: day >= F.col("first_use"))
    )
    last_day = get_observed_period(uploads).select("last_day").scalar()
    return participants(extract_search_events(uploads), uninstall_days).select(
        "client_id",
        "first_use",
        F.datediff(uninstall_date, "first_use").alias("days_to_uninstall"),
        F.greatest(F.datediff(last_day, "first_use"), F.lit(0)).alias("days_observed"),
    )


def estimate_survival_curve(outcomes: DataFrame) -> DataFrame:
    """Estimate the add-on's Kaplan-Meier survival curve. The unpartitioned windows process one row per duration."""
    uninstalled = F.isnotnull("days_to_uninstall")
    duration_counts = outcomes.groupBy(
        F.coalesce("days_to_uninstall", "days_observed").alias("duration_days")
    ).agg(
        F.count_if(uninstalled).alias("uninstalls"),
        F.count_if(~uninstalled).alias("censored"),
    )
    at_risk = F.sum(F.col("uninstalls") + F.col("censored")).over(
        Window.orderBy(F.desc("duration_days"))
    )
    survival = F.product(1 - F.col("uninstalls") / F.col("at_risk")).over(
        Window.orderBy("duration_days")
    )
    risk_table = duration_counts.select(
        "duration_days", at_risk.alias("at_risk"), "uninstalls", "censored"
    )
    return risk_table.withColumn("survival", survival)


@folder_job
def enrollment_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the clients that enable the experiment and then install, activate and use the add-on."""
    return build_funnel(read_uploads(spark, folder))


@folder_job
def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each weekly cohort that still sends experiment pings in later weeks."""
    return retention(extract_search_events(read_uploads(spark, folder)))


@folder_job
def uninstall_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate time to uninstall, right-censoring participants who still have the add-on when the data ends."""
    return estimate_survival_curve(
        compute_participant_outcomes(read_uploads(spark, folder))
    )
