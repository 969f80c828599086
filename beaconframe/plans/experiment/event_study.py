"""Event study of the add-on's effect by day since first use, with pre-treatment days as a pre-trend check.

Enrollment is staggered, so a pooled regression would also compare late adopters with early ones,
which biases the estimate if the effect varies over time. Instead, each first-use cohort is
compared with non-users only, and the cohort effects are then averaged (Callaway and Sant'Anna,
"Difference-in-Differences with Multiple Time Periods", 2021).
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconframe.jobs import folder_job
from beaconframe.plans.profile.enrollment import (
    aggregate_enrollment_by_client,
    extract_search_events,
)
from beaconframe.plans.profile.sessions import (
    BASELINE_DAYS,
    dated_sessions,
    log_usage_columns,
    usage_aggregates,
)
from beaconframe.runtime import materialize
from beaconframe.sources.inputs import read_summary, read_uploads

# Number of fixed client groups used for leave-one-group-out jackknife standard errors.
JACKKNIFE_GROUPS = 20
_FULL_SAMPLE_GROUP = -1


def estimate_effects_by_relative_day(
    summary: DataFrame,
    events: DataFrame,
    days_before: int = BASELINE_DAYS,
    days_after: int = 2 * BASELINE_DAYS,
) -> DataFrame:
    """Return the participant count, ``effect`` and standard error per outcome and ``relative_day``.

    The outcomes are log hours and log searches, both zero on a client's inactive days. A cohort's effect
    is its difference from non-users on that day, minus its mean difference before first use. Day 0
    is always an outlier, because enrolling requires using the browser.
    """
    outcomes = list(log_usage_columns())
    outcome_sums, cohort_sizes = _aggregate_cohort_totals(summary, events)
    is_control = F.isnull("first_use")
    control_means = (
        outcome_sums.filter(is_control)
        .join(cohort_sizes.filter(is_control).select("left_out", "clients"), "left_out")
        .select(
            "left_out",
            "day",
            *(
                (F.col(name) / F.col("clients")).alias(f"usual_{name}")
                for name in outcomes
            ),
        )
    )

    relative_day = F.col("relative_day")
    clients = F.col("clients")
    control_diffs = {
        name: F.coalesce(name, F.lit(0)) / clients - F.col(f"usual_{name}")
        for name in outcomes
    }
    cohort_window = Window.partitionBy("left_out", "first_use", "outcome")
    effect = F.col("gap") - F.avg(F.when(relative_day < 0, F.col("gap"))).over(
        cohort_window
    )
    estimates = (
        cohort_sizes.filter(~is_control)
        .withColumn(
            "relative_day",
            F.explode(F.sequence(F.lit(-days_before), F.lit(days_after - 1))),
        )
        .withColumn("day", F.date_add("first_use", relative_day))
        .join(control_means, ["left_out", "day"])
        .join(outcome_sums, ["left_out", "first_use", "day"], "left")
        .withColumns(control_diffs)
        .unpivot(
            ["left_out", "first_use", "relative_day", "clients"],
            outcomes,
            "outcome",
            "gap",
        )
        .withColumn("effect", effect)
        .filter(F.isnotnull("effect"))
        .groupBy("outcome", "relative_day", "left_out")
        .agg(
            F.sum(clients).alias("participants"),
            (F.sum(clients * F.col("effect")) / F.sum(clients)).alias("effect"),
        )
    )

    is_full_sample = F.col("left_out") == _FULL_SAMPLE_GROUP
    replicate_variance = F.var_pop(F.when(~is_full_sample, F.col("effect")))
    return estimates.groupBy("outcome", "relative_day").agg(
        *(
            F.max(F.when(is_full_sample, F.col(name))).alias(name)
            for name in ("participants", "effect")
        ),
        F.sqrt((JACKKNIFE_GROUPS - 1) * replicate_variance).alias("standard_error"),
    )


def _aggregate_cohort_totals(
    summary: DataFrame, events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return outcome sums per cohort and day, and cohort sizes. Non-users have a null ``first_use``.

    Both are computed per jackknife replicate (``left_out``). Row counts scale with days, not clients.
    """
    sessions = dated_sessions(summary)
    members = materialize(
        sessions.select("client_id")
        .distinct()
        .join(aggregate_enrollment_by_client(events), "client_id", "left")
        .filter(F.isnull("enrolled") | F.isnotnull("first_use"))
        .select(
            "client_id",
            "first_use",
            (F.crc32("client_id") % JACKKNIFE_GROUPS).alias("own_group"),
        )
    )
    client_days = (
        sessions.groupBy("client_id", "day")
        .agg(*usage_aggregates())
        .join(members, "client_id")
    )

    def sum_by_replicate(df: DataFrame, keys: list[str], measures: dict) -> DataFrame:
        group_sums = df.groupBy("own_group", *keys).agg(
            *(F.sum(expr).alias(name) for name, expr in measures.items())
        )
        return materialize(
            group_sums.withColumn(
                "left_out",
                F.explode(
                    F.sequence(F.lit(_FULL_SAMPLE_GROUP), F.lit(JACKKNIFE_GROUPS - 1))
                ),
            )
            .filter("left_out != own_group")
            .groupBy("left_out", *keys)
            .agg(*(F.sum(name).alias(name) for name in measures))
        )

    return sum_by_replicate(
        client_days, ["first_use", "day"], log_usage_columns()
    ), sum_by_replicate(members, ["first_use"], {"clients": F.lit(1)})


@folder_job
def usage_event_study(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily effects on usage to show whether they persist and whether there are pre-trends."""
    return estimate_effects_by_relative_day(
        read_summary(spark, folder), extract_search_events(read_uploads(spark, folder))
    )
