"""Adjustments for self-selection bias in experiment enrollment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.jobs import folder_job
from beaconframe.operators.fixed_effects import fit_two_way_fixed_effects
from beaconframe.operators.raking import raking_weights
from beaconframe.plans.models.habits import CATEGORICAL_FEATURES
from beaconframe.plans.profile.enrollment import (
    get_enrolled_clients,
    participants,
    extract_search_events,
)
from beaconframe.plans.profile.sessions import (
    dated_sessions,
    log_usage_columns,
    usage_aggregates,
)
from beaconframe.runtime import create_local_df
from beaconframe.sources.inputs import read_summary, read_uploads


def compute_population_weights(
    summary: DataFrame, enrolled: DataFrame, iterations: int = 25
) -> DataFrame:
    """Compute raking weights that match enrolled clients to the population's channel, OS and country marginals."""
    clients = (
        summary.filter(F.isnotnull("client_id"))
        .groupBy("client_id")
        .agg(
            *(
                F.min(column).alias(name)
                for name, column in CATEGORICAL_FEATURES.items()
            )
        )
        .join(enrolled, "client_id", "left")
    )
    return raking_weights(
        clients, "enrolled", list(CATEGORICAL_FEATURES), iterations
    ).drop("enrolled")


def estimate_enrollment_effects(summary: DataFrame, first_uses: DataFrame) -> DataFrame:
    """Estimate the change in daily log hours and log searches from first use, with client and day fixed effects."""
    outcomes = log_usage_columns()
    sessions = dated_sessions(summary).withColumn("day", F.unix_date("day"))
    panel = (
        sessions.groupBy("client_id", "day")
        .agg(*usage_aggregates())
        .join(first_uses, "client_id", "left")
        .select(
            "client_id",
            "day",
            F.coalesce(F.col("day") >= F.unix_date("first_use"), F.lit(False)).alias(
                "treated"
            ),
            *(column.alias(name) for name, column in outcomes.items()),
        )
    )
    fit = fit_two_way_fixed_effects(
        panel, "client_id", "day", "treated", list(outcomes)
    )
    return create_local_df(
        summary.sparkSession,
        [
            (outcome, effect, fit.observations, fit.treated_observations)
            for outcome, effect in fit.effects.items()
        ],
        "outcome string, effect double, observations bigint, treated_observations bigint",
    )


@folder_job
def participant_raking_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Weight enrolled clients to be representative of the full client population."""
    return compute_population_weights(
        read_summary(spark, folder),
        get_enrolled_clients(extract_search_events(read_uploads(spark, folder))),
    )


@folder_job
def usage_effect_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effect of enrollment on daily hours and searches with a two-way fixed-effects regression."""
    return estimate_enrollment_effects(
        read_summary(spark, folder),
        participants(extract_search_events(read_uploads(spark, folder))),
    )
