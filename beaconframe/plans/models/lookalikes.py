"""Estimate the add-on's effect by 1:1 propensity score matching of participants to non-users.

Where high-propensity participants outnumber comparable controls, the last pairs are poorly matched.
All pairs are reported, but only ``close`` pairs, whose ``distance`` is within the caliper, are used in
the balance check and the estimate. Distance and caliper are in standard deviations of the propensity
logit, so their meaning does not depend on the enrollment rate.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconframe.functions.days import format_day
from beaconframe.functions.usage import total
from beaconframe.jobs import folder_job
from beaconframe.operators.classifier import with_probability
from beaconframe.operators.matching import with_pair_ids
from beaconframe.plans.experiment.effects import compute_pre_post_usage
from beaconframe.plans.models.habits import (
    USAGE_FEATURES,
    CATEGORICAL_FEATURES,
    filter_pre_launch,
    with_client_features,
)
from beaconframe.plans.profile.enrollment import (
    aggregate_enrollment_by_client,
    extract_search_events,
)
from beaconframe.runtime import materialize
from beaconframe.sources.inputs import read_summary, read_uploads

CALIPER = 0.2
_MIN_PROBABILITY = 1e-300
_OUTCOMES = ("hours", "searches")


def match_by_propensity(
    summary: DataFrame, events: DataFrame, caliper: float = CALIPER
) -> DataFrame:
    """Return participants and non-users with pre-launch features, ``propensity``, ``match``, ``distance`` and ``close``.

    Non-users are clients in the summary that sent neither ping type. A matched control inherits its
    participant's ``first_use``, so both are later measured over the same calendar days.
    """
    candidates = (
        summary.select("client_id")
        .dropna()
        .distinct()
        .join(aggregate_enrollment_by_client(events), "client_id", "full")
        .filter(F.isnull("enrolled") | F.isnotnull("first_use"))
        .select("client_id", "first_use", F.isnotnull("first_use").alias("participant"))
    )
    clients = materialize(with_client_features(candidates, filter_pre_launch(summary)))
    scored = with_probability(
        clients,
        "propensity",
        training=clients,
        outcome="participant",
        numeric=USAGE_FEATURES,
        categorical=list(CATEGORICAL_FEATURES),
    )
    p_treated, p_control = (
        F.greatest(F.expr(expr), F.lit(_MIN_PROBABILITY))
        for expr in ("propensity", "1 - propensity")
    )
    scored = materialize(
        scored.withColumn("logit", F.log(p_treated) - F.log(p_control))
    )
    logit_stddev = scored.agg(F.stddev_pop("logit")).first()[0] or 1.0
    paired = with_pair_ids(scored, "client_id", "participant", "logit")

    # Give each unmatched client its own window partition to avoid skew on the null pair ID.
    pair_window = Window.partitionBy(
        "pair", F.when(F.isnull("pair"), F.col("client_id"))
    ).orderBy("participant")
    client_struct = F.struct("client_id", "propensity", "logit", "first_use")
    matched = paired.withColumn(
        "match",
        F.coalesce(
            F.lag(client_struct).over(pair_window),
            F.lead(client_struct).over(pair_window),
        ),
    )
    distance = F.abs(F.col("logit") - F.col("match.logit")) / logit_stddev
    flagged = matched.withColumns(
        {"distance": distance, "close": F.coalesce(distance <= caliper, F.lit(False))}
    )
    return materialize(
        flagged.withColumn("first_use", F.coalesce("first_use", "match.first_use"))
    )


def compute_covariate_balance(clients: DataFrame) -> DataFrame:
    """Compute standardized mean differences ``before`` and ``after`` matching, per numeric covariate and category level.

    An absolute value below 0.1 is commonly considered balanced. Both use the pre-matching pooled standard deviation.
    """
    is_participant = F.col("participant")
    within_caliper = F.col("close")
    groups = [
        is_participant,
        ~is_participant,
        is_participant & within_caliper,
        ~is_participant & within_caliper,
    ]
    group_sizes = clients.agg(*map(F.count_if, groups)).collect()[0]

    def compute_group_means(value: Column) -> list[Column]:
        return [
            F.try_divide(total(F.when(group, value)), F.lit(size))
            for group, size in zip(groups, group_sizes)
        ]

    def build_covariate(name: Column, value: Column) -> Column:
        return F.struct(name.alias("covariate"), value.alias("value"))

    covariates = [
        build_covariate(F.lit(name), F.col(name))
        for name in ("propensity", *USAGE_FEATURES)
    ]
    covariates += [
        build_covariate(F.concat_ws("=", F.lit(name), name), F.lit(1.0))
        for name in CATEGORICAL_FEATURES
    ]
    means = compute_group_means(F.col("value"))
    mean_squares = compute_group_means(F.col("value") ** 2)
    pooled_variance = (
        mean_squares[0] - means[0] ** 2 + mean_squares[1] - means[1] ** 2
    ) / 2
    pooled_stddev = F.when(pooled_variance > 1e-12, F.sqrt(pooled_variance))
    return (
        clients.select("participant", "close", F.inline(F.array(covariates)))
        .groupBy("covariate")
        .agg(
            ((means[0] - means[1]) / pooled_stddev).alias("before"),
            ((means[2] - means[3]) / pooled_stddev).alias("after"),
        )
    )


def compute_pair_differences(clients: DataFrame, summary: DataFrame) -> DataFrame:
    """Return one row per participant with its matched control and their difference-in-differences in usage."""
    cohort = clients.filter(F.isnotnull("first_use")).drop(
        *USAGE_FEATURES, *CATEGORICAL_FEATURES
    )
    deltas = {
        name: F.col(f"{name}_after") - F.col(f"{name}_before") for name in _OUTCOMES
    }
    usage_deltas = materialize(
        compute_pre_post_usage(summary, cohort).withColumns(deltas)
    )
    controls = usage_deltas.filter("NOT participant").select(
        "pair", F.struct(*_OUTCOMES).alias("control")
    )
    return (
        usage_deltas.filter("participant")
        .join(controls, "pair", "left")
        .select(
            "client_id",
            F.col("match.client_id").alias("control_id"),
            format_day(F.col("first_use")).alias("min_date"),
            "propensity",
            F.col("match.propensity").alias("control_propensity"),
            "distance",
            "close",
            *(
                (F.col(name) - F.col(f"control.{name}")).alias(f"{name}_difference")
                for name in _OUTCOMES
            ),
        )
    )


def estimate_matched_effects(pairs: DataFrame) -> DataFrame:
    """Return one row of mean differences and standard errors for two-week hours and searches, over ``close`` pairs."""
    aggregates = []
    for name in _OUTCOMES:
        difference = F.col(f"{name}_difference")
        aggregates.append(F.avg(difference).alias(f"{name}_effect"))
        aggregates.append(
            F.try_divide(F.stddev(difference), F.sqrt(F.count("*"))).alias(
                f"{name}_effect_error"
            )
        )
    return pairs.filter("close").agg(*aggregates)


@folder_job
def propensity_matched_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Return each participant with its matched control. Study-level balance and effects are repeated on every row."""
    summary = read_summary(spark, folder)
    clients = match_by_propensity(
        summary, extract_search_events(read_uploads(spark, folder))
    )
    pairs = compute_pair_differences(clients, summary)
    max_imbalances = (
        F.max(F.abs(stage)).alias(f"imbalance_{stage}") for stage in ("before", "after")
    )
    study_metrics = {
        "balance": compute_covariate_balance(clients).agg(*max_imbalances),
        "effects": estimate_matched_effects(pairs),
    }
    annotated = pairs.withColumns(
        {name: df.select(F.struct("*")).scalar() for name, df in study_metrics.items()}
    )
    return annotated.select(*pairs.columns, "balance.*", "effects.*")
