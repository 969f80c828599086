"""Predict enrollment, uninstalls and fallback from the partner's results to a search page.

Each model is fitted on a training split only. The holdout split is flagged or returned so that
accuracy can be evaluated on unseen rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.functions.days import format_day
from beaconframe.jobs import folder_job
from beaconframe.operators.classifier import with_probability
from beaconframe.operators.skew import Lookup
from beaconframe.plans.experiment.lifecycle import compute_participant_outcomes
from beaconframe.plans.models.habits import (
    USAGE_FEATURES,
    CATEGORICAL_FEATURES,
    filter_pre_launch,
    build_client_features,
    with_client_features,
)
from beaconframe.plans.profile.enrollment import (
    get_enrolled_clients,
    extract_search_events,
)
from beaconframe.plans.profile.sessions import filter_sessions_around_first_use
from beaconframe.plans.search.uses import box_uses
from beaconframe.runtime import materialize
from beaconframe.sources.inputs import read_export_cells, read_summary, read_uploads

# Maps each search box count column to (maximum valid value, typical value used for scaling).
_BOX_COUNT_SCALES = {"query_length": (200, 10), "results_shown": (10, 3)}


def predict_uninstall_risk(
    outcomes: DataFrame,
    summary: DataFrame,
    holdout_start: str = "20170211",
    horizon_days: int = 14,
) -> DataFrame:
    """Predict each fully observed participant's early-uninstall ``risk`` from its usage before first use."""
    observed = outcomes.filter(F.col("days_observed") >= horizon_days - 1).select(
        "client_id",
        "first_use",
        (format_day(F.col("first_use")) >= holdout_start).alias("held_out"),
        F.coalesce(F.col("days_to_uninstall") < horizon_days, F.lit(False)).alias(
            "uninstalled"
        ),
    )
    first_uses = Lookup(observed, "client_id")
    prior_sessions = filter_sessions_around_first_use(
        summary, first_uses, days_before=None, days_after=-1
    )
    clients = materialize(with_client_features(first_uses.rows, prior_sessions))
    scored = with_probability(
        clients,
        "risk",
        training=clients.filter("NOT held_out"),
        outcome="uninstalled",
        numeric=USAGE_FEATURES,
    )
    return scored.select("client_id", "held_out", "uninstalled", "risk")


def predict_enrollment_propensity(summary: DataFrame, enrolled: DataFrame) -> DataFrame:
    """Predict enrollment propensity from pre-launch usage, for clients that have any. A quarter are held out by ID."""
    clients = materialize(
        build_client_features(filter_pre_launch(summary))
        .join(enrolled, "client_id", "left")
        .fillna({"enrolled": False})
        .withColumn(
            "held_out", F.substring("client_id", -1, 1).isin("0", "1", "2", "3")
        )
    )
    training = clients.filter("NOT held_out")
    scored = with_probability(
        clients,
        "propensity",
        training=training,
        outcome="enrolled",
        numeric=USAGE_FEATURES,
        categorical=list(CATEGORICAL_FEATURES),
    )
    return scored.select("client_id", "held_out", "enrolled", "propensity")


def predict_fallback_probability(
    interactions: DataFrame, holdout_start: str = "20170220"
) -> DataFrame:
    """Predict the probability of falling back to a search page for each feature combination in the holdout period.

    Interactions are pre-aggregated to counts per combination. Fitting on these weighted rows is
    equivalent to fitting on all rows, and its cost does not grow with the size of the export.
    """
    input_columns = ["entry_point", "query_length", "results_shown", "history_shown"]
    interaction_counts = materialize(
        interactions.filter(F.isnotnull("date"))
        .groupBy(
            "entry_point",
            F.col("final_query_length").alias("query_length"),
            F.col("num_partner_results_shown").alias("results_shown"),
            F.col("were_browser_results_shown").alias("history_shown"),
            F.col("navigated_to_search_page").alias("fell_back"),
            (F.col("date") >= holdout_start).alias("held_out"),
        )
        .agg(F.count("*").alias("uses"))
    )
    holdout = (
        interaction_counts.filter("held_out")
        .groupBy(input_columns)
        .agg(
            F.sum("uses").alias("box_uses"),
            F.sum(F.col("uses") * F.col("fell_back").cast("int")).alias("fallbacks"),
        )
    )
    features = _build_search_box_features()
    scored = with_probability(
        holdout.withColumns(features),
        "probability",
        training=interaction_counts.filter("NOT held_out").withColumns(features),
        outcome="fell_back",
        numeric=list(features),
        categorical=["entry_point"],
        weight="uses",
    )
    return scored.drop(*features)


def _build_search_box_features() -> dict[str, Column]:
    """Build the feature columns. Null or out-of-range counts get an indicator so they don't distort the coefficient."""
    features = {"history": F.col("history_shown").cast("double")}
    for name, (max_valid, scale) in _BOX_COUNT_SCALES.items():
        is_valid = F.col(name).between(0, max_valid)
        features[f"{name}_scaled"] = F.when(
            is_valid, F.col(name) / scale - 1
        ).otherwise(0.0)
        features[f"{name}_unknown"] = F.when(is_valid, 0.0).otherwise(1.0)
    return features


@folder_job
def uninstall_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict which new participants uninstall within two weeks; later cohorts are held out."""
    return predict_uninstall_risk(
        compute_participant_outcomes(read_uploads(spark, folder)),
        read_summary(spark, folder),
    )


@folder_job
def enrollment_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each client's propensity to enroll in the experiment, as a measure of self-selection."""
    enrolled = get_enrolled_clients(extract_search_events(read_uploads(spark, folder)))
    return predict_enrollment_propensity(read_summary(spark, folder), enrolled)


@folder_job
def search_fallback_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict when users skip the partner's results and fall back to a search page."""
    return predict_fallback_probability(box_uses(read_export_cells(spark, folder)))
