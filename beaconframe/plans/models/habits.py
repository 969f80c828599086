"""Per-client model features derived from browser usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconframe.functions.days import SECONDS_PER_DAY
from beaconframe.functions.usage import hours, row_searches, total
from beaconframe.plans.profile.sessions import dated_sessions

LAUNCH_DAY = "20170109"

USAGE_FEATURES = (
    "has_usage",
    "log_active_days",
    "regularity",
    "log_subsessions_per_day",
    "log_hours_per_day",
    "log_searches_per_day",
    "default_share",
)
# Maps each feature name to its summary column. The feature is that column's minimum per client.
CATEGORICAL_FEATURES = {
    "channel": "normalized_channel",
    "os": "os",
    "country": "country",
}


def filter_pre_launch(summary: DataFrame) -> DataFrame:
    """Return rows submitted before launch, which the experiment cannot have influenced."""
    return summary.filter(F.col("submission_date") < LAUNCH_DAY)


def build_client_features(summary: DataFrame) -> DataFrame:
    """Compute ``USAGE_FEATURES`` and ``CATEGORICAL_FEATURES`` for each client with a dated session.

    Out-of-range subsession lengths are clamped to between zero and one day.
    """
    clamped_seconds = F.least(
        F.greatest("subsession_length", F.lit(0)), F.lit(SECONDS_PER_DAY)
    )
    active_days = F.count_distinct("day")
    return (
        dated_sessions(summary)
        .groupBy("client_id")
        .agg(
            F.lit(1.0).alias("has_usage"),
            F.log1p(active_days).alias("log_active_days"),
            (active_days / (F.datediff(F.max("day"), F.min("day")) + 1)).alias(
                "regularity"
            ),
            F.log1p(F.count("*") / active_days).alias("log_subsessions_per_day"),
            F.log1p(hours(total(clamped_seconds)) / active_days).alias(
                "log_hours_per_day"
            ),
            F.log1p(F.greatest(total(row_searches()), F.lit(0)) / active_days).alias(
                "log_searches_per_day"
            ),
            (F.count_if("is_default_browser") / F.count("*")).alias("default_share"),
            *(
                F.min(column).alias(name)
                for name, column in CATEGORICAL_FEATURES.items()
            ),
        )
    )


def with_client_features(clients: DataFrame, summary: DataFrame) -> DataFrame:
    """Add each client's features. Usage features default to zero for clients without sessions."""
    return clients.join(build_client_features(summary), "client_id", "left").fillna(
        0.0, list(USAGE_FEATURES)
    )
