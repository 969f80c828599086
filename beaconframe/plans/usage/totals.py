"""Browser usage metrics for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.functions.usage import hours
from beaconframe.jobs import folder_job
from beaconframe.plans.profile.enrollment import (
    get_enrolled_clients,
    extract_search_events,
)
from beaconframe.plans.profile.sessions import usage_aggregates
from beaconframe.sources.inputs import read_summary, read_uploads

LENGTH_PERCENTILES = (25, 50, 75, 99)
# Accuracy for percentile_approx: the rank error is at most the value count divided by this.
_RANK_ACCURACY = 1000


def build_usage_cube(summary: DataFrame, enrolled_clients: DataFrame) -> DataFrame:
    """Build a usage cube over channel, OS and enrollment; ``rolled_up`` is a bitmask of omitted dimensions.

    Rows are pre-aggregated by client, channel and OS before the join and the cube's eightfold expansion.
    """
    return (
        summary.groupBy("client_id", F.col("normalized_channel").alias("channel"), "os")
        .agg(*usage_aggregates())
        .join(enrolled_clients, "client_id", "left")
        .fillna({"enrolled": False})
        .cube("channel", "os", "enrolled")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("subsessions").alias("subsessions"),
            F.count_distinct("client_id").alias("client_count"),
            hours(F.sum("seconds")).alias("session_hours"),
            F.sum("searches").alias("searches"),
            F.sum("default_true").alias("default_rows"),
        )
    )


def estimate_session_length_quantiles(summary: DataFrame) -> DataFrame:
    """Estimate subsession length percentiles per partition date and channel using mergeable quantile sketches."""
    group_keys = ["submission_date_s3", "channel"]
    quantiles = F.percentile_approx(
        "subsession_length", [p / 100 for p in LENGTH_PERCENTILES], _RANK_ACCURACY
    )
    return (
        summary.filter("subsession_length >= 0")
        .withColumnRenamed("normalized_channel", "channel")
        .groupBy(group_keys)
        .agg(F.count("*").alias("value_count"), quantiles.alias("quantiles"))
        .select(
            *group_keys,
            "value_count",
            *(
                F.col("quantiles")[i].alias(f"p{p}")
                for i, p in enumerate(LENGTH_PERCENTILES)
            ),
        )
    )


@folder_job
def usage_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate usage by channel, operating system and experiment enrollment, with all subtotals."""
    return build_usage_cube(
        read_summary(spark, folder),
        get_enrolled_clients(extract_search_events(read_uploads(spark, folder))),
    )


@folder_job
def approx_session_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate subsession length quantiles, which are more robust to outliers than the mean."""
    return estimate_session_length_quantiles(read_summary(spark, folder))
