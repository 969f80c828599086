"""Usage segmentation: cluster clients by active days, browsing hours and search volume."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.functions.usage import hours
from beaconframe.jobs import folder_job
from beaconframe.plans.profile.sessions import dated_sessions, usage_aggregates
from beaconframe.runtime import materialize, run_concurrently
from beaconframe.sources.inputs import read_summary

_INTENSITY_FEATURES = ("active_days", "hours_per_day", "searches_per_day")


def compute_usage_intensity(summary: DataFrame) -> DataFrame:
    """Compute each client's active days, and hours and searches per active day. Negative totals are clamped to 0."""
    active_days = F.col("active_days")
    by_client = dated_sessions(summary).groupBy("client_id")
    return by_client.agg(
        F.count_distinct("day").alias("active_days"), *usage_aggregates()
    ).select(
        "client_id",
        active_days,
        (hours(F.greatest("seconds", F.lit(0))) / active_days).alias("hours_per_day"),
        (F.greatest("searches", F.lit(0)) / active_days).alias("searches_per_day"),
    )


def with_segments(
    intensity: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add ``segment`` using k-means on log-transformed features, numbered from lightest to heaviest usage.

    Keeps the lowest-cost model of several runs, since a single run can waste a whole cluster on a cloned client.
    """
    clients = materialize(intensity)
    if clients.isEmpty():
        return clients.withColumn("segment", F.lit(0))
    features = clients.withColumn(
        "point", array_to_vector(F.array(*map(F.log1p, _INTENSITY_FEATURES)))
    )
    estimators = [
        KMeans(featuresCol="point", k=num_segments, seed=seed, maxIter=100, tol=0.01)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        clients.sparkSession,
        [partial(estimator.fit, features) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    clusters_by_usage = sorted(
        range(len(centroids)), key=lambda cluster_id: centroids[cluster_id].sum()
    )
    segment = F.get(
        F.lit(
            [
                clusters_by_usage.index(cluster_id)
                for cluster_id in range(len(centroids))
            ]
        ),
        "prediction",
    )
    return best_model.transform(features).select(
        *clients.columns, segment.alias("segment")
    )


@folder_job
def usage_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all clients into four usage segments."""
    return with_segments(compute_usage_intensity(read_summary(spark, folder)))
