"""Cluster clients into installations, using the partner ids shared by reset or copied profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.jobs import folder_job
from beaconframe.operators.components import find_component_roots
from beaconframe.operators.skew import with_group_totals
from beaconframe.plans.identity.links import build_partner_links
from beaconframe.runtime import materialize
from beaconframe.sources.inputs import read_key, read_uploads


def cluster_clients(links: DataFrame) -> DataFrame:
    """Return each linked client with its cluster's minimum client id, client count and partner id count.

    Each partner id is represented by its minimum client id. Its other clients connect only to that
    representative, so the edge count is linear in the clients sharing an id, and an unshared id adds no edges.
    """
    links = materialize(links.select("client_id", "partner_client_id"))
    edges = with_group_totals(
        links, "partner_client_id", F.min("client_id").alias("stand_in")
    )
    roots = find_component_roots(edges, "client_id", "stand_in").withColumnRenamed(
        "node", "client_id"
    )
    members = (
        edges.groupBy("client_id")
        .agg(F.count_if(F.col("client_id") == F.col("stand_in")).alias("own_ids"))
        .join(roots, "client_id", "left")
        .select(
            "client_id", F.coalesce("root", "client_id").alias("cluster_id"), "own_ids"
        )
    )
    size_aggregates = F.count("*").alias("cluster_clients"), F.sum("own_ids").alias(
        "cluster_partner_ids"
    )
    members_with_sizes = with_group_totals(
        materialize(members), "cluster_id", *size_aggregates
    )
    return members_with_sizes.select(
        "client_id", "cluster_id", "cluster_clients", "cluster_partner_ids"
    )


@folder_job
def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group clients into connected components, linked transitively by shared partner ids."""
    return cluster_clients(
        build_partner_links(read_uploads(spark, folder), read_key(spark, folder))
    )
