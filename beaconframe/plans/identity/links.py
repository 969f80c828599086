"""Map client ids to partner ids and measure client coverage across sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog import fields
from beaconframe.catalog.kinds import (
    ADDON,
    EXPERIMENT,
    SEARCH_KINDS,
    select_client_pings,
)
from beaconframe.functions.crypto import PartnerKey
from beaconframe.functions.text import empty_to_null
from beaconframe.jobs import folder_job
from beaconframe.operators.skew import Lookup, with_group_totals
from beaconframe.plans.search.uses import box_uses
from beaconframe.runtime import materialize
from beaconframe.sources.inputs import (
    read_export_cells,
    read_key,
    read_summary,
    read_uploads,
)


def build_partner_links(uploads: DataFrame, key: PartnerKey) -> DataFrame:
    """Return one row per pair of client id and non-empty partner id found in experiment pings."""
    pings = select_client_pings(uploads, [EXPERIMENT], [fields.PARTNER_ID], key).filter(
        F.col("partner_client_id") != ""
    )
    return pings.groupBy("client_id", "partner_client_id").agg(
        F.min("submission_date").alias("first_day"),
        F.max("submission_date").alias("last_day"),
        F.count("*").alias("ping_count"),
    )


def with_link_counts(links: DataFrame) -> DataFrame:
    """Add the number of clients per partner id and the number of partner ids per client to each link."""
    links = materialize(links)
    with_client_counts = with_group_totals(
        links, "partner_client_id", F.count("*").alias("clients_of_id")
    )
    id_counts = Lookup(
        links.groupBy("client_id").agg(F.count("*").alias("ids_of_client")), "client_id"
    )
    return id_counts.join(with_client_counts).select(
        *links.columns, "clients_of_id", "ids_of_client"
    )


def resolve_id_owners(links: DataFrame) -> DataFrame:
    """Assign each partner id to the client that sent it most often, breaking ties by lowest client id."""
    owner = F.min(F.struct(-F.col("ping_count"), "client_id"))["client_id"]
    return links.groupBy("partner_client_id").agg(owner.alias("client_id"))


def compute_source_coverage(
    uploads: DataFrame, key: PartnerKey, summary: DataFrame, cells: DataFrame
) -> DataFrame:
    """Count clients by the combination of sources they appear in."""
    partner_id = F.when(
        EXPERIMENT.matches(), empty_to_null(F.col("partner_client_id"))
    ).alias("partner_client_id")
    senders = select_client_pings(
        uploads, SEARCH_KINDS, [fields.PARTNER_ID], key
    ).select("client_id", "kind", partner_id)
    export_ids = (
        box_uses(cells)
        .select("partner_client_id")
        .dropna()
        .distinct()
        .withColumn("exported", F.lit(True))
    )
    ping_clients = Lookup(export_ids, "partner_client_id").join(
        materialize(senders.distinct()), "left"
    )
    summary_clients = summary.filter(F.isnotnull("client_id")).select(
        "client_id", F.lit("summary").alias("kind")
    )
    flags = {
        "in_summary": F.col("kind") == "summary",
        "in_addon": ADDON.matches(),
        "in_experiment": EXPERIMENT.matches(),
        "has_partner_id": F.isnotnull("partner_client_id"),
        "in_search": F.isnotnull("exported"),
    }
    return (
        ping_clients.unionByName(summary_clients, allowMissingColumns=True)
        .groupBy("client_id")
        .agg(*(F.bool_or(flag).alias(name) for name, flag in flags.items()))
        .groupBy(*flags)
        .agg(F.count("*").alias("client_count"))
    )


@folder_job
def partner_id_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map clients to partner ids, with each link's date range, ping count and cardinality."""
    return with_link_counts(
        build_partner_links(read_uploads(spark, folder), read_key(spark, folder))
    )


@folder_job
def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the clients that can be matched across the summary, both ping tables and the partner's export."""
    uploads = read_uploads(spark, folder)
    key = read_key(spark, folder)
    return compute_source_coverage(
        uploads, key, read_summary(spark, folder), read_export_cells(spark, folder)
    )
