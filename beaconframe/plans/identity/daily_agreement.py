"""Daily reconciliation of the installations in telemetry and in the partner's export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog import fields
from beaconframe.catalog.kinds import EXPERIMENT, select_pings
from beaconframe.functions.crypto import PartnerKey
from beaconframe.functions.usage import total
from beaconframe.jobs import folder_job
from beaconframe.plans.search.uses import box_uses
from beaconframe.sources.inputs import read_export_cells, read_key, read_uploads


def compute_daily_agreement(
    uploads: DataFrame, key: PartnerKey, uses: DataFrame
) -> DataFrame:
    """Count, per day, the partner ids in both sources or only one, and the search box uses with no matching ping.

    ``agreement`` is the share of the day's ids found in both. Its absolute level is not meaningful, because
    installations don't all report daily to either source; a sudden drop indicates data loss in one of them.
    """
    pings = select_pings(uploads, [EXPERIMENT], [fields.PARTNER_ID], key).select(
        "partner_client_id",
        F.col("submission_date").alias("date"),
        F.lit(True).alias("is_ping"),
    )
    export_rows = uses.select(
        "partner_client_id", "date", F.lit(False).alias("is_ping")
    )
    in_telemetry = F.col("pinged")
    in_export = F.col("uses") > 0
    return (
        pings.unionByName(export_rows)
        .filter((F.col("partner_client_id") != "") & F.isnotnull("date"))
        .groupBy("date", "partner_client_id")
        .agg(
            F.bool_or("is_ping").alias("pinged"),
            F.count_if(~F.col("is_ping")).alias("uses"),
        )
        .groupBy("date")
        .agg(
            F.count_if(in_telemetry & in_export).alias("shared_ids"),
            F.count_if(~in_export).alias("telemetry_only_ids"),
            F.count_if(~in_telemetry).alias("export_only_ids"),
            F.sum("uses").alias("box_uses"),
            total(F.when(~in_telemetry, F.col("uses"))).alias("unbacked_uses"),
            (F.count_if(in_telemetry & in_export) / F.count("*")).alias("agreement"),
        )
    )


@folder_job
def partner_daily_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the partner's export with telemetry by day and decrypted partner id."""
    uses = box_uses(read_export_cells(spark, folder))
    return compute_daily_agreement(
        read_uploads(spark, folder), read_key(spark, folder), uses
    )
