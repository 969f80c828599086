"""Live tables that are upserted on every micro-batch and tolerate out-of-order input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from beaconframe.catalog import fields, labels
from beaconframe.catalog.kinds import EXPERIMENT, select_pings
from beaconframe.functions.crypto import PartnerKey
from beaconframe.functions.text import nulls_last
from beaconframe.jobs import folder_job
from beaconframe.operators.skew import Lookup
from beaconframe.plans.experiment.states import get_toggle_pings
from beaconframe.plans.profile.sessions import (
    dated_sessions,
    usage_aggregates,
    with_usage_metrics,
)
from beaconframe.plans.search.uses import box_uses
from beaconframe.runtime import new_scratch_path
from beaconframe.sources.folders import stream_parquet
from beaconframe.sources.inputs import (
    SUMMARY_SCHEMA,
    read_export_cells,
    read_key,
    read_summary,
    read_uploads,
)
from beaconframe.sources.search_export import stream_export_csv, write_export_csv
from beaconframe.streaming.job import KeyedStreamJob
from beaconframe.streaming.replay import assign_unordered_batches, replay


class AddonState(KeyedStreamJob):
    """Track each client's enabled state by client event time, so an older ping never overrides a newer one."""

    name = "addon_state"
    schema = "client_id string, state string, reported_at timestamp, first_enabled_at timestamp, reports bigint"
    keys = ("client_id",)

    def writers(self, uploads: DataFrame) -> dict[str, DataStreamWriter]:
        created, event = F.col("created"), F.col("event")
        latest_is_disabled = F.max(F.when(event == labels.DISABLED, created)) == F.max(
            created
        )
        client_states = (
            get_toggle_pings(uploads, [fields.CREATED])
            .filter(created.isNotNull())
            .groupBy("client_id")
            .agg(
                F.when(latest_is_disabled, labels.DISABLED)
                .otherwise(labels.ENABLED)
                .alias("state"),
                F.max(created).alias("reported_at"),
                F.min(F.when(event == labels.ENABLED, created)).alias(
                    "first_enabled_at"
                ),
                F.count("*").alias("reports"),
            )
        )
        return {"clients": self.upserting(client_states)}


class ClientDayUsage(KeyedStreamJob):
    """Aggregate usage per client and day. Late data keeps arriving for past days, so state never expires."""

    name = "client_day_usage"
    schema = """
        client_id string, date string, subsessions bigint, session_hours double, searches bigint,
        is_default_browser boolean
    """
    keys = ("client_id", "date")

    def follow(self, input_dir: str) -> list[DataFrame]:
        return [stream_parquet(self.spark, input_dir, SUMMARY_SCHEMA)]

    def writers(self, summary: DataFrame) -> dict[str, DataStreamWriter]:
        daily_usage = (
            dated_sessions(summary)
            .groupBy("client_id", F.col("submission_date").alias("date"))
            .agg(*usage_aggregates())
        )
        return {"days": self.upserting(with_usage_metrics(daily_usage))}


class SearchAttribution(KeyedStreamJob):
    """Count search box interactions per day, and per country for installations found in telemetry."""

    name = "search_attribution"
    schema = (
        "date string, known boolean, geo string, box_uses bigint, box_searches bigint"
    )
    keys = ("date", "known", "geo")

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        countries: DataFrame,
        multi_line: bool = False,
    ):
        super().__init__(spark, base)
        self.multi_line = multi_line
        self.countries = Lookup(
            countries.withColumn("known", F.lit(True)), "partner_client_id"
        )

    def follow(self, input_dir: str) -> list[DataFrame]:
        return [stream_export_csv(self.spark, input_dir, self.multi_line)]

    def writers(self, export_df: DataFrame) -> dict[str, DataStreamWriter]:
        interactions = box_uses(export_df).select(
            "date", "partner_client_id", "is_search"
        )
        return {"totals": interactions.writeStream.foreachBatch(self.add_batch)}

    def add_batch(self, interactions: DataFrame, batch_id: int) -> None:
        """Join and aggregate per micro-batch, since a large stream-static join can't split a hot partner ID."""
        attributed = self.countries.join(interactions, "left").fillna({"known": False})
        increments = attributed.selectExpr(
            *self.keys, "1 AS box_uses", "int(is_search) AS box_searches"
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("box_uses", "box_searches"))
        self.store(
            increments.unionByName(self.read()).groupBy(*self.keys).agg(*sum_exprs),
            batch_id,
        )


def get_latest_partner_countries(uploads: DataFrame, key: PartnerKey) -> DataFrame:
    """Return the ``geo`` of each partner ID's latest stored ping, breaking ties by smallest value, nulls last."""
    pings = select_pings(uploads, [EXPERIMENT], [fields.PARTNER_ID, fields.GEO], key)
    latest = F.min(F.struct(-F.unix_micros("stored_at"), *nulls_last("geo")))
    return (
        pings.filter(F.col("partner_client_id") != "")
        .groupBy("partner_client_id")
        .agg(latest["geo"].alias("geo"))
    )


@folder_job
def stream_addon_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of which clients have the experiment enabled."""
    return replay(
        AddonState(spark, new_scratch_path(spark, "stream")),
        read_uploads(spark, data_dir),
        assign_unordered_batches(),
    )


@folder_job
def stream_client_day_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert per-client daily usage as summary rows arrive."""
    return replay(
        ClientDayUsage(spark, new_scratch_path(spark, "stream")),
        read_summary(spark, data_dir),
        assign_unordered_batches(),
    )


@folder_job
def stream_search_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export as a CSV stream and aggregate it by the country reported in telemetry."""
    countries = get_latest_partner_countries(
        read_uploads(spark, data_dir), read_key(spark, data_dir)
    )
    job = SearchAttribution(
        spark, new_scratch_path(spark, "stream"), countries, multi_line=True
    )
    export_df = read_export_cells(spark, data_dir)
    return replay(
        job, export_df, assign_unordered_batches(*export_df.columns), write_export_csv
    )
