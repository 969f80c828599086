"""Check whether the search add-on confirms each experiment enable event within an hour.

A stream-stream join would emit every pair of enable event and nearby confirmation, which is
quadratic for a cloned client, and would send all of that client's rows to one task. This job counts
matches with a sweep-line algorithm instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from beaconframe.catalog import labels
from beaconframe.catalog.kinds import ADDON, EXPERIMENT, select_client_pings
from beaconframe.functions.days import MICROS_PER_HOUR
from beaconframe.jobs import folder_job
from beaconframe.operators.running import (
    MIN,
    SUM,
    MergeableAggregate,
    with_running_aggregate,
)
from beaconframe.operators.skew import HotKeys
from beaconframe.runtime import materialize, new_scratch_path
from beaconframe.sinks.tables import table_path
from beaconframe.sources import folders
from beaconframe.sources.inputs import read_uploads
from beaconframe.streaming.job import KeyedStreamJob
from beaconframe.streaming.replay import assign_batches_by_stored_at, replay

CONFIRMING_EVENTS = (labels.PARTNER_INSTALLED, labels.PARTNER_ENABLED)
MATCH_WINDOW_MICROS = MICROS_PER_HOUR

_SECOND_MICROS = 1_000_000
_WEEK_MICROS = 7 * 24 * MICROS_PER_HOUR
_SIGNAL_SCHEMA = "kind string, client_id string, document_id string, at bigint, week bigint, batch bigint"


def count_confirmations(
    enable_events: DataFrame, confirmations: DataFrame
) -> DataFrame:
    """Return the count and earliest time of matching confirmation documents per distinct ``(client_id, at)``.

    Input times are in microseconds. The sweep is partitioned by client and hour, with confirmations
    replicated to adjacent hours. It runs in descending time order: a confirmation is active from one
    match window after it to one before it, or until the interval of an earlier duplicate of the same
    document begins. Hot clients are further split into one-second blocks, so even a backlog that was
    stored all at once is spread across tasks.
    """
    at = F.col("at")
    hour = F.floor(at / MATCH_WINDOW_MICROS)

    def make_point(
        time: Column, delta: int, confirmed_at: Column | None = None
    ) -> Column:
        confirmed_at = F.lit(confirmed_at).cast("bigint")
        return F.struct(
            time.alias("at"),
            F.lit(delta).alias("change"),
            confirmed_at.alias("confirmed_at"),
        )

    previous_at = F.lag("at").over(
        Window.partitionBy("client_id", "hour", "document_id").orderBy("at")
    )
    endpoints = (
        confirmations.select("client_id", "document_id", "at")
        .distinct()
        .withColumn("hour", F.explode(F.sequence(hour - 1, hour + 1)))
        .withColumn(
            "counts_from",
            F.greatest(at - MATCH_WINDOW_MICROS, previous_at + MATCH_WINDOW_MICROS + 1),
        )
        .select(
            "client_id",
            "hour",
            F.inline(
                F.array(
                    make_point(at + MATCH_WINDOW_MICROS, 1, at),
                    make_point(F.col("counts_from"), -1),
                )
            ),
        )
    )
    query_points = (
        enable_events.select("client_id", "at")
        .distinct()
        .select("client_id", hour.alias("hour"), F.inline(F.array(make_point(at, 0))))
    )
    sweep_points = (
        endpoints.unionByName(query_points).groupBy(endpoints.columns).count()
    )
    hot_keys = HotKeys.find(
        enable_events.select("client_id").union(confirmations.select("client_id")),
        "client_id",
    )
    time_block = (
        F.when(hot_keys.include("client_id"), F.floor(at / _SECOND_MICROS))
        if hot_keys
        else None
    )

    def add_running_aggregate(
        df: DataFrame, name: str, agg: MergeableAggregate, value: Column
    ) -> DataFrame:
        # Materialize first, since a block-wise running aggregate reads its input twice.
        df = materialize(df) if hot_keys else df
        keys = ["client_id", "hour"]
        return with_running_aggregate(
            df,
            name,
            agg,
            value,
            keys=keys,
            order=["at", "change"],
            block=time_block,
            backwards=True,
        )

    running_counts = add_running_aggregate(
        sweep_points, "confirmations", SUM, F.col("change") * F.col("count")
    )
    return (
        add_running_aggregate(running_counts, "first", MIN, F.col("confirmed_at"))
        .filter("change = 0")
        .select(
            "client_id",
            F.timestamp_micros(at).alias("enabled_at"),
            F.zeroifnull("confirmations").alias("confirmations"),
            F.when(F.col("confirmations") > 0, F.timestamp_micros("first")).alias(
                "first_confirmed_at"
            ),
        )
    )


class InstallConfirmations(KeyedStreamJob):
    """Write each enable event immediately and update it as matching confirmations arrive.

    Relevant pings from both streams go to a narrow event log partitioned by week. Each batch recomputes
    only the enable events within one match window of its time range, so either stream may lag the other.
    """

    name = "install_confirmations"
    schema = "client_id string, enabled_at timestamp, confirmations bigint, first_confirmed_at timestamp"
    keys = ("client_id", "enabled_at")

    def follow(self, input_dir: str) -> list[DataFrame]:
        return [*super().follow(input_dir), *super().follow(input_dir)]

    def writers(
        self, addon_uploads: DataFrame, experiment_uploads: DataFrame
    ) -> dict[str, DataStreamWriter]:
        enable_events = select_client_pings(addon_uploads, [ADDON.only(labels.ENABLED)])
        confirmations = select_client_pings(
            experiment_uploads, [EXPERIMENT.only(*CONFIRMING_EVENTS)]
        )
        events = enable_events.unionByName(confirmations).select(
            "kind", "client_id", "document_id", F.unix_micros("stored_at").alias("at")
        )
        return {"enablings": events.writeStream.foreachBatch(self.add_batch)}

    def add_batch(self, events: DataFrame, batch_id: int) -> None:
        events = materialize(events)
        min_at, max_at = events.agg(F.min("at"), F.max("at")).collect()[0]
        if min_at is None:
            return
        self._log(events, batch_id)
        candidates = self._logged(
            min_at - 2 * MATCH_WINDOW_MICROS, max_at + 2 * MATCH_WINDOW_MICROS
        )
        enable_events = candidates.filter(
            ADDON.matches()
            & F.col("at").between(
                min_at - MATCH_WINDOW_MICROS, max_at + MATCH_WINDOW_MICROS
            )
        )
        self.store(
            count_confirmations(enable_events, candidates.filter(EXPERIMENT.matches())),
            batch_id,
        )

    @property
    def _log_path(self) -> str:
        return table_path(self.base, "install_signals")

    def _log(self, events: DataFrame, batch_id: int) -> None:
        """Write events to the log idempotently: a retried batch overwrites its own partitions."""
        log_df = events.withColumns(
            {"week": F.floor(F.col("at") / _WEEK_MICROS), "batch": F.lit(batch_id)}
        )
        writer = log_df.write.partitionBy("week", "batch").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self._log_path)

    def _logged(self, min_at: int, max_at: int) -> DataFrame:
        week_paths = folders.partitions(self.spark, self._log_path, "week")
        paths = [
            path
            for week, path in week_paths.items()
            if min_at // _WEEK_MICROS <= int(week) <= max_at // _WEEK_MICROS
        ]
        reader = self.spark.read.schema(_SIGNAL_SCHEMA).option(
            "basePath", self._log_path
        )
        return reader.parquet(*paths).filter(F.col("at").between(min_at, max_at))


@folder_job
def stream_install_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the add-on and experiment streams, and return each enable event with its confirmation count."""
    uploads = read_uploads(spark, data_dir)
    job = InstallConfirmations(spark, new_scratch_path(spark, "stream"))
    return replay(job, uploads, assign_batches_by_stored_at(uploads))
