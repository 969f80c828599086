"""Delete rows from the stored daily tables for clients who opted out of telemetry or requested deletion.

Raw uploads are not modified. Erased sender IDs are recorded so that later loads exclude them.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog import fields
from beaconframe.catalog.kinds import CONTAINER, select_client_pings
from beaconframe.catalog.tables import PING_TABLES, PingTable
from beaconframe.jobs import folder_job
from beaconframe.operators.conversion import read_json_fields
from beaconframe.operators.skew import Lookup
from beaconframe.plans.loads.daily import (
    collect_distinct_days,
    load_tables,
    aggregate_stored_partitions,
    without_file_limits,
)
from beaconframe.runtime import materialize, run_concurrently, new_scratch_path
from beaconframe.sinks.erased import ErasedSenders
from beaconframe.sources.inputs import read_deletion_requests, read_key, read_uploads


def find_opted_out_clients(uploads: DataFrame) -> DataFrame:
    """Return clients whose latest non-null telemetry setting, by ``stored_at``, is disabled. Ties count as opted out."""
    last_opt_out_at = F.max(F.when(~F.col("telemetry_enabled"), F.col("stored_at")))
    return (
        read_json_fields(uploads, [fields.CLIENT_ID, fields.TELEMETRY_ENABLED])
        .dropna(subset=["client_id", "telemetry_enabled"])
        .groupBy("client_id")
        .agg((last_opt_out_at == F.max("stored_at")).alias("is_off"))
        .filter("is_off")
        .select("client_id")
    )


def erase_clients(
    clients: DataFrame,
    uploads: DataFrame,
    base: str,
    tables: Sequence[PingTable] = PING_TABLES,
) -> dict[str, list[str]]:
    """Permanently delete the given clients' rows and return the rewritten days for each table.

    The container table has no client ID, so its rows are deleted by every uuid these clients have used.
    Sender IDs are recorded before any partition is rewritten, so the next run completes an interrupted one.
    """
    spark = uploads.sparkSession
    client_lookup = Lookup(clients.select("client_id").distinct(), "client_id")
    client_uuids = (
        select_client_pings(uploads, [CONTAINER], [fields.CONTAINER_USER])
        .select("client_id", "uuid")
        .distinct()
    )
    ErasedSenders(spark, base, "client_id").add(client_lookup.rows)
    ErasedSenders(spark, base, "uuid").add(
        client_lookup.join(materialize(client_uuids), "left_semi")
    )
    rewrite_tasks = [
        partial(_rewrite_without_erased, spark, table, base) for table in tables
    ]
    return {
        table.name: days
        for table, days in zip(tables, run_concurrently(spark, rewrite_tasks))
    }


def erase_opted_out(
    uploads: DataFrame, base: str, tables: Sequence[PingTable] = PING_TABLES
) -> dict[str, list[str]]:
    return erase_clients(find_opted_out_clients(uploads), uploads, base, tables)


def _rewrite_without_erased(
    spark: SparkSession, table: PingTable, base: str
) -> list[str]:
    stored_table = table.stored(spark, base)
    erased_senders = ErasedSenders(spark, base, table.sender_column)
    df = stored_table.read()
    days = collect_distinct_days(
        erased_senders.among(df.select(table.sender_column, table.day_column)),
        table.day_column,
    )
    if days:
        stored_table.replace_days(
            erased_senders.removed_from(df.filter(F.col(table.day_column).isin(days))),
            days,
            table.max_files,
        )
    return days


@folder_job
def opted_out_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three ping tables, erase opted-out clients, and return daily row counts before and after."""
    return _load_and_erase(
        spark, folder, find_opted_out_clients(read_uploads(spark, folder))
    )


@folder_job
def requested_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three ping tables, apply deletion requests, and return daily row counts before and after.

    Requests match on the exact client ID and also cover pings sent later. Requests without a client ID are ignored.
    """
    return _load_and_erase(spark, folder, read_deletion_requests(spark, folder))


def _load_and_erase(spark: SparkSession, folder: str, clients: DataFrame) -> DataFrame:
    uploads = read_uploads(spark, folder)
    base = new_scratch_path(spark, "erasure")
    tables = without_file_limits(PING_TABLES)
    load_tables(tables, uploads, base, read_key(spark, folder))
    counts_before = materialize(
        aggregate_stored_partitions(
            spark, base, tables, lambda _: [F.count("*").alias("rows_before")]
        )
    )
    erase_clients(clients, uploads, base, tables)
    counts_after = aggregate_stored_partitions(
        spark, base, tables, lambda _: [F.count("*").alias("rows_after")]
    )
    return counts_before.join(
        counts_after, ["table_name", "submission"], "left"
    ).fillna({"rows_after": 0})
