"""Reconcile stored partitions against rows recomputed from the current uploads.

Unlike late-arrival detection, this also catches missing files, changed columns and a changed partner key.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog.tables import PING_TABLES, PingTable
from beaconframe.functions.crypto import PartnerKey
from beaconframe.jobs import folder_job
from beaconframe.operators.conversion import quoted_column
from beaconframe.plans.loads.daily import (
    load_tables,
    build_table_rows,
    without_file_limits,
)
from beaconframe.plans.loads.late import is_late_arrival
from beaconframe.runtime import new_scratch_path
from beaconframe.sources.inputs import read_key, read_uploads


def compare_with_uploads(
    uploads: DataFrame,
    base: str,
    key: PartnerKey | None = None,
    tables: Sequence[PingTable] = PING_TABLES,
) -> DataFrame:
    """Return stored and expected row counts and a ``status`` per table and day.

    The status is ``equal``, ``short``, ``long``, or ``changed`` (same row count, different content).
    Expected rows exclude erased senders. Content is compared by summing row hashes, so only one row
    per task and day is shuffled.
    """
    stored_count = F.col("stored_rows")
    expected_count = F.col("expected_rows")
    status = (
        F.when(stored_count < expected_count, "short")
        .when(stored_count > expected_count, "long")
        .when(F.col("stored_checksum") == F.col("expected_checksum"), "equal")
        .otherwise("changed")
    )

    def reconcile_table(table: PingTable) -> DataFrame:
        return (
            _compute_daily_checksums(
                table, table.stored(uploads.sparkSession, base).read(), "stored"
            )
            .join(
                _compute_daily_checksums(
                    table, build_table_rows(table, uploads, base, key), "expected"
                ),
                "submission",
                "full",
            )
            .fillna({"stored_rows": 0, "expected_rows": 0})
            .select(
                F.lit(table.name).alias("table_name"),
                "submission",
                stored_count,
                expected_count,
                status.alias("status"),
            )
        )

    return reduce(DataFrame.unionByName, map(reconcile_table, tables))


def _compute_daily_checksums(table: PingTable, df: DataFrame, prefix: str) -> DataFrame:
    columns = [quoted_column(column.name) for column in table.columns]
    # xxhash64 skips nulls, so include null flags to detect a value moving into a previously null column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28, 0)")
    by_day = df.groupBy(F.col(table.day_column).alias("submission"))
    return by_day.agg(
        F.count("*").alias(f"{prefix}_rows"),
        F.sum(row_hash).alias(f"{prefix}_checksum"),
    )


@folder_job
def stored_day_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three ping tables from on-time pings and reconcile them against all uploads."""
    uploads = read_uploads(spark, folder)
    key = read_key(spark, folder)
    base = new_scratch_path(spark, "reconciled")
    load_tables(
        without_file_limits(PING_TABLES), uploads.filter(~is_late_arrival()), base, key
    )
    return compare_with_uploads(uploads, base, key)
