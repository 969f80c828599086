"""Heavy-hitter detection and deterministic client sampling."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconframe.catalog import fields
from beaconframe.jobs import folder_job
from beaconframe.operators.conversion import read_json_fields
from beaconframe.plans.search.uses import box_uses
from beaconframe.runtime import run_concurrently, new_scratch_path
from beaconframe.sinks.tables import NO_FILE_LIMIT, FullRefreshTable
from beaconframe.sources.inputs import read_export_cells, read_summary, read_uploads

# A frequent-items sketch with this many counters has an error below 0.04% of the row count. With the
# threshold below, IDs with over 0.2% of the rows are always reported and those under 0.1% never are.
_SKETCH_COUNTERS = 10_000
HEAVY_HITTER_SHARE = 0.0015
_MAX_HEAVY_HITTERS = 1000
_MERGE_TASKS = 512


class ClientSample(NamedTuple):
    summary: DataFrame
    uploads: DataFrame


def find_heavy_hitters(df: DataFrame, id_column: str) -> DataFrame:
    """Find IDs with a disproportionate share of rows in a single pass that shuffles only fixed-size sketches.

    Each input split produces a sketch, so they are merged in two stages rather than by a single task.
    """
    ids = df.select(F.col(id_column).alias("id")).filter(F.col("id") != "")
    sketch = F.expr(f"approx_top_k_accumulate(id, {_SKETCH_COUNTERS})")
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_SKETCH_COUNTERS}), {_MAX_HEAVY_HITTERS})"
    )
    return (
        ids.groupBy(F.spark_partition_id() % _MERGE_TASKS)
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Group by a constant: a global aggregate would run on empty input, and Spark can't combine zero sketches.
        .groupBy(F.lit("all"))
        .agg(top_k.alias("top"), F.sum("rows").alias("total_rows"))
        .select(F.inline("top").alias("sender_id", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= HEAVY_HITTER_SHARE * F.col("total_rows"))
    )


def is_sampled(client_id: Column, fraction: float) -> Column:
    """Check sample membership by client ID hash alone. A smaller sample is always a subset of a larger one."""
    normalized_hash = F.shiftrightunsigned(F.xxhash64(client_id), 11) / float(2**53)
    return client_id.isNotNull() & (normalized_hash < fraction)


def write_client_sample(
    summary: DataFrame, uploads: DataFrame, folder: str, fraction: float = 0.1
) -> ClientSample:
    """Write all rows of the sampled clients to a data folder, keeping the two tables joinable."""
    spark = summary.sparkSession
    in_sample = is_sampled(F.col("client_id"), fraction)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        table = FullRefreshTable(spark, f"{folder}/{name}.parquet", df.schema)
        table.replace(df, NO_FILE_LIMIT)
        return table.read()

    sampled_uploads = (
        read_json_fields(uploads, [fields.CLIENT_ID])
        .filter(in_sample)
        .select(uploads.columns)
    )
    writes = [
        partial(write_table, "main_summary", summary.filter(in_sample)),
        partial(write_table, "pings", sampled_uploads),
    ]
    return ClientSample(*run_concurrently(spark, writes))


@folder_job
def approx_heavy_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Report heavy-hitter client and partner IDs in the summary, pings and search export."""
    inputs = {
        "main_summary": (read_summary(spark, folder), "client_id"),
        "pings": (
            read_json_fields(read_uploads(spark, folder), [fields.CLIENT_ID]),
            "client_id",
        ),
        "search_export": (
            box_uses(read_export_cells(spark, folder)),
            "partner_client_id",
        ),
    }
    reports = (
        find_heavy_hitters(*args).select(F.lit(name).alias("input_name"), "*")
        for name, args in inputs.items()
    )
    return reduce(DataFrame.unionByName, reports)


@folder_job
def client_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample 10% of clients for trial runs and count each client's rows in the written sample."""
    summary = read_summary(spark, folder)
    uploads = read_uploads(spark, folder)
    sample = write_client_sample(summary, uploads, new_scratch_path(spark, "sample"))
    summary_rows = sample.summary.select("client_id", F.lit(False).alias("is_ping"))
    ping_rows = read_json_fields(sample.uploads, [fields.CLIENT_ID]).select(
        "client_id", F.lit(True).alias("is_ping")
    )
    counts = F.count_if(~F.col("is_ping")).alias("summary_rows"), F.count_if(
        "is_ping"
    ).alias("ping_rows")
    return summary_rows.unionByName(ping_rows).groupBy("client_id").agg(*counts)
