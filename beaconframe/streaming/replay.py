"""Replay historical data through a streaming job, with restarts, to validate a change before deployment."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconframe.sinks.tables import write_split
from beaconframe.sources import folders
from beaconframe.streaming.job import StreamJob

NUM_BATCHES = 3


def assign_unordered_batches(*columns: str, num_batches: int = NUM_BATCHES) -> Column:
    """Assign batch IDs by hash to simulate out-of-order arrival, the worst case for a job."""
    return F.pmod(
        F.xxhash64(*(columns or ("document_id", "stored_at"))), F.lit(num_batches)
    )


def assign_batches_by_stored_at(
    df: DataFrame, num_batches: int = NUM_BATCHES
) -> Column:
    """Assign batch IDs in ``stored_at`` order, producing batches of roughly equal size."""
    stored_at_micros = F.unix_micros("stored_at")
    quantiles = [n / num_batches for n in range(1, num_batches + 1)]
    bounds = df.agg(
        F.percentile_approx(stored_at_micros, quantiles, accuracy=100)
    ).collect()[0][0]
    return sum(
        ((stored_at_micros > bound).cast("int") for bound in (bounds or [])[:-1]),
        F.lit(0),
    )


def replay(
    job: StreamJob, df: DataFrame, batch_col: Column, write_fn: Callable = write_split
) -> DataFrame:
    """Replay all rows unchanged, one batch at a time, and return the job's output.

    ``write_fn`` writes rows partitioned by a column, in the job's input format. The job is stopped
    while a batch's files are moved into its input directory, so it never reads a partial batch.
    """
    spark = job.spark
    with folders.working_folder(spark, "replay") as work_dir:
        staging_dir = f"{work_dir}/waiting"
        input_dir = f"{work_dir}/inbox"
        write_fn(df.withColumn("batch", batch_col), staging_dir, "batch")
        folders.create(spark, input_dir)
        streams = job.follow(input_dir)
        batch_paths = folders.partitions(spark, staging_dir, "batch")
        for batch_id in sorted(batch_paths, key=int):
            folders.rename(spark, batch_paths[batch_id], f"{input_dir}/{batch_id}")
            job.catch_up(*streams)
    return job.read()
