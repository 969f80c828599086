"""Bootstrap confidence interval for a mean, computed without materializing the resamples."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconframe.functions.usage import total
from beaconframe.runtime import materialize

_NUM_BLOCKS = 256


def bootstrap_mean_interval(
    df: DataFrame,
    value_col: str,
    resamples: int = 1000,
    level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return one row with ``count``, ``mean``, ``low`` and ``high``; the last three are null if there are no values.

    Sampling n of n rows with replacement is one multinomial draw over the distinct values. That draw
    is decomposed exactly: first across a fixed number of hash blocks, then within each block in parallel.
    The result depends on the seed but not on the input partitioning.
    """
    histogram = materialize(
        df.filter(F.isnotnull(value_col))
        .groupBy(F.col(value_col).alias("value"))
        .agg(F.count("*").alias("copies"))
        .withColumn("block", F.pmod(F.xxhash64("value"), F.lit(_NUM_BLOCKS)))
    )
    block_sizes = np.zeros(_NUM_BLOCKS, dtype=np.int64)
    for block_id, size in histogram.groupBy("block").agg(F.sum("copies")).collect():
        block_sizes[block_id] = size
    count = int(block_sizes.sum())
    block_draws = np.random.default_rng(seed).multinomial(
        count, block_sizes / max(count, 1), resamples
    )

    def resample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("value")
        block_index = block["block"][0].as_py()
        values = block["value"].to_numpy()
        probabilities = block["copies"].to_numpy() / block_sizes[block_index]
        rng = np.random.default_rng([seed, block_index + 1])
        # Draw resamples in batches to keep the count matrix at about a million cells.
        batches = np.array_split(
            block_draws[:, block_index],
            min(resamples, 1 + resamples * len(values) // 2**20),
        )
        sums = np.concatenate(
            [rng.multinomial(draws, probabilities) @ values for draws in batches]
        )
        return pa.table({"sums": [sums]})

    resample_means = (
        histogram.groupBy("block")
        .applyInArrow(resample_block, "sums array<double>")
        .select(F.posexplode("sums").alias("resample", "part"))
        .groupBy("resample")
        .agg((F.sum("part") / count).alias("mean"))
    )
    tail_probability = (1 - level) / 2
    bounds = resample_means.agg(
        F.percentile("mean", [tail_probability, 1 - tail_probability])
    ).scalar()
    return histogram.agg(
        total("copies").alias("count"),
        (F.sum(F.col("value") * F.col("copies")) / F.sum("copies")).alias("mean"),
    ).select("*", bounds[0].alias("low"), bounds[1].alias("high"))
