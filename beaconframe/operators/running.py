"""Running sums, minima and maxima over groups that may be too large for one task."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconframe.runtime import materialize_as_table

_BLOCKS_PER_LOG_UNIT = 256


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results can be merged. Null represents empty input."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    F.sum, lambda left, right: F.coalesce(left + right, left, right)
)
MIN = MergeableAggregate(F.min, F.least)
MAX = MergeableAggregate(F.max, F.greatest)


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    aggregator: MergeableAggregate,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None,
    backwards: bool = False,
    whole: str | None = None,
) -> DataFrame:
    """Add ``output_col``: ``value`` aggregated over the group's strictly preceding rows, or null if none.

    ``block`` splits each group into contiguous blocks, so it must be non-decreasing in ``order``. Blocks
    are aggregated independently, and a second window over one row per block supplies the aggregate of
    the preceding blocks. If ``block`` is None, each group is one block. ``backwards`` aggregates the
    following rows instead, and ``whole`` names an extra column for the aggregate over the entire group.
    """
    direction = F.desc if backwards else F.asc

    def build_window_exprs(
        expr: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols)
        preceding = window.orderBy(*map(direction, order_cols)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        aggregate = aggregator.aggregate(expr)
        return {output_col: aggregate.over(preceding)} | (
            {whole: aggregate.over(window)} if whole else {}
        )

    if block is None:
        return df.withColumns(build_window_exprs(value, keys, order))

    # A struct join key is null-safe, so groups with a null key still match their block.
    block_key = F.struct(*keys, "_block").alias("_piece")
    with_block = df.withColumn("_block", block)
    block_totals = with_block.groupBy(*keys, "_block").agg(
        aggregator.aggregate(value).alias("_folded")
    )
    block_prefixes = block_totals.withColumns(
        build_window_exprs(F.col("_folded"), keys, ["_block"])
    ).select(
        block_key, F.col(output_col).alias("_carried"), *([whole] if whole else [])
    )
    within_block = with_block.select(*df.columns, block_key).withColumn(
        output_col, build_window_exprs(value, ["_piece"], order)[output_col]
    )
    merged = aggregator.merge(F.col(output_col), F.col("_carried"))
    return (
        within_block.join(block_prefixes, "_piece")
        .withColumn(output_col, merged)
        .drop("_piece", "_carried")
    )


def with_global_rank(df: DataFrame, output_col: str, order: Sequence[str]) -> DataFrame:
    """Add a zero-based global row number in the given order, avoiding a single-partition sort."""
    partitioned = materialize_as_table(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    ranked = with_running_aggregate(
        partitioned,
        output_col,
        SUM,
        F.lit(1),
        keys=[],
        order=order,
        block=F.col("_range"),
    )
    return ranked.fillna({output_col: 0}).drop("_range")


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add ``below`` and ``total`` to a histogram with one row per group and distinct numeric value.

    ``below`` sums ``count_col`` over the group's smaller values, and ``total`` over all its values.
    Blocks are log-scaled, so 64-bit numbers produce at most 23,000 of them.
    """
    magnitude = F.floor(
        F.log1p(F.abs(F.col(value_col).cast("double"))) * _BLOCKS_PER_LOG_UNIT
    )
    block = F.when(F.col(value_col) < 0, -magnitude).otherwise(magnitude)
    cumulative = with_running_aggregate(
        histogram,
        "below",
        SUM,
        F.col(count_col),
        keys=keys,
        order=[value_col],
        block=block,
        whole="total",
    )
    return cumulative.fillna({"below": 0})


def ranked_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct values with ``copies``, ``below`` and ``total``, for exact quantiles.

    Spark's exact ``percentile`` would hold all distinct values of a group in one task's memory.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    return with_cumulative_counts(histogram, keys, value_col, "copies")


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Build an aggregate over ``ranked_values`` that returns the value at a one-based ascending rank."""
    return F.max(F.when(F.col("below") < rank, F.col(value_col)))
