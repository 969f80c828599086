"""Raking (iterative proportional fitting): weight a sample to match its population's marginal totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconframe.operators.skew import Lookup
from beaconframe.runtime import materialize

# Each adjustment adds a shuffle, and query planning slows down as the lineage grows.
_ADJUSTMENTS_PER_CHECKPOINT = 10


def raking_weights(
    units: DataFrame, in_sample_col: str, dimensions: Sequence[str], sweeps: int
) -> DataFrame:
    """Return the sampled units with a ``weight`` column, fitted in ``sweeps`` passes over the dimensions.

    Units with the same attributes get the same weight, so the fit runs on one row per sampled combination.
    """

    def marginal_total(value: Column, dimension: str) -> Column:
        return F.sum(value).over(Window.partitionBy(F.col("_cell")[dimension]))

    units_with_cell = materialize(units.withColumn("_cell", F.struct(*dimensions)))
    counts = units_with_cell.groupBy("_cell").agg(
        F.count("*").alias("population"), F.count_if(in_sample_col).alias("sample")
    )
    targets = F.struct(
        *(marginal_total(F.col("population"), name).alias(name) for name in dimensions)
    )
    cells = counts.select(
        "_cell", "sample", targets.alias("targets"), F.lit(1.0).alias("weight")
    ).filter("sample > 0")
    for step, dimension in enumerate(list(dimensions) * sweeps, 1):
        factor = F.col("targets")[dimension] / marginal_total(
            F.col("sample") * F.col("weight"), dimension
        )
        cells = cells.withColumn("weight", F.col("weight") * factor)
        if step % _ADJUSTMENTS_PER_CHECKPOINT == 0:
            cells = materialize(cells)
    weighted = Lookup(cells.select("_cell", "weight"), "_cell").join(
        units_with_cell.filter(in_sample_col)
    )
    return weighted.select(*units.columns, "weight")
