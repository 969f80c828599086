"""As-of join with aggregation: sum facts by the value in effect for their key at their timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beaconframe.operators.skew import HotKeys
from beaconframe.operators.timeline import time_bucket
from beaconframe.runtime import materialize


def totals_as_of(
    facts: DataFrame,
    changes: DataFrame,
    *,
    key: str,
    time: str,
    value: str,
    by: Sequence[str],
    sums: Sequence[str]
) -> DataFrame:
    """Sum the ``sums`` columns per ``key``, ``by`` and the ``value`` of the key's latest change at or before ``time``.

    ``changes`` must have one non-null value per key and time; facts before the first change get a null value.
    Neither input may have a null key or time. The inputs are unioned and sorted per key, which avoids
    join fan-out. Hot keys are split into time slices that run in parallel, and their facts are
    pre-aggregated per timestamp, which bounds the slice size even with many duplicates.
    """
    facts, changes = facts.select(key, time, *by, *sums), materialize(
        changes.select(key, time, value)
    )
    sum_exprs = [F.sum(name).alias(name) for name in sums]

    def aggregate_as_of(
        facts: DataFrame, changes: DataFrame, *partition_cols: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            time, F.asc_nulls_last(value)
        )
        latest_value = F.last(value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        merged = facts.withColumn("_is_fact", F.lit(True)).unionByName(
            changes, allowMissingColumns=True
        )
        return (
            merged.withColumn(value, latest_value)
            .filter("_is_fact")
            .groupBy(key, *by, value)
            .agg(*sum_exprs)
        )

    hot_keys = HotKeys.find(facts.select(key).union(changes.select(key)), key)
    if not hot_keys:
        return aggregate_as_of(facts, changes, key)

    is_hot = hot_keys.include(key)

    def slice_hot_rows(df: DataFrame) -> DataFrame:
        return df.filter(is_hot).withColumn("_slice", time_bucket(time))

    # Seed each slice with the last value from the preceding slices. That row has a null time, so it sorts first.
    preceding_slices = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_values = (
        slice_hot_rows(facts)
        .select(key, "_slice")
        .distinct()
        .unionByName(slice_hot_rows(changes), allowMissingColumns=True)
        .groupBy(key, "_slice")
        .agg(F.max_by(value, F.when(F.isnotnull(value), F.col(time))).alias(value))
        .withColumn(value, F.last(value, ignorenulls=True).over(preceding_slices))
    )
    hot_facts = slice_hot_rows(facts.groupBy(key, time, *by).agg(*sum_exprs))
    hot_changes = slice_hot_rows(changes).unionByName(
        initial_values, allowMissingColumns=True
    )
    non_hot_totals = aggregate_as_of(
        facts.filter(~is_hot), changes.filter(~is_hot), key
    )
    return non_hot_totals.unionByName(
        aggregate_as_of(hot_facts, hot_changes, key, "_slice")
    )
