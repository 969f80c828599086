"""Skew-tolerant window aggregates over each sender's preceding and following events."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconframe.functions.days import MICROS_PER_MINUTE
from beaconframe.operators.running import (
    MAX,
    MIN,
    MergeableAggregate,
    with_running_aggregate,
)
from beaconframe.operators.skew import HotKeys
from beaconframe.runtime import materialize

_TIME_BUCKET_MICROS = 10 * MICROS_PER_MINUTE


def time_bucket(timestamp_col: str) -> Column:
    """Return the index of the ten-minute bucket containing the timestamp."""
    return F.floor(F.unix_micros(timestamp_col) / _TIME_BUCKET_MICROS)


@dataclass(frozen=True)
class Timeline:
    """Events per non-null ``key``, ordered by a timestamp and then by tiebreaker columns.

    Non-skewed keys use a plain window. Events with hot keys are split into time buckets that are
    processed in parallel. Callers must first deduplicate each key's events on the order columns,
    which bounds the size of a bucket.
    """

    key: str
    order: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None
    is_extended: bool = False

    @classmethod
    def of(cls, events: DataFrame, key: str, order: Sequence[str]) -> "Timeline":
        events = materialize(events)
        hot_keys = HotKeys.find(events, key)
        if not hot_keys:
            return cls(key, tuple(order), events, None)
        is_hot = hot_keys.include(key)
        return cls(key, tuple(order), events.filter(~is_hot), events.filter(is_hot))

    def greatest_before(self, output_col: str, value: Column) -> "Timeline":
        """Add the maximum non-null ``value`` over the key's preceding events.

        To get the latest value, pass a struct that starts with the order columns.
        """
        return self._extend(output_col, MAX, value, backwards=False)

    def least_after(self, output_col: str, value: Column) -> "Timeline":
        """Add the minimum non-null ``value`` over the key's following events."""
        return self._extend(output_col, MIN, value, backwards=True)

    def events(self) -> DataFrame:
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def _extend(
        self,
        output_col: str,
        aggregator: MergeableAggregate,
        value: Column,
        backwards: bool,
    ) -> "Timeline":
        def add_aggregate(events: DataFrame, block: Column | None) -> DataFrame:
            return with_running_aggregate(
                events,
                output_col,
                aggregator,
                value,
                keys=[self.key],
                order=self.order,
                block=block,
                backwards=backwards,
            )

        timeline = replace(
            self, ordinary=add_aggregate(self.ordinary, None), is_extended=True
        )
        if self.hot is None:
            return timeline
        # A bucketed aggregate reads its input twice, so materialize to avoid doubling the work at each chained step.
        hot_events = materialize(self.hot) if self.is_extended else self.hot
        return replace(
            timeline, hot=add_aggregate(hot_events, time_bucket(self.order[0]))
        )
