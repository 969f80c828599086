"""A Bloom filter for dropping rows before a shuffle, small enough to broadcast for any number of keys."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconframe.runtime import BROADCAST_BYTES

_BYTES_PER_SLOT = 32
_MIN_SLOTS = 64
# Offsets of the three 6-bit hash fields that select which bits to set within a slot.
_BIT_FIELD_OFFSETS = (40, 48, 56)


class MembershipFilter:
    """A blocked Bloom filter over 64-bit hashes, with its slot count capped by the broadcast limit.

    Each member sets three bits in its slot's 64-bit word, and only occupied slots are stored. There are
    no false negatives, and false positives are rare while the set is small. Beyond about five members
    per slot the false positive rate exceeds 1%, so follow the filter with an exact join.
    """

    def __init__(self, members: DataFrame, key_hash: Column):
        self._slots = max(
            _MIN_SLOTS, BROADCAST_BYTES.of(members.sparkSession) // _BYTES_PER_SLOT
        )
        self._words = members.groupBy(self._slot(key_hash).alias("_slot")).agg(
            F.bit_or(_slot_bitmask(key_hash)).alias("_word")
        )

    def mark(self, df: DataFrame, key_hash: Column, output_col: str) -> DataFrame:
        """Add a boolean column that is false if the hash is definitely not a member, and true otherwise."""
        probe_hash = F.col("_hash")
        joined = df.withColumn("_hash", key_hash).join(
            F.broadcast(self._words), self._slot(probe_hash) == F.col("_slot"), "left"
        )
        might_contain = F.isnotnull("_word") & (
            F.col("_word").bitwiseAND(_slot_bitmask(probe_hash))
            == _slot_bitmask(probe_hash)
        )
        return joined.withColumn(output_col, might_contain).drop(
            "_hash", "_slot", "_word"
        )

    def candidates(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose hash may be a member."""
        return (
            self.mark(df, key_hash, "_may_belong")
            .filter("_may_belong")
            .drop("_may_belong")
        )

    def _slot(self, key_hash: Column) -> Column:
        return F.pmod(key_hash, self._slots)


def _slot_bitmask(key_hash: Column) -> Column:
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftrightunsigned(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_FIELD_OFFSETS
    )
    return reduce(
        lambda left, right: left.bitwiseOR(right),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
