"""Rolling 32-day activity bitmasks per key, computed for all days at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASK_DAYS = 32


def compute_activity_masks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return an ``activity`` bitmask for each key and ``day`` with a row in the last 32 days; bit n means n days ago.

    This shuffles one integer per key and 32-day block instead of one row per active day. Each block
    is combined with the previous one before being exploded into days, so plain counts over the
    masks can replace distinct counts.
    """
    day_number = F.unix_date("day")
    day_bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        MASK_DAYS - 1 - F.pmod(day_number, MASK_DAYS),
    )
    blocks = df.groupBy(*keys, F.floor(day_number / MASK_DAYS).alias("block")).agg(
        F.bit_or(day_bit).alias("bits")
    )

    block, bits = F.col("block"), F.col("bits")
    next_block_carry = F.struct(
        (block + 1).alias("block"), F.shiftleft(bits, MASK_DAYS).alias("bits")
    )
    days_left = F.col("days_left")
    return (
        blocks.select(*keys, F.inline(F.array(F.struct(block, bits), next_block_carry)))
        .groupBy(*keys, "block")
        .agg(F.bit_or(bits).alias("bits"))
        .withColumn("days_left", F.explode(F.sequence(F.lit(0), F.lit(MASK_DAYS - 1))))
        .select(
            *keys,
            F.date_from_unix_date(
                ((block + 1) * MASK_DAYS - 1 - days_left).cast("int")
            ).alias("day"),
            F.call_function("shiftrightunsigned", bits, days_left)
            .bitwiseAND(2**MASK_DAYS - 1)
            .alias("activity"),
        )
        .filter("activity != 0")
    )


def active_within(days: int) -> Column:
    """Check whether a ``compute_activity_masks`` row has activity in the last ``days`` days, including its own day."""
    if not 1 <= days <= MASK_DAYS:
        raise ValueError(f"a window is 1 to {MASK_DAYS} days long, not {days}")
    return F.col("activity").bitwiseAND(2**days - 1) != 0
