"""Joins for skewed data, where one key, such as a cloned client, holds a large share of the rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from beaconframe.operators.membership import MembershipFilter
from beaconframe.runtime import BROADCAST_BYTES, HOT_KEY_ROWS, materialize

# A key below this share has fewer rows than an average task, even with 100,000 tasks.
_NEGLIGIBLE_SHARE = 1e-5
_BYTES_PER_CELL = 16
# Salts are hash-partitioned, so an even distribution needs several per task.
_SALTS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """The keys that have too many rows for one task.

    Keys are stored as hashes, which supports any type and length and keeps IDs out of query plans. A
    hash collision is harmless: a non-skewed key just gets skew handling it doesn't need.
    """

    hashes: tuple[int, ...] = ()

    @classmethod
    def find(cls, df: DataFrame, key: str, most_rows: int | None = None) -> "HotKeys":
        """Find keys with more than ``most_rows`` rows (default: the session limit) in one scan of the key column.

        A hot key must also exceed a minimum share of the rows, which bounds the number of hot keys.
        """
        counts = (
            df.filter(F.isnotnull(key))
            .groupBy(F.expr(_hash_sql(key)).alias("hash"))
            .count()
        )
        over_limit = counts.filter(
            F.col("count") > (most_rows or HOT_KEY_ROWS.of(df.sparkSession))
        )
        hot = over_limit.filter(
            F.col("count") > over_limit.agg(F.sum("count")).scalar() * _NEGLIGIBLE_SHARE
        )
        return cls(tuple(sorted(row["hash"] for row in hot.collect())))

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def include(self, key: str) -> Column:
        if not self.hashes:
            return F.lit(False)
        # A SQL string sends the list to the JVM in one call instead of one per value.
        return F.expr(
            f"{_hash_sql(key)} IN ({', '.join(f'{value}L' for value in self.hashes)})"
        )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Shuffle join (inner, left, semi or anti), salting the fact rows that have hot or null keys.

    The salt is a hash of the row and its input partition ID. This distributes both a key confined to
    one partition and exact duplicates from many partitions, and unlike a random salt it is
    deterministic across task retries. It reads every column, so select the needed ones first.
    Only lookup rows with hot keys are replicated, once per salt. Unless ``hot`` is given, the key
    column is scanned once to detect hot keys.
    """
    is_hot = (HotKeys.find(facts, key) if hot is None else hot).include(key)
    num_salts = _SALTS_PER_TASK * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fact_salt = F.when(
        is_hot | F.isnull(key), F.pmod(_row_hash(facts), num_salts)
    ).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    joined = facts.withColumn("_salt", fact_salt).join(
        lookup.withColumn("_salt", lookup_salts), [key, "_salt"], how
    )
    return joined.drop("_salt")


class Lookup:
    """A table with one or a few rows per key, materialized and measured once for joins to large fact tables.

    A small table is broadcast, which avoids shuffling the facts; Spark's adaptive execution switches
    to a broadcast only after that shuffle is written. Larger tables use a salted join, and for inner
    and semi joins a Bloom filter drops nearly all unmatched fact rows before the shuffle.
    """

    def __init__(self, df: DataFrame, key: str):
        self.key = key
        self.rows = materialize(df)
        self._is_small = _estimate_size_in_bytes(self.rows) <= BROADCAST_BYTES.of(
            df.sparkSession
        )

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``facts`` as the left side."""
        if self._is_small:
            return facts.join(F.broadcast(self.rows), self.key, how)
        if how in ("inner", "left_semi"):
            key_hash = F.expr(_hash_sql(self.key))
            facts = MembershipFilter(self.rows, key_hash).candidates(facts, key_hash)
        # Without the hint, Spark would still broadcast the table if it underestimated its size.
        return salted_join(facts, self.rows.hint("merge"), self.key, how)


def with_group_totals(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-key aggregates using a join, since a window would send all of a key's rows to one task."""
    return Lookup(df.groupBy(key).agg(*aggregates), key).join(df)


def _hash_sql(key: str) -> str:
    """Return SQL that hashes the key as a string, so equal numbers of different widths hash the same."""
    return f"xxhash64(CAST(`{key}` AS string))"


def _row_hash(df: DataFrame) -> Column:
    """Hash the partition ID and row, skipping columns with maps or variants, which Spark can't hash."""
    hashable_cols = [
        f"`{name}`"
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.hash(F.spark_partition_id(), *hashable_cols)


def _estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate the memory needed to hold the rows in a hash table."""
    row_size = F.lit(_BYTES_PER_CELL * len(df.columns)).cast("bigint")
    for field in df.schema:
        is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        if is_nested or isinstance(field.dataType, (StringType, BinaryType)):
            row_size += F.coalesce(
                F.octet_length(F.to_json(field.name) if is_nested else field.name),
                F.lit(0),
            )
    return df.agg(F.sum(row_size)).collect()[0][0] or 0
