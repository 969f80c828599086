"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Two fingerprints within Hamming distance k differ in at most k of k + 3 blocks, so at least three blocks
match. Candidate pairs are generated by joining on every combination of three blocks, then verified
against the exact distance. Oversized buckets are split recursively on the bits not yet in the bucket key.
Splitting loses no pairs, and it terminates because fewer free bits allow fewer distinct fingerprints.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconframe.llm.tables import document_key, row_struct, sanitize_text
from beaconframe.llm.tasks import to_list_array, make_text_udf
from beaconframe.llm.words import Words, hash_strings
from beaconframe.operators.components import find_component_roots
from beaconframe.operators.membership import MembershipFilter
from beaconframe.operators.skew import salted_join
from beaconframe.runtime import materialize_as_table

_FINGERPRINT_BITS = 64
_SHARED_BLOCKS = 3
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. ``max_bucket`` caps the bucket size for pairwise comparison and never affects results."""

    shingle_words: int = 3
    max_distance: int = 2
    max_bucket: int = 256


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a bigint) and ``component_id`` for every row.

    ``component_id`` is the smallest id in the connected component of similar fingerprints. It is null
    only if no document in the component has an id. Null texts and texts without words have fingerprint 0.
    """
    members, groups = _cluster_documents(docs, config)
    assignments = salted_join(members, groups, "fingerprint")
    return assignments.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, even if rows are identical.

    A bounded-size membership filter flags candidate duplicates. Only those rows are shuffled for the
    exact check; the rest pass through without a shuffle. A saturated filter just shuffles more rows.
    """
    members, groups = _cluster_documents(docs, config)
    canonical_keys = materialize_as_table(
        groups.filter("is_root").select(F.col("leader").alias("key"))
    )
    count_deltas = members.selectExpr("key", "1 AS rows").union(
        canonical_keys.selectExpr("key", "-1")
    )
    duplicate_keys = (
        count_deltas.groupBy("key").agg(F.sum("rows").alias("rows")).filter("rows > 0")
    )

    keyed_docs = docs.select(
        document_key().alias("key"), row_struct(docs).alias("document")
    )
    key_hash = F.xxhash64("key")
    flagged_docs = MembershipFilter(duplicate_keys, key_hash).mark(
        keyed_docs, key_hash, "in_doubt"
    )
    # Avoid a semi join here: Spark would push it below the filter and shuffle every text.
    deduplicated = (
        flagged_docs.filter("in_doubt")
        .join(canonical_keys, "key")
        .dropDuplicates(["key"])
    )
    return (
        flagged_docs.filter("NOT in_doubt")
        .select("document.*")
        .union(deduplicated.select("document.*"))
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the 64-bit SimHash fingerprint of each text.

    A bit is set if it is set in the XXH64 hash of more than half of the text's shingles, counting
    duplicates. A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces.
    A shorter text forms a single shingle.
    """
    shingles, text_indices = _build_shingles(
        Words(pc.ascii_lower(texts)), shingle_words
    )
    hash_bytes = (
        hash_strings(shingles).astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)
    )
    row_offsets = text_indices * 256
    byte_histograms = (
        np.bincount(row_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack([histogram @ _BYTE_TO_BITS for histogram in byte_histograms])
    majority_bits = (
        2 * bit_counts > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def find_similar_pairs(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each ``(low, high)`` pair within ``max_distance`` once. ``fingerprint`` values must be distinct."""
    pair_dfs, parents = [], {0: _Blocking(tuple(range(_FINGERPRINT_BITS)), ())}
    pending = fingerprints.select("fingerprint", F.lit(0).alias("parent"))
    while parents:
        blockings = [
            child
            for parent in parents.values()
            for child in parent.split(config.max_distance)
        ]
        fanout = len(blockings) // len(parents)
        first_child = (
            F.array_position(
                _array_literal(list(parents), "int"), F.col("parent")
            ).cast("int")
            - 1
        ) * fanout
        exploded = pending.select(
            "fingerprint",
            F.explode(F.sequence(first_child, first_child + fanout - 1)).alias(
                "blocking"
            ),
        )
        key_mask = _array_literal(
            [~_bitmask(blocking.free) for blocking in blockings], "bigint"
        )[F.col("blocking")]
        bucket_key = F.struct(
            "blocking", F.col("fingerprint").bitwiseAND(key_mask).alias("bits")
        )
        bucketed = exploded.select(bucket_key.alias("bucket"), "fingerprint")
        bucket_sizes = materialize_as_table(
            bucketed.groupBy("bucket").count().filter("count > 1")
        )
        candidates = materialize_as_table(salted_join(bucketed, bucket_sizes, "bucket"))
        is_oversized = F.col("count") > config.max_bucket
        pair_dfs.append(
            _verify_candidate_pairs(
                candidates.filter(~is_oversized), blockings, config.max_distance
            )
        )
        pending = candidates.filter(is_oversized).select(
            "fingerprint", F.col("bucket.blocking").alias("parent")
        )
        parents = {
            row.parent: blockings[row.parent]
            for row in pending.select("parent").distinct().collect()
        }
    return reduce(DataFrame.unionByName, pair_dfs)


class _Blocking(NamedTuple):
    """A blocking scheme that buckets fingerprints by all bits except the ``free`` ones.

    A similar pair can share a bucket under several schemes. To avoid duplicates, it is emitted only by
    the scheme where the pair differs in at least one bit of every ``differing`` mask.
    """

    free: tuple[int, ...]
    differing: tuple[int, ...]

    def split(self, max_distance: int) -> list["_Blocking"]:
        """Split into child schemes, one for each combination of ``max_distance`` free blocks.

        A pair is assigned to the child whose free blocks are those where the pair differs, padded with
        the lowest-numbered remaining blocks.
        """
        n_blocks = max_distance + _SHARED_BLOCKS
        blocks = [self.free[index::n_blocks] for index in range(n_blocks)]
        return [
            _Blocking(
                tuple(bit for index in free_blocks for bit in blocks[index]),
                self.differing
                + tuple(
                    _bitmask(blocks[index])
                    for rank, index in enumerate(free_blocks)
                    if index > rank
                ),
            )
            for free_blocks in combinations(range(n_blocks), max_distance)
        ]


def _bitmask(bits: tuple[int, ...]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(-(2**bit) if bit == _FINGERPRINT_BITS - 1 else 2**bit for bit in bits)


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal from JSON, so it is sent to the JVM in one call and parsed once by the optimizer."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _verify_candidate_pairs(
    candidates: DataFrame, blockings: Sequence[_Blocking], max_distance: int
) -> DataFrame:
    differing_masks = _array_literal(
        [blocking.differing for blocking in blockings], "array<bigint>"
    )[F.col("bucket.blocking")]
    left = candidates.select("bucket", F.col("fingerprint").alias("low"))
    right = candidates.select("bucket", F.col("fingerprint").alias("high"))
    diff_bits = F.col("low").bitwiseXOR(F.col("high"))
    is_similar = (F.col("low") < F.col("high")) & (
        F.bit_count(diff_bits) <= max_distance
    )
    is_assigned_blocking = F.forall(
        differing_masks, lambda mask: mask.bitwiseAND(diff_bits) != 0
    )
    return (
        left.join(right, "bucket")
        .filter(is_similar & is_assigned_blocking)
        .select("low", "high")
    )


def _cluster_documents(
    docs: DataFrame, config: SimHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return ``(key, fingerprint)`` per row, and ``(fingerprint, leader, is_root)`` with one root per group.

    ``leader`` is the key of the group's canonical document. Fingerprints are deduplicated before comparison.
    """
    if config.max_bucket < 2**config.max_distance:
        raise ValueError("max_bucket must be at least 2 to the power of max_distance")
    fingerprint_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: compute_fingerprints(texts, config.shingle_words),
        "bigint",
    )
    fingerprinted = docs.select(
        document_key().alias("key"),
        fingerprint_udf(sanitize_text()).alias("fingerprint"),
    )
    members = materialize_as_table(fingerprinted)
    sort_key = F.struct(F.isnull("key.doc_id").alias("has_no_id"), "key")
    fingerprints = materialize_as_table(
        members.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    roots = find_component_roots(
        find_similar_pairs(fingerprints, config), "low", "high"
    ).withColumnRenamed("node", "fingerprint")
    components = fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = materialize_as_table(components)
    canonical_keys = components.groupBy("root").agg(
        F.min("first")["key"].alias("leader")
    )
    groups = salted_join(
        components.select("fingerprint", "root"), canonical_keys, "root"
    )
    return members, groups.select(
        "fingerprint",
        "leader",
        (F.col("fingerprint") == F.col("root")).alias("is_root"),
    )


def _build_shingles(words: Words, shingle_words: int) -> tuple[pa.Array, np.ndarray]:
    """Return the shingles of all texts and the index of each shingle's source text."""
    space = pa.scalar(" ", words.values.type)
    n_windows = max(0, len(words.values) - shingle_words + 1)
    windows = pc.binary_join_element_wise(
        *(words.values[offset:][:n_windows] for offset in range(shingle_words)), space
    )
    in_same_text = words.owners[:n_windows] == words.owners[shingle_words - 1 :]
    short_indices = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    short_texts = pc.binary_join(
        to_list_array(words.values, words.counts).take(short_indices), space
    )
    return (
        pa.concat_arrays([windows.filter(in_same_text), short_texts]),
        np.r_[words.owners[:n_windows][in_same_text], short_indices],
    )
