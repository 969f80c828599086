import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from beaconframe.llm.reports import near_duplicates
from beaconframe.llm.simhash import (
    SimHashConfig,
    find_similar_pairs,
    drop_near_duplicates,
    compute_fingerprints,
)
from beaconframe.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    document,
    documents,
    own_columns,
    generate_prose,
    edge_case_texts,
    split_words,
)
from tests.support.compare import assert_same_rows, get_query_plan


def _reference_fingerprint(text, shingle_size=3):
    words = split_words(ascii_lower(text))
    shingles = (
        [
            words[start : start + shingle_size]
            for start in range(max(1, len(words) - shingle_size + 1))
        ]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _make_near_duplicate_chain():
    """Yield documents that each differ from the previous one by one word, so the first and last are dissimilar."""
    words = split_words(generate_prose(1, 600))
    for i in range(40):
        words[i * 15] = "changed"
        yield document(100 - i, " ".join(words))


ROWS = [
    *_make_near_duplicate_chain(),
    *(document(200 + i, generate_prose(2)) for i in range(25)),
    *EDGE_CASE_DOCUMENTS,
]


@pytest.fixture(scope="module")
def plain_groups():
    """Return each row's fingerprint and the row indices in its near-duplicate group, computed by brute force."""
    fingerprints = [_reference_fingerprint(row[1]) for row in ROWS]
    groups = [{index} for index in range(len(ROWS))]
    for i, j in combinations(range(len(ROWS)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            merged = groups[i] | groups[j]
            groups = [
                merged if index in merged else group
                for index, group in enumerate(groups)
            ]
    assert any(
        (fingerprints[i] ^ fingerprints[j]).bit_count() > 2
        for i, group in enumerate(groups)
        for j in group
    )
    return fingerprints, groups


def _min_doc_id(group):
    return min(
        (ROWS[index][0] for index in group if ROWS[index][0] is not None), default=None
    )


@settings(deadline=None, database=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=4), st.integers(1, 5))
def test_fingerprints_match_reference_implementation(texts, shingle_size):
    actual = compute_fingerprints(pa.array(texts), shingle_size).view("uint64")
    assert actual.tolist() == [
        _reference_fingerprint(text, shingle_size) for text in texts
    ]


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(0, 256), (2, 256), (2, 4), (3, 8)]
)
def test_finds_each_similar_pair_once_even_in_oversized_buckets(
    spark, distance, max_bucket
):
    rng = random.Random(distance)
    sparse_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(150)
    ]
    dense_masks = [
        sum(1 << bit for bit in (0, 1, 5, 6, 25, 30, 50, 63) if rng.random() < 0.5)
        for _ in range(150)
    ]
    values = sorted(
        {(0x0123456789ABCDEF ^ mask) - 2**63 for mask in sparse_masks + dense_masks}
    )
    expected = [
        pair
        for pair in combinations(values, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    ]
    fingerprints_df = create_local_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    assert_same_rows(
        find_similar_pairs(fingerprints_df, SimHashConfig(3, distance, max_bucket)),
        expected,
    )


def test_groups_match_brute_force_comparison(either_path, base, plain_groups):
    documents(either_path, ROWS).write.parquet(f"{base}/documents.parquet")
    expected = [
        (row[0], f"{fingerprint:016x}", _min_doc_id(group))
        for row, fingerprint, group in zip(ROWS, *plain_groups)
    ]
    assert_same_rows(near_duplicates(either_path, base), expected)


def test_deduplication_keeps_one_row_per_group_and_shuffles_text_once(
    large_path, base, plain_groups
):
    expected = {
        row for row, group in zip(ROWS, plain_groups[1]) if row[0] == _min_doc_id(group)
    }
    documents(large_path, ROWS).write.parquet(base)
    deduplicated_df = drop_near_duplicates(large_path.read.parquet(base))
    pre_shuffle_plan, *shuffles = re.split(
        r"Exchange\nInput .*\b(?:text|document)#", get_query_plan(deduplicated_df)
    )
    # Both branches must apply the filter before the shuffle to avoid shuffling every document's text.
    assert (
        len(shuffles) == 1
        and len(re.findall(r"\(\d+\) BroadcastHashJoin", pre_shuffle_plan)) == 2
    )
    assert_same_rows(own_columns(deduplicated_df), expected)


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
