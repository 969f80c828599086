import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from beaconframe.llm.pieces import resolve_tokenizer_path
from beaconframe.llm.reports import (
    COUNTING_VOCABULARY,
    TRAINING_VOCABULARY,
    export_token_ids,
)
from beaconframe.llm.simple8b import (
    IDS_PER_BLOCK,
    SELECTOR_COUNTS,
    ESCAPE_THRESHOLD,
    SELECTOR_BIT_WIDTHS,
    PackedIds,
    PackedValues,
)
from beaconframe.llm.token_shards import Frame, TextEncoder, read_token_shards
from beaconframe.runtime import session_settings
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    generate_prose,
    edge_case_texts,
)

_ids = st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))
_edge_ids = st.sampled_from([0, ESCAPE_THRESHOLD - 1, ESCAPE_THRESHOLD, 2**32 - 1])
_runs = st.lists(
    st.tuples(_ids | _edge_ids, st.sampled_from([1, 1, 2, 7, 300, IDS_PER_BLOCK])),
    max_size=12,
)


@pytest.fixture(scope="module", params=[TRAINING_VOCABULARY, COUNTING_VOCABULARY])
def encoders(request):
    path = resolve_tokenizer_path(request.param)
    return TextEncoder(
        Path(path).read_text(encoding="utf-8"), end_id=2
    ), Tokenizer.from_file(path)


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_fills_exactly_one_word(selector):
    count = int(SELECTOR_COUNTS[selector])
    width = int(SELECTOR_BIT_WIDTHS[selector])
    packed = PackedValues.of(np.full(count, min(2**width, 2**32) - 1, np.uint32))
    assert packed.words.tolist() == [selector << 60 | 2 ** (count * min(width, 32)) - 1]


def test_large_id_is_escaped_without_increasing_bit_width():
    packed = PackedIds.of(
        np.array([2] * 15 + [ESCAPE_THRESHOLD + 5] + [2] * 14, np.uint32)
    )
    assert packed.slots.words.tolist() == [3 << 60 | (2**60 - 1) ^ (3 << 30)]
    assert packed.escapes.words.tolist() == [15 << 60 | 5]


@settings(deadline=None, database=None, max_examples=200)
@given(_runs, st.data())
def test_packed_ids_round_trip_for_any_range(runs, data):
    ids = np.array([value for value, length in runs for _ in range(length)], np.uint32)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    packed = PackedIds.of(ids)
    assert packed.unpack(0, len(ids)).tolist() == ids.tolist()
    assert packed.unpack(start, stop).tolist() == ids[start:stop].tolist()


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=4))
def test_piecewise_encoding_matches_library_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    ids, lengths = encoder.encode(pa.array(texts))
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


def test_rejects_tokenizer_that_merges_across_pieces():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TRAINING_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    with pytest.raises(ValueError, match="joins words"):
        TextEncoder(tokenizer.to_str(), end_id=2)


def test_detects_corrupt_frame():
    content = bytearray(
        Frame(
            pa.array([None, -5]), np.array([1, 2]), PackedIds.of(np.uint32([2, 9, 2]))
        ).to_bytes()
    )
    assert Frame.from_bytes(bytes(content)).doc_ids.to_pylist() == [None, -5]
    content[100] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        Frame.from_bytes(bytes(content))


def test_multiple_shards_are_read_as_one_ordered_stream(spark, tmp_path):
    rows = [
        document(i * 37 % 101, generate_prose(i, 30)) for i in range(101)
    ] + EDGE_CASE_DOCUMENTS
    path = tmp_path / "with space"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        actual = sorted(
            export_token_ids(documents(spark, rows), str(path)).collect(),
            key=lambda row: row.start,
        )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TRAINING_VOCABULARY))
    encoded = [
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2])
        for row in rows
    ]
    expected = [
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))) for doc_id, ids in encoded
    ]
    assert sorted(
        ((row.doc_id, row.n_tokens, row.ids_crc32) for row in actual), key=repr
    ) == sorted(expected, key=repr)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    shard_files = list((path / "shards").glob("*.s8b"))
    assert len(shard_files) > 1
    (path / "shards" / "left-by-a-lost-task.s8b").write_bytes(
        shard_files[0].read_bytes()
    )
    assert read_token_shards(spark, str(path)).count() == len(rows)
    with pytest.raises(FileExistsError):
        export_token_ids(documents(spark, rows), str(path))


def test_export_handles_empty_input(spark, base):
    assert export_token_ids(documents(spark, []), base).collect() == []
