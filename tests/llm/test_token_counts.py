from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from beaconframe.llm.pieces import PieceCache, resolve_tokenizer_path
from beaconframe.llm.reports import (
    COUNTING_VOCABULARY,
    TRAINING_VOCABULARY,
    document_token_counts,
)
from beaconframe.llm.token_counts import MergeTable, TokenCounter, count_tokens
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, document, documents, edge_case_texts
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(COUNTING_VOCABULARY))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(
        Path(resolve_tokenizer_path(COUNTING_VOCABULARY)).read_text(encoding="utf-8")
    )


@pytest.mark.parametrize(
    ("word", "tokens"),
    [(b"", 0), (b"x", 1), (b"abc", 2), (b"ab", 1), (b"aaa", 1), (b"aaaa", 2)],
)
def test_merges_lowest_rank_first_and_breaks_ties_left_to_right(word, tokens):
    assert (
        MergeTable(
            [("b", "c"), ("a", "b"), ("ab", "c"), ("a", "a"), ("aa", "a")]
        ).tokens_in(word)
        == tokens
    )


@settings(deadline=None, database=None, max_examples=500)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=4))
def test_counts_match_tokenizers_library(counter, library_count, texts):
    assert counter.count(pa.array(texts)).tolist() == list(map(library_count, texts))


def test_report_handles_edge_cases_and_token_limit_boundary(spark, base, library_count):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        document(1, " the" * 1024),
        document(2, " the" * 1025),
    ]
    documents(spark, rows).write.parquet(f"{base}/documents.parquet")
    counts = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text, *_ in rows
    ]
    assert [count[2] for count in counts[-2:]] == [1024, 1025]
    assert_same_rows(
        document_token_counts(spark, base),
        [(*count, count[2] > 1024) for count in counts],
    )


def test_count_tokens_handles_empty_input(spark):
    assert (
        count_tokens(
            documents(spark, []), resolve_tokenizer_path(COUNTING_VOCABULARY)
        ).collect()
        == []
    )


def test_rejects_unsupported_vocabulary(spark):
    with pytest.raises(ValueError, match="plain BPE"):
        count_tokens(documents(spark, []), resolve_tokenizer_path(TRAINING_VOCABULARY))


def test_cache_resets_when_full_and_returns_correct_values():
    cache = PieceCache(max_bytes=300)
    cache_misses = []

    def compute_lengths(pieces):
        cache_misses.extend(pieces)
        return map(len, pieces)

    results = [
        cache.get(pieces, compute_lengths)
        for pieces in ([b"", b"a"], [b"a", b"", b"bc"], [b"a"])
    ]
    assert results == [[0, 1], [1, 0, 2], [1]]
    assert cache_misses == [b"", b"a", b"bc", b"a"]
