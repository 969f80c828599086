from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from beaconframe.llm.tables import sanitize_text
from beaconframe.llm.tasks import SLICE_BYTES, make_text_udf, slice_text_batches
from beaconframe.llm.words import (
    CHARACTER_CLASSES,
    Words,
    class_histograms,
    hash_strings,
    line_counts,
)
from tests.llm.corpus import edge_case_texts, split_words


@settings(deadline=None, database=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=5))
def test_words_split_only_on_ascii_whitespace(texts):
    words = Words(pa.array(["cut off", *texts])[1:])
    assert words.values.to_pylist() == [
        word for text in texts for word in split_words(text)
    ]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from("ab"), max_size=24), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_detects_repeated_ngrams_only_within_each_text(word_lists, n):
    def count_words_in_repeated_ngrams(words):
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        counts = Counter(ngrams)
        return len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(n)
            }
        )

    actual = Words(pa.array(map(" ".join, word_lists))).in_repeated_windows(n)
    assert actual.tolist() == list(map(count_words_in_repeated_ngrams, word_lists))


def test_line_counts_ignore_blank_lines_and_preserve_carriage_returns():
    total_counts, duplicate_counts = line_counts(
        pa.array(["a\n\n \n\n \na\na\r\na", "a", ""])
    )
    assert (total_counts.tolist(), duplicate_counts.tolist()) == ([4, 1, 0], [2, 0, 0])


def test_class_histograms_count_code_points():
    (histogram,) = class_histograms(pa.array(["cut off", "aé中 ÉZ\t7.«#|🙂\u00a0"])[1:])
    expected = {
        "lower": 3,
        "upper": 2,
        "digit": 1,
        "space": 2,
        "punctuation": 2,
        "markup": 2,
        "other": 2,
    }
    assert dict(zip(CHARACTER_CLASSES, histogram)) == expected


def test_batch_slicing_preserves_text_boundaries_and_order():
    texts = [
        "a" * size
        for size in (0, SLICE_BYTES // 2, SLICE_BYTES // 2, 3 * SLICE_BYTES, 1, 0)
    ]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_text_batches([pa.record_batch({"text": texts})])
    ]
    assert slices == [texts[:2], texts[2:3], texts[3:4], texts[4:]]


def test_udf_hash_matches_spark_and_invalid_utf8_is_sanitized(spark):
    # The 0xFF byte is intentional: it is never valid in UTF-8.
    df = spark.sql("SELECT explode(array('é', CAST(X'61FF' AS string), NULL)) AS text")
    hash_udf = make_text_udf(
        spark, lambda texts: hash_strings(texts).view("int64"), "bigint"
    )
    actual = df.select(
        sanitize_text(), hash_udf(sanitize_text()) == F.xxhash64(sanitize_text())
    ).collect()
    assert actual == [("é", True), ("a\ufffd", True), ("", True)]
