import math
from collections import Counter
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from beaconframe.llm.cross_entropy import ModelSettings, cross_entropy_difference
from beaconframe.llm.reports import target_likeness
from beaconframe.llm.tables import read_labels
from beaconframe.runtime import session_settings
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    document,
    documents,
    generate_prose,
    split_words,
)
from tests.support.compare import assert_same_rows

SETTINGS = ModelSettings(min_word_count=2, smoothing=50.0)
ROWS = [
    *(
        document(doc_id, generate_prose(doc_id, 150, "fr"), source="target")
        for doc_id in range(10)
    ),
    *(
        document(doc_id, generate_prose(doc_id, 150, lang), lang)
        for doc_id, lang in enumerate(["fr", "en"] * 5, 10)
    ),
    *EDGE_CASE_DOCUMENTS,
]


def _reference_scores(rows):
    """Yield leave-one-out scores, refitting the target and background models for each document."""
    doc_words = [split_words(ascii_lower(row[1])) for row in rows]
    target_mask = [row[3] == "target" for row in rows]
    word_counts = Counter(
        word
        for words, is_target in zip(doc_words, target_mask)
        if is_target
        for word in words
    )
    vocabulary = {
        word for word in word_counts if word_counts[word] >= SETTINGS.min_word_count
    }
    tokens = [
        [word if word in vocabulary else " unknown" for word in words] + [" end"]
        for words in doc_words
    ]
    bigrams = [list(zip([" end", *seq], seq)) for seq in tokens]
    scale = sum(
        len(seq) for seq, is_target in zip(tokens, target_mask) if is_target
    ) / sum(map(len, tokens))

    def compute_loss(doc_index, train_mask, weight):
        train_indices = [
            i for i, included in enumerate(train_mask) if included and i != doc_index
        ]
        unigram_counts = Counter(token for i in train_indices for token in tokens[i])
        bigram_counts = Counter(bigram for i in train_indices for bigram in bigrams[i])
        normalizer = weight * unigram_counts.total() + len(vocabulary) + 2

        def estimate_probability(context, token):
            prior = (
                SETTINGS.smoothing * (weight * unigram_counts[token] + 1) / normalizer
            )
            return (weight * bigram_counts[context, token] + prior) / (
                weight * unigram_counts[context] + SETTINGS.smoothing
            )

        return fmean(
            -math.log2(estimate_probability(*bigram)) for bigram in bigrams[doc_index]
        )

    for doc_index, row in enumerate(rows):
        target_loss = compute_loss(doc_index, target_mask, 1)
        background_loss = compute_loss(doc_index, [True] * len(rows), scale)
        yield row[0], target_mask[doc_index], len(
            tokens[doc_index]
        ), target_loss, background_loss, target_loss - background_loss


@pytest.mark.parametrize("chunk_tokens", [400, 2**20])
def test_scores_match_reference_regardless_of_chunk_size(spark, chunk_tokens):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        scores_df = cross_entropy_difference(
            documents(spark, ROWS), F.col("source") == "target", SETTINGS, chunk_tokens
        )
        scores = scores_df.collect()
    assert_same_rows(scores, _reference_scores(ROWS))
    fr_scores, en_scores = (
        [row.score for row in scores if row.doc_id in range(start, 20, 2)]
        for start in (10, 11)
    )
    assert max(fr_scores) < 0 < min(en_scores)


def test_large_target_vocabulary_includes_all_words_seen_twice(spark):
    """The target has two copies each of 220 texts of 10,000 synthetic words: over 2**21 distinct words."""
    text_expr = "array_join(transform(sequence(1, 10000), place -> concat('w', id div 2, '_', place)), ' ') AS text"
    docs = spark.range(441).selectExpr("id AS doc_id", text_expr)
    losses = dict(
        cross_entropy_difference(docs, F.col("doc_id") < 440)
        .select("doc_id", "target_loss")
        .collect()
    )

    def token_loss(bigram_count, token_count, context_count, num_docs):
        smoothing = ModelSettings().smoothing
        prior = smoothing * (token_count + 1) / (num_docs * 10_001 + 2_200_002)
        return -math.log2((bigram_count + prior) / (context_count + smoothing))

    oov_loss = (
        token_loss(0, 0, 440, 440)
        + 9999 * token_loss(0, 0, 0, 440)
        + token_loss(0, 440, 0, 440)
    ) / 10_001
    duplicate_loss = (
        token_loss(1, 1, 439, 439)
        + 9999 * token_loss(1, 1, 1, 439)
        + token_loss(1, 439, 1, 439)
    ) / 10_001
    assert losses == pytest.approx(
        dict.fromkeys(range(440), duplicate_loss) | {440: oov_loss}
    )


def test_scores_chunk_with_no_words(spark):
    rows = [
        document(1, None, source="target"),
        document(2, "", source="target"),
        document(3, " "),
    ]
    scores_df = cross_entropy_difference(
        documents(spark, rows), F.col("source") == "target", SETTINGS
    )
    assert_same_rows(scores_df, _reference_scores(rows))


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_DOCUMENTS[:5]], ids=["no rows", "no target"]
)
def test_scores_are_zero_without_target_documents(spark, rows):
    scores_df = cross_entropy_difference(documents(spark, rows), F.lit(None)).select(
        "doc_id", "score"
    )
    assert_same_rows(scores_df, [(row[0], 0.0) for row in rows])


def test_low_quality_docs_score_worse_than_high_quality_non_target_docs(
    spark, data_folders
):
    data_dir = data_folders["sample"]
    non_target_rows = (
        target_likeness(spark, data_dir)
        .filter("NOT is_target")
        .join(read_labels(spark, data_dir), "doc_id")
        .collect()
    )
    low_quality_scores, high_quality_scores = (
        [row.score for row in non_target_rows if row.quality == label]
        for label in (0, 1)
    )
    assert median(low_quality_scores) > median(high_quality_scores) + 0.5
