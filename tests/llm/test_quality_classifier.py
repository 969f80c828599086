import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from beaconframe.llm.factorization_machine import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
)
from beaconframe.llm.quality_classifier import QualityClassifier
from beaconframe.llm.reports import quality_scores
from beaconframe.llm.tables import read_documents, read_labels
from beaconframe.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, document, documents, generate_prose
from tests.support.compare import assert_same_rows


def _to_sparse(dense):
    row_indices, feature_indices = np.nonzero(dense)
    return SparseRows(
        len(dense), row_indices, feature_indices, dense[row_indices, feature_indices]
    )


def _make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, label int")


@pytest.fixture(scope="module")
def sample_scores(spark, data_folders):
    return quality_scores(spark, data_folders["sample"]).collect()


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=12), rng.normal(size=(4, 12))
    )
    dense = rng.normal(size=(6, 12)) * (
        rng.random((6, 12)) < np.linspace(1, 0, 6)[:, None]
    )
    pair_weights = model.factors.T @ model.factors
    interactions = sum(
        pair_weights[i, j] * dense[:, i] * dense[:, j]
        for i, j in combinations(range(12), 2)
    )
    assert model.log_odds(_to_sparse(dense)) == pytest.approx(
        model.bias + dense @ model.weights + interactions
    )


def test_factorization_machine_learns_xor():
    xor_features = _to_sparse(
        np.array([[1.0, 0, 1, 0], [1, 0, 0, 1], [0, 1, 1, 0], [0, 1, 0, 1]])
    )
    model = FactorizationMachine.fit(
        xor_features, np.array([0.0, 1, 1, 0]), 4, TrainingConfig()
    )
    assert model.probabilities(xor_features) == pytest.approx([0, 1, 1, 0], abs=0.1)


def test_held_out_predictions_meet_minimum_recall(spark, data_folders, sample_scores):
    labels = dict(
        read_labels(spark, data_folders["sample"]).select("doc_id", "quality").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in sample_scores
    )
    assert all(row.predicted == (row.score >= 0.3) for row in sample_scores)
    for label, min_recall in ((0, 0.8), (1, 0.95)):
        predictions = [
            row.predicted
            for row in sample_scores
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) / len(predictions) >= min_recall


def test_scores_ignore_held_out_labels_language_source_and_partitioning(
    spark, data_folders, base, sample_scores
):
    is_held_out = F.col("doc_id").isin(
        [row.doc_id for row in sample_scores if row.held_out]
    )
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    read_labels(spark, data_folders["sample"]).withColumn(
        "quality", flipped_label
    ).write.parquet(f"{base}/labels.parquet")
    docs = read_documents(spark, data_folders["sample"]).withColumns(
        {"lang": F.lit("xx"), "source": F.lit("one")}
    )
    docs.repartition(3).write.parquet(f"{base}/documents.parquet")
    assert_same_rows(quality_scores(spark, base), sample_scores)


def test_learns_metadata_features_and_scores_edge_case_rows(spark):
    rows = [
        document(
            doc_id, generate_prose(doc_id // 2), source=("spam", "web")[doc_id % 2]
        )
        for doc_id in range(60)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(40)] + [
        (0, 0),
        (-1, 0),
        (-2, None),
        (-6, 1),
        (None, 1),
        (99, 1),
    ]
    docs = documents(spark, rows + EDGE_CASE_DOCUMENTS)
    scores = (
        QualityClassifier.fit(docs, _make_labels_df(spark, labels), [F.col("source")])
        .score(docs)
        .collect()
    )
    assert_same_rows(
        [row[:1] for row in scores], [row[:1] for row in rows + EDGE_CASE_DOCUMENTS]
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert all(
        round(row.score) == row.doc_id % 2
        for row in scores
        if row.doc_id in range(40, 60)
    )


@pytest.mark.parametrize(
    ("bounds", "examples"), [({"max_rows": 3}, 3), ({"max_cells": 60}, 2)]
)
def test_training_sample_respects_size_limits(spark, bounds, examples):
    """An empty text takes 28 feature matrix cells, and the initial bias is the sample's smoothed log-odds."""
    docs = documents(spark, [document(doc_id, "") for doc_id in range(10)])
    labels_df = _make_labels_df(spark, [(doc_id, 1) for doc_id in range(10)])
    model = QualityClassifier.fit(
        docs, labels_df, training=TrainingConfig(steps=0), **bounds
    )
    assert np.exp(model.machine.bias) == pytest.approx([examples + 1])


def test_scores_default_to_one_half_without_training_data(spark):
    model = QualityClassifier.fit(documents(spark, []), _make_labels_df(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert model.score(documents(spark, EDGE_CASE_DOCUMENTS[:2])).collect() == [
        (-1, 0.5),
        (-2, 0.5),
    ]
