"""Document quality classifier: a factorisation machine over word, text structure and metadata features.

Pairwise terms capture feature interactions. For example, a high markup ratio may be normal in a short
text but indicate low quality in a long one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconframe.llm.factorization_machine import (
    FactorizationMachine,
    SparseRows,
    TrainingConfig,
)
from beaconframe.llm.tables import sanitize_text
from beaconframe.llm.tasks import to_list_array, make_text_udf
from beaconframe.llm.words import (
    CHARACTER_CLASSES,
    Words,
    class_histograms,
    hash_strings,
    line_counts,
)
from beaconframe.runtime import materialize_as_table

MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_CELLS = 5_000_000

_WORD_BUCKETS = 2**16
_NUM_STATISTICS = len(CHARACTER_CLASSES) + 7
_NUM_KNOTS = 9
_METADATA_BUCKETS = 2**10
_FIRST_METADATA_FEATURE = _WORD_BUCKETS + _NUM_STATISTICS * _NUM_KNOTS
_REPEAT_WINDOW = 4


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """A trained quality model. Each ``metadata`` expression is a categorical feature; null is its own category."""

    machine: FactorizationMachine
    metadata: Sequence[Column]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column] = (),
        max_rows: int = MAX_TRAINING_ROWS,
        max_cells: int = MAX_TRAINING_CELLS,
        training: TrainingConfig = TrainingConfig(),
    ) -> "QualityClassifier":
        """Train a classifier on ``labels``, which has a ``doc_id`` and a binary ``label`` (0 or 1).

        The model is fitted in memory on a sample selected by id hash, capped at ``max_rows`` labelled
        documents and ``max_cells`` non-zero features in total. Null labels and labels with no matching
        document are ignored, and multiple labels for a document are averaged. If there are no labels,
        every score is 0.5.
        """
        valid_labels = (
            labels.select("doc_id", "label")
            .dropna()
            .join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        mean_labels = valid_labels.groupBy("doc_id").agg(
            F.avg(F.col("label").cast("double")).alias("label")
        )
        sampled_labels = (
            mean_labels.withColumn("draw", F.xxhash64("doc_id"))
            .orderBy("draw")
            .limit(max_rows)
        )
        sample = _inputs(docs, metadata).join(F.broadcast(sampled_labels), "doc_id")

        features_udf = make_text_udf(
            docs.sparkSession,
            _extract_feature_lists,
            "features array<int>, values array<float>",
        )
        features_col = features_udf("text", "metadata").alias("cells")
        examples = materialize_as_table(
            sample.select(
                "draw", F.xxhash64("text").alias("tie"), "label", features_col
            )
        )
        sort_keys = ("draw", "tie", "cells")
        running_window = Window.orderBy(*sort_keys).rowsBetween(
            Window.unboundedPreceding, 0
        )
        with_totals = (
            examples.orderBy(*sort_keys)
            .limit(max_rows)
            .withColumn("n", F.sum(F.size("cells.values")).over(running_window))
        )
        table = (
            with_totals.filter(F.col("n") <= max_cells)
            .select("label", "cells.*")
            .toArrow()
        )

        row_indices = pc.list_parent_indices(
            table["features"].combine_chunks()
        ).to_numpy()
        features, values = (
            pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")
        )
        n_features = _FIRST_METADATA_FEATURE + len(metadata) * _METADATA_BUCKETS
        matrix = SparseRows(len(table), row_indices, features, values)
        return cls(
            FactorizationMachine.fit(
                matrix, table["label"].to_numpy(), n_features, training
            ),
            metadata,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, without a shuffle.

        Every row is scored, including rows with no text.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.machine)
        score_udf = make_text_udf(
            docs.sparkSession,
            lambda *columns: broadcast_model.value.probabilities(
                _extract_features(*columns)
            ),
            "double",
        )
        return _inputs(docs, self.metadata).select(
            "doc_id", score_udf("text", "metadata").alias("score")
        )


def _inputs(docs: DataFrame, metadata: Sequence[Column]) -> DataFrame:
    features = (
        _FIRST_METADATA_FEATURE
        + i * _METADATA_BUCKETS
        + F.pmod(F.xxhash64(column), _METADATA_BUCKETS)
        for i, column in enumerate(metadata)
    )
    return docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        F.array(*features).cast("array<bigint>").alias("metadata"),
    )


def _extract_feature_lists(texts: pa.Array, metadata: pa.ListArray) -> dict:
    matrix = _extract_features(texts, metadata)
    order = np.argsort(matrix.rows, kind="stable")
    sizes = np.bincount(matrix.rows, minlength=matrix.count)
    return {
        "features": to_list_array(matrix.features[order], sizes),
        "values": to_list_array(matrix.values[order], sizes),
    }


def _extract_features(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build the sparse feature matrix for a batch of texts.

    Words are hashed into buckets and weighted by the square root of their relative frequency. Text
    statistics are linearly interpolated between two adjacent knots. Metadata is one-hot encoded.
    """
    words = Words(texts)
    buckets = (hash_strings(pc.ascii_lower(words.distinct)) % _WORD_BUCKETS).astype(
        np.int64
    )
    pair_keys, pair_counts = np.unique(
        words.owners * _WORD_BUCKETS + buckets[words.codes], return_counts=True
    )
    word_rows, word_features = np.divmod(pair_keys, _WORD_BUCKETS)

    positions = _compute_text_statistics(
        texts, words, np.bincount(word_rows, minlength=len(texts))
    ) * (_NUM_KNOTS - 1)
    lower_knots = np.minimum(positions.astype(np.int64), _NUM_KNOTS - 2)
    knot_features = (
        _WORD_BUCKETS + np.arange(_NUM_STATISTICS) * _NUM_KNOTS + lower_knots
    ).ravel()
    fractions = (positions - lower_knots).ravel()
    statistic_rows = np.repeat(np.arange(len(texts)), _NUM_STATISTICS)

    categories = metadata.flatten().to_numpy()
    category_rows = np.repeat(
        np.arange(len(texts)), metadata.value_lengths().to_numpy()
    )
    return SparseRows(
        len(texts),
        np.concatenate([word_rows, statistic_rows, statistic_rows, category_rows]),
        np.concatenate([word_features, knot_features, knot_features + 1, categories]),
        np.concatenate(
            [
                np.sqrt(pair_counts / words.counts[word_rows]),
                1 - fractions,
                fractions,
                np.ones(len(categories)),
            ]
        ),
    )


def _compute_text_statistics(
    texts: pa.Array, words: Words, n_distinct_words: np.ndarray
) -> np.ndarray:
    """Return one row of statistics per text, scaled and clipped to [0, 1]."""
    class_counts, (total_lines, repeated_lines) = class_histograms(texts), line_counts(
        texts
    )
    n_chars, n_words, n_lines = (
        np.maximum(count, 1)
        for count in (class_counts.sum(axis=1), words.counts, total_lines)
    )
    is_adjacent_repeat = (words.codes[1:] == words.codes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    columns = [
        np.sqrt(class_counts / n_chars[:, None]),
        np.log2(n_words) / 16,
        np.log2(n_chars / n_words) / 5,
        np.log2(n_words / n_lines) / 12,
        n_distinct_words / n_words,
        words.in_repeated_windows(_REPEAT_WINDOW) / n_words,
        np.bincount(words.owners[1:][is_adjacent_repeat], minlength=len(texts))
        / n_words,
        repeated_lines / n_lines,
    ]
    return np.clip(np.column_stack(columns), 0, 1)
