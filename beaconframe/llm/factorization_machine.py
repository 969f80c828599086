"""A second-order factorization machine for binary classification (Rendle, 2010)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """Sparse matrix of ``count`` rows in coordinate (COO) format. Features must be unique within a row."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, entries, self.count)


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for mini-batch AdaGrad on logistic loss. Training is deterministic for the same examples and order."""

    rank: int = 8
    steps: int = 400
    batch_rows: int = 64
    learning_rate: float = 0.15
    factor_learning_rate: float = 0.02
    penalty: float = 1e-3
    seed: int = 0


@dataclass
class FactorizationMachine:
    """Binary classifier that weights each feature pair by the dot product of their columns in ``factors``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: SparseRows,
        labels: np.ndarray,
        n_features: int,
        training: TrainingConfig = TrainingConfig(),
    ) -> "FactorizationMachine":
        """Fit a model to examples whose entries are sorted by row. With no examples, it always predicts 0.5."""
        model = cls(
            np.zeros(1), np.zeros(n_features), np.zeros((training.rank, n_features))
        )
        if not examples.count:
            return model
        rng = np.random.default_rng(training.seed)
        seen_features = np.flatnonzero(
            np.bincount(examples.features, minlength=n_features)
        )
        model.factors[:, seen_features] = rng.normal(
            0, 0.01, (training.rank, len(seen_features))
        )
        model.bias += np.log((labels.sum() + 1) / (examples.count - labels.sum() + 1))
        # Initialize the AdaGrad accumulators above zero so a tiny first gradient doesn't cause a full step.
        accumulators = cls(
            *(
                np.full_like(param, 1e-4)
                for param in (model.bias, model.weights, model.factors)
            )
        )
        row_offsets = np.searchsorted(examples.rows, np.arange(examples.count + 1))
        for _ in range(training.steps):
            indices = rng.choice(
                examples.count, min(training.batch_rows, examples.count), replace=False
            )
            model._descend(
                _take_rows(examples, row_offsets, indices),
                labels[indices],
                accumulators,
                training,
            )
        return model

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.log_odds(rows))

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass in O(nnz), computing pairwise interactions as (squared sum - sum of squares) / 2."""
        terms = self.factors.take(rows.features, axis=1) * rows.values
        sums = np.array([rows.row_sums(factor) for factor in terms]).reshape(
            len(terms), rows.count
        )
        interactions = (
            (sums**2).sum(axis=0) - rows.row_sums(np.einsum("fc,fc->c", terms, terms))
        ) / 2
        return (
            self.bias
            + rows.row_sums(self.weights[rows.features] * rows.values)
            + interactions,
            terms,
            sums,
        )

    def _descend(
        self,
        batch: SparseRows,
        labels: np.ndarray,
        accumulators: "FactorizationMachine",
        config: TrainingConfig,
    ) -> None:
        log_odds, terms, sums = self._forward(batch)
        errors = (_sigmoid(log_odds) - labels) / batch.count
        entry_grads = errors[batch.rows] * batch.values
        feature_ids, inverse = np.unique(batch.features, return_inverse=True)

        def adagrad_step(
            params: np.ndarray,
            accumulator: np.ndarray,
            indices,
            grad: np.ndarray,
            lr: float,
        ) -> None:
            grad = grad + config.penalty * params[indices]
            accumulator[indices] += grad**2
            params[indices] -= lr * grad / np.sqrt(accumulator[indices])

        adagrad_step(
            self.bias, accumulators.bias, 0, errors.sum(), config.learning_rate
        )
        adagrad_step(
            self.weights,
            accumulators.weights,
            feature_ids,
            np.bincount(inverse, entry_grads),
            config.learning_rate,
        )
        for factor, accumulator, factor_sums, factor_terms in zip(
            self.factors, accumulators.factors, sums, terms
        ):
            grad = np.bincount(
                inverse, entry_grads * (factor_sums[batch.rows] - factor_terms)
            )
            adagrad_step(
                factor, accumulator, feature_ids, grad, config.factor_learning_rate
            )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _take_rows(
    examples: SparseRows, row_offsets: np.ndarray, indices: np.ndarray
) -> SparseRows:
    entries = np.concatenate(
        [np.arange(row_offsets[row], row_offsets[row + 1]) for row in indices]
    )
    rows = np.repeat(
        np.arange(len(indices)), row_offsets[indices + 1] - row_offsets[indices]
    )
    return SparseRows(
        len(indices),
        rows,
        examples.features[entries].astype(np.int64),
        examples.values[entries],
    )
