"""A factorization machine (Rendle, ICDM 2010) for binary classification, where each row is a set of feature indices.

Each feature has a linear weight and a latent vector, and each pair of features in a row contributes the dot product of
their vectors. This interaction term is divided by the row's feature count, so it grows no faster than the linear term.
"""

from typing import NamedTuple

import numpy as np

from snapsift.llm.arrays import Ragged


class TrainingConfig(NamedTuple):
    """Hyperparameters for minibatch Adam, with L2 regularization of the weights and latent factors."""

    rank: int = 8
    steps: int = 1000
    batch_rows: int = 512
    learning_rate: float = 0.1
    weight_penalty: float = 2e-5
    factor_penalty: float = 5e-5
    seed: int = 0


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class FactorizationMachine(NamedTuple):
    """Model parameters: a single ``bias``, plus one entry in ``weights`` and one row in ``factors`` per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, rows: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted probability and the sum of its latent vectors."""
        vectors = self.factors[rows.values]
        sums = rows.sums(vectors)
        pairs = (
            np.square(sums).sum(axis=1)
            - rows.sums(np.einsum("ij,ij->i", vectors, vectors))
        ) / 2
        return (
            _sigmoid(
                self.bias
                + rows.sums(self.weights[rows.values])
                + pairs / np.maximum(rows.lengths(), 1)
            ),
            sums,
        )

    def probabilities(self, rows: Ragged) -> np.ndarray:
        return self._forward(rows)[0]

    def _gradients(self, rows: Ragged, labels: np.ndarray) -> list[np.ndarray]:
        probabilities, sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        row_indices = rows.owners()

        def sum_by_feature(terms: np.ndarray) -> np.ndarray:
            return np.bincount(rows.values, terms[row_indices], len(self.weights))

        scaled_errors = errors / np.maximum(rows.lengths(), 1)
        factor_gradients = -sum_by_feature(scaled_errors)[:, None] * self.factors
        for dim in range(self.factors.shape[1]):
            factor_gradients[:, dim] += sum_by_feature(scaled_errors * sums[:, dim])
        return [errors.sum(keepdims=True), sum_by_feature(errors), factor_gradients]

    @classmethod
    def fit(
        cls, rows: Ragged, labels: np.ndarray, n_features: int, training: TrainingConfig
    ) -> "FactorizationMachine":
        """Minimize the regularized log loss. Training is deterministic; empty input gives a model that predicts 0."""
        if not len(labels):
            return cls(
                np.array([-np.inf]),
                np.zeros(n_features),
                np.zeros((n_features, training.rank)),
            )
        rng = np.random.default_rng(training.seed)
        odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)
        model = cls(
            np.log([odds]),
            np.zeros(n_features),
            rng.normal(0, 0.1, (n_features, training.rank)),
        )
        first_moments, second_moments = (
            [np.zeros_like(param) for param in model] for _ in range(2)
        )
        for step in range(1, training.steps + 1):
            batch = rng.integers(len(labels), size=training.batch_rows)
            gradients = model._gradients(rows.take(batch), labels[batch])
            gradients[1] = gradients[1] + training.weight_penalty * model.weights
            gradients[2] = gradients[2] + training.factor_penalty * model.factors
            learning_rate = training.learning_rate * (1 - (step - 1) / training.steps)
            for param, gradient, m, v in zip(
                model, gradients, first_moments, second_moments, strict=True
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                param -= (
                    learning_rate
                    * m
                    / (1 - 0.9**step)
                    / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                )
        return model
