"""A factorization machine over binary features (Rendle, 2010).

Each feature has a linear weight and a short vector of latent factors. Each pair of co-occurring features adds the dot
product of their vectors, so the model can learn that two terms are harmless separately but harmful together.
"""

from dataclasses import dataclass

import numpy as np

# Feature pairs grow quadratically with text length, so a spurious factor vector hurts more than a spurious weight.
_INTERACTION_PENALTY_FACTOR = 3


@dataclass(frozen=True)
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, row_indices: np.ndarray, feature_indices: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Predict a probability for each of ``num_rows`` rows, given distinct (row, feature) index pairs.

        The pairwise term is computed in linear time as half the difference of the squared sum and the sum of squares.
        """
        linear_terms = self.weights - 0.5 * (self.factors**2).sum(axis=1)
        logits = self.bias + np.bincount(
            row_indices, linear_terms[feature_indices], num_rows
        )
        for factor in self.factors.T:
            logits += (
                0.5 * np.bincount(row_indices, factor[feature_indices], num_rows) ** 2
            )
        return sigmoid(logits)

    def used(self) -> np.ndarray:
        """Return a boolean mask of the features with a nonzero weight or factor."""
        return (self.weights != 0) | self.factors.any(axis=1)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_factorization_machine(
    bitmaps: np.ndarray,
    labels: np.ndarray,
    penalties: np.ndarray,
    rank: int,
    num_steps: int,
    seed: int,
    batch_size: int = 256,
) -> FactorizationMachine:
    """Minimise the log loss over examples with bit-packed features using proximal AdaGrad.

    ``penalties`` sets each feature's regularisation strength: L1 for its weight and group lasso for its factors.
    This drives uninformative features to exactly zero. Zeroed factors have no gradient and could never recover,
    so factors are not regularised during the first fifth of the steps. With no examples, every prediction is 0.5.
    """
    rng = np.random.default_rng(seed)
    num_features = len(penalties)
    bias = _AdaGradParameter(
        np.log([[(labels.sum() + 1) / ((1 - labels).sum() + 1)]]),
        rate=1.0,
        penalties=np.zeros(1),
    )
    weights = _AdaGradParameter(
        np.zeros((num_features, 1)), rate=2.0, penalties=penalties
    )
    factors = _AdaGradParameter(
        rng.normal(0, 0.01, (num_features, rank)),
        rate=0.1,
        penalties=_INTERACTION_PENALTY_FACTOR * penalties,
    )
    for step in range(num_steps if len(labels) else 0):
        apply_penalty = step >= num_steps // 5
        batch_indices = rng.integers(len(labels), size=batch_size)
        features = np.unpackbits(
            bitmaps[batch_indices], axis=1, count=num_features
        ).astype(np.float32)
        factor_sums = features @ factors.value
        linear_terms = weights.value - 0.5 * _squared_row_norms(factors.value)
        errors = (
            sigmoid(
                bias.value
                + features @ linear_terms
                + 0.5 * _squared_row_norms(factor_sums)
            )
            - labels[batch_indices, None]
        ) / batch_size
        weight_gradient = features.T @ errors
        factors.descend(
            features.T @ (errors * factor_sums) - weight_gradient * factors.value,
            apply_penalty,
        )
        weights.descend(weight_gradient)
        bias.descend(errors.sum(keepdims=True))
    return FactorizationMachine(bias.value.item(), weights.value[:, 0], factors.value)


class _AdaGradParameter:
    """A parameter matrix with per-row AdaGrad step sizes and row-wise soft thresholding."""

    def __init__(self, value: np.ndarray, rate: float, penalties: np.ndarray):
        self.value = value.astype(np.float32)
        self._rate = rate
        self._penalties = penalties.astype(np.float32)[:, None]
        self._seen = np.full((len(value), 1), 1e-6, np.float32)

    def descend(self, gradient: np.ndarray, apply_penalty: bool = True) -> None:
        self._seen += _squared_row_norms(gradient)
        step_size = self._rate / np.sqrt(self._seen)
        self.value -= step_size * gradient
        if apply_penalty:
            self.value *= np.maximum(
                0,
                1
                - step_size
                * self._penalties
                / np.sqrt(_squared_row_norms(self.value) + 1e-20),
            )


def _squared_row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)[:, None]
