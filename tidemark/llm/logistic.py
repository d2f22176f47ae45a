"""Sparse logistic regression, fitted on a bounded training sample with accelerated projected gradient descent."""

from typing import NamedTuple

import numpy as np

N_ITERATIONS = 500
MAX_LOGIT = 30.0


class Design(NamedTuple):
    """Design matrix of sparse binary features in coordinate (row, feature) format, plus a few ``dense`` columns."""

    rows: np.ndarray
    features: np.ndarray
    n_features: int
    dense: np.ndarray

    def extended(self, column: np.ndarray) -> "Design":
        return self._replace(dense=np.column_stack([self.dense, column]))

    def where(self, row_mask: np.ndarray) -> "Design":
        entry_mask = row_mask[self.rows]
        new_row_idx = np.cumsum(row_mask) - 1
        return Design(
            new_row_idx[self.rows[entry_mask]],
            self.features[entry_mask],
            self.n_features,
            self.dense[row_mask],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product. ``weights`` is ordered as sparse features, dense columns, then bias."""
        sparse_product = np.bincount(
            self.rows, weights.take(self.features), len(self.dense)
        )
        return sparse_product + self.dense @ weights[self.n_features : -1] + weights[-1]

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        sparse_product = np.bincount(
            self.features, values.take(self.rows), self.n_features
        )
        return np.concatenate([sparse_product, values @ self.dense, [values.sum()]])


class LogisticModel(NamedTuple):
    weights: np.ndarray

    def predict(self, design: Design) -> np.ndarray:
        return 1 / (
            1 + np.exp(-np.clip(design.times(self.weights), -MAX_LOGIT, MAX_LOGIT))
        )


def fit_logistic(
    design: Design, target: np.ndarray, l2_penalty: float
) -> LogisticModel:
    """Minimize the total log loss plus ``l2_penalty`` times half the squared weights.

    Sparse feature weights are constrained to be non-negative.
    """
    weights = np.zeros(design.n_features + design.dense.shape[1] + 1)
    if not target.any():
        return LogisticModel(np.append(weights[:-1], -MAX_LOGIT))
    ridge = np.append(np.full(len(weights) - 1, l2_penalty), 0)
    # Inputs are non-negative, so this is an upper bound on the curvature along each weight and no step can overshoot.
    curvature = design.transposed_times(design.times(weights + 1)) / 4 + ridge
    prev_weights = weights
    for step in range(N_ITERATIONS):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        gradient = (
            design.transposed_times(LogisticModel(lookahead).predict(design) - target)
            + ridge * lookahead
        )
        prev_weights = weights
        weights = lookahead - gradient / curvature
        np.maximum(weights[: design.n_features], 0, out=weights[: design.n_features])
    return LogisticModel(weights)
