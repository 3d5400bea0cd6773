"""Regularised logistic regression for the classifiers' small, bounded training sets."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transpose(self) -> "SparseMatrix":
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    lasso: float = 0.0,
    ridge: float = 0.0,
    max_iter: int = 2_000,
) -> tuple[np.ndarray, float]:
    """Return the coefficients and intercept that minimise the penalised weighted mean log loss.

    Each label is the fraction of the row's weight in the positive class. Uses accelerated proximal
    gradient descent with restarts, so the lasso penalty can set coefficients to exactly 0.
    """
    sample_weights, transposed = (
        sample_weights / sample_weights.sum(),
        features.transpose(),
    )

    def compute_logits(params: np.ndarray) -> np.ndarray:
        return features @ params[:-1] + params[-1]

    def compute_gradient(residuals: np.ndarray) -> np.ndarray:
        return np.append(
            transposed @ (sample_weights * residuals), sample_weights @ residuals
        )

    eigenvector = np.ones(features.shape[1] + 1)
    for _ in range(30):
        eigenvector = compute_gradient(
            compute_logits(eigenvector / np.linalg.norm(eigenvector))
        )
    step_size = 1 / (0.26 * np.linalg.norm(eigenvector) + ridge)

    params, lookahead, momentum_steps = (
        np.zeros_like(eigenvector),
        np.zeros_like(eigenvector),
        0,
    )
    for _ in range(max_iter):
        new_params = lookahead - step_size * compute_gradient(
            sigmoid(compute_logits(lookahead)) - labels
        )
        magnitudes = np.maximum(np.abs(new_params[:-1]) - step_size * lasso, 0) / (
            1 + step_size * ridge
        )
        new_params[:-1] = np.sign(new_params[:-1]) * magnitudes
        delta, params = new_params - params, new_params
        if np.abs(delta).max() < 1e-7:
            break
        momentum_steps = (
            0 if (lookahead - new_params) @ delta > 0 else momentum_steps + 1
        )
        lookahead = new_params + momentum_steps / (momentum_steps + 3) * delta
    return params[:-1], float(params[-1])
