"""L2-regularised logistic regression on a sample that fits in memory on a single machine."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEPS, FIRST_STEP_SIZE = 150, 0.5
MOMENTUM, SCALE_MEMORY = 0.9, 0.95


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary matrix in coordinate (COO) format, stored as the row and column indices of its ones."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    @property
    def T(self) -> SparseBinaryMatrix:
        return SparseBinaryMatrix(self.columns, self.rows, self.shape[::-1])

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, vector[self.columns], minlength=self.shape[0])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: SparseBinaryMatrix | np.ndarray,
    targets: np.ndarray,
    train_mask: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit on the rows in ``train_mask`` and return the weights, with the intercept last.

    Weights are regularised towards ``prior`` with strength ``l2_penalty``. Training uses full-batch
    Adam with a linearly decaying learning rate, so it is deterministic and needs no line search.
    """
    weights = prior.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, STEPS + 1):
        errors = train_mask * (sigmoid(features @ weights[:-1] + weights[-1]) - targets)
        gradient = np.append(features.T @ errors, errors.sum()) + l2_penalty * (
            weights - prior
        )
        first_moment = MOMENTUM * first_moment + (1 - MOMENTUM) * gradient
        second_moment = SCALE_MEMORY * second_moment + (1 - SCALE_MEMORY) * gradient**2
        direction = (
            first_moment
            / (1 - MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - SCALE_MEMORY**step)) + 1e-9)
        )
        weights -= FIRST_STEP_SIZE * (1 - step / STEPS) * direction
    return weights
