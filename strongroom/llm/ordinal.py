"""Cumulative-link ordinal regression on sparse binary features.

All grades share one weight vector: P(grade > k) = sigmoid(weights . x - thresholds[k]), with the
thresholds in ascending order (McCullagh, 1980).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from strongroom.llm.learning import Adam, sigmoid


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary matrix in coordinate (COO) format, storing the indices of its nonzero entries."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return np.bincount(self.rows, weights[self.columns], self.shape[0]).astype(
            float
        )

    def transposed(self) -> SparseBinaryMatrix:
        """Return the transpose of this matrix."""
        return SparseBinaryMatrix(self.columns, self.rows, self.shape[::-1])


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each score and each threshold k."""
    return sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseBinaryMatrix,
    ranks: np.ndarray,
    penalty: float,
    sample_weight: np.ndarray | float = 1.0,
    steps: int = 400,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood for grades ranked 0, 1, and so on.

    Rows are weighted by `sample_weight`. `penalty` is the L1 strength, which keeps most weights at
    zero. Weights must be non-negative so that adding harmless features never lowers a row's grade.
    The thresholds are a cumulative sum of positive gaps, which keeps them in order.
    """
    weights = np.zeros(features.shape[1])
    gaps = np.ones(ranks.max(initial=0))
    optimiser = Adam([weights, gaps], rate=0.2, steps=steps)
    for _ in range(steps if len(gaps) else 0):
        cutpoints = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        scores = features.times(weights)
        lower = cutpoints[ranks]
        upper = cutpoints[ranks + 1]
        mass_above = sample_weight * sigmoid(scores - upper)
        mass_below = sample_weight * sigmoid(lower - scores)
        gap_term = sample_weight / np.expm1(upper - lower)
        cutpoint_grad = np.bincount(ranks, mass_below + gap_term, len(cutpoints))
        cutpoint_grad -= np.bincount(ranks + 1, mass_above + gap_term, len(cutpoints))
        weight_grad = features.transposed().times(mass_above - mass_below) + penalty
        optimiser.step([weight_grad, np.cumsum(cutpoint_grad[-2:0:-1])[::-1]])
        weights.clip(min=0, out=weights)
        gaps[1:] = gaps[1:].clip(min=0.01)
    return weights, np.cumsum(gaps)
