"""Gradient-boosted trees, trained on a bounded sample and evaluated as a native column expression.

See Friedman, "Greedy Function Approximation" (2001), and Platt, "Probabilistic Outputs for Support Vector
Machines" (1999) for the calibration.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

# L2 regularization added to each leaf's Hessian sum. Shrinks the values of leaves with few examples.
_L2_PENALTY = 1.0


class Tree(NamedTuple):
    """A leaf that predicts `value`, or a split that sends rows with `feature` <= `value` to `low`, else to `high`."""

    value: float
    feature: int | None = None
    low: Self | None = None
    high: Self | None = None

    def apply(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        if self.feature is None:
            return np.full(len(features), self.value)
        return np.where(
            features[:, self.feature] <= self.value,
            self.low.apply(features),
            self.high.apply(features),
        )

    def sql(self, feature_names: Sequence[str]) -> str:
        """Render the tree as a SQL expression over the columns in `feature_names`."""
        if self.feature is None:
            return f"{self.value!r}D"
        return f"if({feature_names[self.feature]} <= {self.value!r}D, {self.low.sql(feature_names)}, {self.high.sql(feature_names)})"


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    count: int = 40,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> list[Tree]:
    """Fit trees whose outputs sum to the label's log-odds. Each takes a Newton step on the current residuals."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(count):
        probabilities = logistic(margins)
        trees.append(
            _grow_tree(
                features,
                learning_rate * (labels - probabilities),
                probabilities * (1 - probabilities),
                depth,
            )
        )
        margins += trees[-1].apply(features)
    return trees


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on held-out rows, returning the slope and intercept that map margins to calibrated log-odds."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    smoothed_labels = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = logistic(inputs @ coefficients)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, inputs.T @ (smoothed_labels - probabilities)
        )
    return float(coefficients[0]), float(coefficients[1])


def find_threshold_at_precision(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the threshold that maximizes recall subject to `min_precision`, midway between adjacent scores.

    If no threshold reaches that precision, return infinity so that nothing is classified as positive.
    """
    negated_scores, score_indices = np.unique(-probabilities, return_inverse=True)
    true_positives = np.cumsum(np.bincount(score_indices, labels))
    predicted_positives = np.cumsum(np.bincount(score_indices))
    eligible_true_positives = np.where(
        true_positives >= min_precision * predicted_positives, true_positives, 0
    )
    if not eligible_true_positives.any():
        return float("inf")
    return float(
        -np.append(negated_scores, 0)[eligible_true_positives.argmax() :][:2].mean()
    )


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


def _split_gain(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
    return residual_sum**2 / (hessian_sum + _L2_PENALTY)


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    total_residual = residuals.sum()
    total_hessian = hessians.sum()
    best_gain = _split_gain(total_residual, total_hessian) + 1e-6
    best_split = None
    for feature in range(features.shape[1] if depth else 0):
        values, value_indices = np.unique(features[:, feature], return_inverse=True)
        low_residual, low_hessian = (
            np.cumsum(np.bincount(value_indices, weights))[:-1]
            for weights in (residuals, hessians)
        )
        gains = _split_gain(low_residual, low_hessian) + _split_gain(
            total_residual - low_residual, total_hessian - low_hessian
        )
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (float(values[gains.argmax() :][:2].mean()), feature)
    if best_split is None:
        return Tree(float(total_residual / (total_hessian + _L2_PENALTY)))
    low_mask = features[:, best_split[1]] <= best_split[0]
    return Tree(
        *best_split,
        *(
            _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1)
            for mask in (low_mask, ~low_mask)
        ),
    )
