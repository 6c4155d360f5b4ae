"""Positive-unlabelled (PU) learning for linear classifiers.

The unlabelled data is a mixture in which a fraction ``prior`` is positive. With no labelled negatives, the
negative-class risk is estimated as the risk of classifying the unlabelled rows as negative, minus ``prior`` times the
risk of classifying the positives as negative. This estimate only falls below zero through overfitting, so it is
clamped at zero (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator").
"""

from typing import NamedTuple

import numpy as np

STEPS = 300
STEP_SIZE = 0.1


class SparseRows(NamedTuple):
    """Sparse matrix with ``count`` rows, in coordinate (COO) format."""

    count: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with ``weights``, whose last element is the intercept."""
        return (
            np.bincount(self.row, self.value * weights[self.column], self.count)
            + weights[-1]
        )

    def mean_gradient(self, margin_grads: np.ndarray, num_weights: int) -> np.ndarray:
        """Return the gradient of the mean loss, given the loss derivative with respect to each row's margin."""
        return (
            np.append(
                np.bincount(
                    self.column, self.value * margin_grads[self.row], num_weights - 1
                ),
                margin_grads.sum(),
            )
            / self.count
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def nnpu_risk_and_gradient(
    weights: np.ndarray, positive: SparseRows, unlabelled: SparseRows, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under logistic loss, and the gradient for the next descent step.

    If the estimated negative-class risk is below zero, return its negated gradient instead, so the step increases it.
    """
    positive_margins = positive.margins(weights)
    unlabelled_margins = unlabelled.margins(weights)
    num_weights = len(weights)
    positive_risk = prior * np.logaddexp(0, -positive_margins).mean()
    negative_risk = (
        np.logaddexp(0, unlabelled_margins).mean()
        - prior * np.logaddexp(0, positive_margins).mean()
    )
    negative_risk_grad = unlabelled.mean_gradient(
        sigmoid(unlabelled_margins), num_weights
    ) - prior * positive.mean_gradient(sigmoid(positive_margins), num_weights)
    if negative_risk < 0:
        return positive_risk, -negative_risk_grad
    return (
        positive_risk + negative_risk,
        negative_risk_grad
        - prior * positive.mean_gradient(sigmoid(-positive_margins), num_weights),
    )


def fit_nnpu(
    positive: SparseRows, unlabelled: SparseRows, prior: float, penalties: np.ndarray
) -> np.ndarray:
    """Fit non-negative weights with Adam and per-feature L2 penalties. Return the weights followed by the intercept."""
    weights = np.append(np.zeros(len(penalties)), np.log(prior / (1 - prior)))
    first_moment, second_moment, weights_sum = (
        np.zeros(len(weights)) for _ in range(3)
    )
    for step in range(1, STEPS + 1):
        gradient = (
            nnpu_risk_and_gradient(weights, positive, unlabelled, prior)[1]
            + np.append(penalties, 0) * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights -= (
            STEP_SIZE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
        # The iterates oscillate around the non-negative risk boundary, so average over the second half of training.
        weights_sum += weights * (step > STEPS // 2)
    return weights_sum / (STEPS - STEPS // 2)
