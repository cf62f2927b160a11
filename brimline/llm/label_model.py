"""Weak supervision: train a classifier from noisy labeler votes, without ground-truth labels.

Both models are fit on counts of distinct patterns, which are few regardless of corpus size.
"""

from __future__ import annotations

import numpy as np

# The accuracy prior is a pseudo-count of 17 correct votes out of 20. Accuracy is always clipped to
# be better than chance, since otherwise the two classes could swap (label switching).
_PRIOR_RIGHT, _PRIOR_VOTES = 17, 20
_ACCURACY_RANGE = (0.6, 0.99)
# Probability that a candidate is positive when it has no positive votes.
_UNSUPPORTED = 0.05
_TOLERANCE = 1e-9


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation (Dawid and Skene, 1979).

    ``votes`` has one row per pattern, with 1, -1 or 0 (abstain) from each labeler.
    """
    # Ignore single-vote patterns: they are equally likely at any accuracy and only slow convergence.
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracy = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    while True:
        positive_probs = _sigmoid(votes @ _logit(accuracy))
        expected_correct = (counts * positive_probs) @ (votes > 0) + (
            counts * (1 - positive_probs)
        ) @ (votes < 0)
        smoothed_accuracy = (expected_correct + _PRIOR_RIGHT) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        accuracy, prev_accuracy = np.clip(smoothed_accuracy, *_ACCURACY_RANGE), accuracy
        if np.abs(accuracy - prev_accuracy).max() < _TOLERANCE:
            return accuracy


def train_classifier(
    features: np.ndarray, counts: np.ndarray, polarity: np.ndarray, accuracy: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels from the votes, and return its weights and bias.

    The first columns of the binary ``features`` indicate which labelers fired. The weights are
    L2-regularised towards a prior based on labeler accuracy, which dominates where data is lacking.
    """
    votes = features[:, : len(polarity)] * polarity
    soft_labels = _sigmoid(votes @ _logit(accuracy))
    soft_labels = np.where(
        (votes > 0).any(axis=1), soft_labels, 2 * _UNSUPPORTED * soft_labels
    )

    design_matrix = np.column_stack([features, np.ones(len(features))])
    prior = np.zeros(design_matrix.shape[1])
    prior[: len(polarity)] = polarity * _logit(accuracy) - (polarity > 0) * _logit(
        _UNSUPPORTED
    )
    prior[-1] = _logit(_UNSUPPORTED)

    def compute_loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        cross_entropy = counts @ (np.logaddexp(0, logits) - soft_labels * logits)
        return cross_entropy + np.sum((weights - prior) ** 2) / 2

    # Newton's method with backtracking line search: halve each step until the loss decreases.
    weights = prior
    while True:
        probs = _sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (counts * (probs - soft_labels)) + weights - prior
        hessian = (
            design_matrix.T * (counts * probs * (1 - probs))
        ) @ design_matrix + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() >= _TOLERANCE and compute_loss(
            weights - step
        ) >= compute_loss(weights):
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            return weights[:-1], float(weights[-1])
        weights = weights - step


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logit(prob: np.ndarray | float) -> np.ndarray:
    return np.log(prob / (1 - prob))
