"""Brute-force reference implementations of the statistics that the jobs compute."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def auc(scores: Sequence[float], labels: Sequence[int]) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    scores = np.asarray(scores, float)
    is_positive = np.asarray(labels) == 1
    if is_positive.all() or not is_positive.any():
        return None
    positive_scores = scores[is_positive, None]
    negative_scores = scores[~is_positive]
    return float(
        np.mean(
            (positive_scores > negative_scores)
            + (positive_scores == negative_scores) / 2
        )
    )


def fit_isotonic(
    scores: Sequence[float], labels: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct scores and their isotonic fit, using the max-min formula over all intervals."""
    unique_scores, inverse_indices = np.unique(scores, return_inverse=True)
    sums, counts = (
        np.concatenate([[0], np.cumsum(np.bincount(inverse_indices, weights))])
        for weights in (labels, None)
    )
    fitted = [
        (
            (sums[i + 1 :] - sums[: i + 1, None])
            / (counts[i + 1 :] - counts[: i + 1, None])
        )
        .min(axis=1)
        .max()
        for i in range(len(unique_scores))
    ]
    return unique_scores, np.array(fitted)


def logistic_weights(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimize mean log loss plus ``penalty`` times the squared L2 norm by Newton's method; the intercept is last."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([2 * penalty] * features.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - labels) / len(labels) + ridge @ weights
        weights -= np.linalg.solve(
            (design.T * probs * (1 - probs)) @ design / len(labels) + ridge, gradient
        )
    return weights


def factors(pairs: Sequence[tuple[int, int, int, int]]) -> dict[tuple[str, int], float]:
    """Fit user and merchant factors to (user, merchant, receipts, redeemed) rows by Newton's method in log space."""
    keys = sorted(
        {("user", pair[0]) for pair in pairs}
        | {("merchant", pair[1]) for pair in pairs}
    )
    design = np.array(
        [
            [key in (("user", pair[0]), ("merchant", pair[1])) for key in keys]
            for pair in pairs
        ],
        float,
    )
    receipts, redeemed = np.array([pair[2:] for pair in pairs], float).T
    log_factors = np.zeros(len(keys))
    for _ in range(60):
        expected = (
            redeemed.sum() / receipts.sum() * receipts * np.exp(design @ log_factors)
        )
        gradient = design.T @ (expected - redeemed) + np.exp(log_factors) - 1
        step = np.linalg.solve(
            (design.T * expected) @ design + np.diag(np.exp(log_factors)), gradient
        )
        log_factors -= step / max(1.0, np.abs(step).max())
    return dict(zip(keys, np.exp(log_factors)))
