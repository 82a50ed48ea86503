"""Gradients and Hessians of the training losses with respect to each row's score.

Each loss takes the global per-class score histogram and returns a function that tasks apply to their own rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Derivatives = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Bin width is 0.0001 near zero and 0.2% of the score further out. Magnitudes above about 75 are clipped to the end bins.
SCORE_BINS = 8192
_LINEAR_UP_TO, _REACH = 0.05, 8.0

# The pairwise loss is smooth, so it is evaluated at knots this many bins apart and interpolated.
_BINS_PER_KNOT = 16


def score_histogram(scores: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Count the negatives and positives in each score bin."""
    return score_summary(scores, positive)[:2]


def score_summary(scores: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Return the two rows of :func:`score_histogram`, followed by each bin's maximum and negated minimum score."""
    normalized = np.arcsinh(scores / _LINEAR_UP_TO) / (2 * _REACH) + 0.5
    bins = np.clip(normalized * SCORE_BINS, 0, SCORE_BINS - 1).astype(int)
    summary = np.full((4, SCORE_BINS), -np.inf)
    summary[:2] = np.bincount(
        bins + SCORE_BINS * positive, minlength=2 * SCORE_BINS
    ).reshape(2, -1)
    np.maximum.at(summary[2], bins, scores)
    np.maximum.at(summary[3], bins, -scores)
    return summary


def merge_summaries(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge two :func:`score_summary` results."""
    return np.vstack([one[:2] + other[:2], np.maximum(one[2:], other[2:])])


def estimate_auc_from_histogram(
    summary: np.ndarray,
) -> tuple[float | None, float | None]:
    """Return the approximate AUC and its error bound, or ``(None, None)`` if either class is absent.

    Scores in the same bin are treated as ties. Pairs in different bins, or in a bin with a single distinct score, are
    counted exactly. Every other pair counts as 0.5, with an error of at most 0.5.
    """
    negatives, positives, max_scores, negated_min_scores = summary
    num_pairs = negatives.sum() * positives.sum()
    if not num_pairs:
        return None, None
    ambiguous_pairs = positives @ np.where(
        max_scores > -negated_min_scores, negatives, 0
    )
    return float(positives @ (negatives.cumsum() - negatives / 2) / num_pairs), float(
        ambiguous_pairs / 2 / num_pairs
    )


def logistic(histogram: np.ndarray) -> Derivatives:
    """Return the derivative function of the pointwise log loss, under which scores are the log odds of redemption."""

    def compute_derivatives(scores: np.ndarray, positive: np.ndarray) -> np.ndarray:
        probability = _sigmoid(scores)
        return np.array([probability - positive, probability * (1 - probability)])

    return compute_derivatives


def pairwise(histogram: np.ndarray) -> Derivatives:
    """Return the derivative function of the logistic loss on pairwise score differences.

    Each row is paired with every row of the opposite class in the whole table, regardless of class imbalance. Pair
    weights sum to the row count. See Burges et al., "Learning to Rank using Gradient Descent", 2005.
    """
    bin_centres = _LINEAR_UP_TO * np.sinh(
        ((np.arange(SCORE_BINS) + 0.5) / SCORE_BINS - 0.5) * 2 * _REACH
    )
    knots = bin_centres[::_BINS_PER_KNOT]
    class_counts = histogram.sum(axis=1)
    curves = np.zeros((2, 2, len(knots)))
    for label, sign in ((0, 1), (1, -1)) if class_counts.all() else ():
        opposite_counts, score_sums = (
            (histogram[1 - label] * factor).reshape(len(knots), -1).sum(axis=1)
            for factor in (1, bin_centres)
        )
        misorder_prob = _sigmoid(
            sign
            * (
                knots[:, None]
                - score_sums[opposite_counts > 0] / opposite_counts[opposite_counts > 0]
            )
        )
        weights = opposite_counts[opposite_counts > 0] * (
            class_counts.sum() / class_counts[0] / class_counts[1]
        )
        # Double the Hessian because both scores in a pair are updated.
        curves[:, label] = (
            np.array([sign * misorder_prob, 2 * misorder_prob * (1 - misorder_prob)])
            * weights
        ).sum(axis=2)

    def compute_derivatives(scores: np.ndarray, positive: np.ndarray) -> np.ndarray:
        derivatives = np.empty((2, len(scores)))
        for label, mask in enumerate((~positive, positive)):
            derivatives[:, mask] = [
                np.interp(scores[mask], knots, curve) for curve in curves[:, label]
            ]
        return derivatives

    return compute_derivatives


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


LOSSES = {"logistic": logistic, "pairwise": pairwise}
