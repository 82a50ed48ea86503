"""A second-order factorization machine (Rendle, 2010) trained on sparse rows in a fixed-size hashed feature space.

A row has hundreds of features, but only a few have useful pairwise interactions. With plain gradient descent, the
factors of the other features would overfit first. Factor updates are therefore proportional to the factors' current
magnitude, with a small shrinkage at every step: interactions that the labels consistently support grow exponentially,
and the rest stay near zero.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from redeemark.llm.batches import sizes_to_offsets

HASH_BITS = 22

# The G statistic at which a feature's marginal association with the label gets a confidence of 0.5, and the number of
# rows it must occur in for its factors to train at half the learning rate.
_HALF_TRUSTED_EVIDENCE = 15.0
_HALF_SPEED_ROWS = 30.0

# The factor learning rate stops increasing at this RMS magnitude.
_MATURE_FACTOR_RMS = 0.3


class FactorizationMachine(NamedTuple):
    """A model whose log odds sum the bias, the active features' weights and their factors' pairwise dot products.

    Parameters are stored only for the hash ``slots`` that can be nonzero, with one column of ``factors`` per slot.
    All other slots share a final padding entry.
    """

    bias: float
    slots: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def places(self) -> np.ndarray:
        """Return a lookup table from hash slot to parameter index."""
        slot_to_index = np.full(1 << HASH_BITS, len(self.slots), np.int32)
        slot_to_index[self.slots] = np.arange(len(self.slots))
        return slot_to_index

    def chances(
        self, rows: Sequence[np.ndarray], slot_to_index: np.ndarray
    ) -> np.ndarray:
        """Predict the probability of label 1 for each row of distinct hash slots."""
        indices, sizes = _flatten_features(rows, slot_to_index, len(self.slots))
        return _forward_pass(
            self.bias, self.weights[indices], self.factors.take(indices, axis=1), sizes
        )[0]


@dataclass(frozen=True)
class FactorizationMachineSettings:
    """Hyperparameters for the number of factors per feature and the training schedule.

    Training runs full, shuffled epochs: ``least_passes`` of them, or more if needed to reach ``least_steps``. The
    factor step size is ``factor_learning_rate`` plus ``growth`` times the factors' magnitude, and each update shrinks
    the factors by ``shrinkage`` times that step size.
    """

    rank: int = 8
    least_passes: int = 3
    least_steps: int = 400
    batch_rows: int = 128
    learning_rate: float = 0.5
    factor_learning_rate: float = 0.003
    growth: float = 0.4
    shrinkage: float = 0.02
    seed: int = 0


def fit_factorization_machine(
    rows: Sequence[np.ndarray],
    labels: np.ndarray,
    settings: FactorizationMachineSettings,
) -> FactorizationMachine:
    """Fit a model by minimising log loss over ``rows`` of distinct hash slots. Both classes must be present.

    Each step updates only the features in its mini-batch. Long rows are down-weighted because they carry less
    information about each individual feature.
    """
    rng, (slots, weight_scales, factor_scales) = np.random.default_rng(
        settings.seed
    ), _learning_rate_scales(rows, labels)
    factors = (
        0.01
        * factor_scales
        * rng.standard_normal((settings.rank, len(slots) + 1), np.float32)
    )
    model = FactorizationMachine(
        math.log(labels.sum() / (~labels).sum()),
        slots,
        np.zeros_like(weight_scales),
        factors,
    )
    bias = model.bias
    weights = model.weights
    slot_to_index = model.places()
    bias_grad_sq = 1.0
    weight_grad_sq = np.full_like(weights, 0.01)
    factor_grad_sq = np.zeros_like(weights)
    median_size = np.median(list(map(len, rows))) + 1
    local_index = np.zeros(len(weights), np.intp)

    steps_per_epoch = math.ceil(len(rows) / settings.batch_rows)
    epochs = max(
        settings.least_passes, math.ceil(settings.least_steps / steps_per_epoch)
    )
    batches = (
        batch
        for _ in range(epochs)
        for batch in np.array_split(rng.permutation(len(rows)), steps_per_epoch)
    )
    for step, batch in enumerate(batches):
        indices, sizes = _flatten_features(
            [rows[row] for row in batch], slot_to_index, len(slots)
        )
        local_index[indices] = np.arange(len(indices))
        active = indices[local_index[indices] == np.arange(len(indices))]
        local_index[active] = np.arange(len(active))
        inverse, batch_factors = local_index[indices], factors.take(active, axis=1)

        probabilities, factor_sums = _forward_pass(
            bias, weights[indices], batch_factors.take(inverse, axis=1), sizes
        )
        errors = (probabilities - labels[batch]) * 2 / (1 + sizes / median_size)
        grads = np.float32(
            [
                np.bincount(inverse, np.repeat(errors * coef, sizes))
                for coef in (1, *factor_sums)
            ]
        )
        bias_grad_sq += errors.sum() ** 2
        bias -= 0.3 * errors.sum() / math.sqrt(bias_grad_sq)
        weight_grad_sq[active] += grads[0] ** 2
        weights[active] -= (
            settings.learning_rate
            * weight_scales[active]
            * grads[0]
            / np.sqrt(weight_grad_sq[active])
        )

        factor_grads = grads[1:] - grads[0] * batch_factors
        lr_decay = min(1, 2 - 2 * step / (epochs * steps_per_epoch))
        factor_grad_sq[active] = (
            0.9 * factor_grad_sq[active] + _column_rms(factor_grads) ** 2
        )
        rates = settings.factor_learning_rate + settings.growth * np.minimum(
            _column_rms(batch_factors), _MATURE_FACTOR_RMS
        )
        step_sizes = lr_decay * factor_scales[active] * rates
        batch_factors -= (
            step_sizes * factor_grads / np.sqrt(factor_grad_sq[active] + 1e-4)
        )
        factors[:, active] = batch_factors * np.maximum(
            1 - settings.shrinkage * step_sizes / (_column_rms(batch_factors) + 1e-9),
            0.5,
        )
    return model._replace(bias=float(bias))


def _flatten_features(
    rows: Sequence[np.ndarray], slot_to_index: np.ndarray, padding_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened parameter indices and row sizes. Each row gets a padding entry so that none is empty."""
    sizes = np.array(list(map(len, rows)))
    return (
        np.insert(
            slot_to_index[np.concatenate(rows)],
            sizes_to_offsets(sizes)[:-1],
            padding_index,
        ).astype(np.intp),
        sizes + 1,
    )


def _forward_pass(
    bias: float, weights: np.ndarray, factors: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's probability and factor sums, computing interactions without enumerating feature pairs."""
    starts = sizes_to_offsets(sizes)[:-1]
    factor_sums = np.add.reduceat(factors, starts, axis=1)
    unary_terms = np.add.reduceat(
        weights - 0.5 * np.einsum("ij,ij->j", factors, factors), starts, dtype=float
    )
    return (
        0.5
        + 0.5
        * np.tanh(
            0.5 * (bias + unary_terms + 0.5 * np.square(factor_sums).sum(axis=0))
        ),
        factor_sums,
    )


def _column_rms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->j", matrix, matrix) / max(len(matrix), 1))


def _learning_rate_scales(
    rows: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the trainable slots and the learning rate scales for their weights and factors.

    Slots that occur only once are excluded because they could only overfit. The weight scale is the log-count ratio
    between the classes (Wang and Manning, 2012), discounted by statistical confidence. The factor scale is independent
    of a feature's marginal association with the label, but is lower if the feature is very rare or in nearly every row.
    """
    counts = np.zeros((2, 1 << HASH_BITS), np.min_scalar_type(len(rows)))
    class_totals = np.bincount(labels)[:, None]
    for row, label in zip(rows, labels):
        counts[int(label), row] += 1
    slots = np.flatnonzero(counts[0] + counts[1] > 1)
    # Compute once per distinct pair of class counts, since there are far fewer pairs than slots.
    encoded_pairs, inverse = np.unique(
        counts[0, slots].astype(np.int64) * len(rows) + counts[1, slots],
        return_inverse=True,
    )
    class_counts = np.array(np.divmod(encoded_pairs, len(rows)), float)
    frequency = class_counts.sum(axis=0)

    def compute_g_terms(observed: np.ndarray) -> np.ndarray:
        expected = observed.sum(axis=0) * class_totals / len(rows)
        return 2 * (
            observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
        ).sum(axis=0)

    confidence = 0.5 + 0.5 * np.tanh(
        0.5
        * (
            compute_g_terms(class_counts)
            + compute_g_terms(class_totals - class_counts)
            - _HALF_TRUSTED_EVIDENCE
        )
    )
    log_ratio = np.abs(
        np.diff(np.log(class_counts / class_totals + 1 / len(rows)), axis=0)[0]
    )
    weight_scales = confidence * log_ratio + 0.02 * frequency / (
        frequency + _HALF_SPEED_ROWS
    )
    factor_scales = (
        frequency**2
        / (frequency**2 + _HALF_SPEED_ROWS**2)
        / np.sqrt(1 + 10 * frequency / len(rows))
    )
    return slots.astype(np.int32), *(
        np.pad(np.float32(scales)[inverse], (0, 1))
        for scales in (weight_scales, factor_scales)
    )
