"""Decompose redemption rates into multiplicative user and merchant factors.

A receipt's expected redemption rate is the global rate times its user factor times its merchant factor. Each factor
is ``(1 + redeemed) / (1 + expected)``, where ``expected`` sums the global rate times the other side's factor over
the key's receipts. The add-one smoothing shrinks the factors of keys with few receipts towards 1.

Alternating updates converge, but take thousands of iterations when one user and one merchant account for most of each
other's receipts, since each update nearly cancels the previous one. Two techniques reduce this to about ten. Each
merchant's step is scaled up to compensate for the fraction that the user update will cancel, and the last few steps
are combined by Anderson acceleration (Anderson, "Iterative Procedures for Nonlinear Integral Equations", 1965), which
only collects their inner products to the driver.
"""

from __future__ import annotations

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemark.operators.joins import lookup
from redeemark.sources.workspace import materialize

ACCELERATION_HISTORY_SIZE = 8
MAX_ITERATIONS = 1000

# Cap on how far extrapolation can change a log factor, to prevent divergence.
_MAX_EXTRAPOLATION = 1.0

# Relative floating-point precision of sums over billions of receipts.
_ROUNDING_TOLERANCE = 1e-12


class Factors(NamedTuple):
    """User and merchant tables with the ``receipts`` count, ``redeemed`` count and ``factor`` for each key."""

    users: DataFrame
    merchants: DataFrame


def solve_factors(pairs: DataFrame, tolerance: float = 5e-4) -> Factors:
    """Fit factors to the ``receipts`` and ``redeemed`` counts per user and merchant, within a relative ``tolerance``."""
    pairs = materialize(pairs)
    rate = (
        pairs.agg(F.try_divide(F.sum("redeemed"), F.sum("receipts"))).first()[0] or 0.0
    )
    empty_array = F.array().cast("array<double>")
    estimate = pairs.groupBy("merchant_id").agg(F.sum("redeemed").alias("redeemed"))
    estimate = estimate.withColumns(
        {"factor": F.lit(1.0), "moves": empty_array, "targets": empty_array}
    )

    for iteration in range(1, MAX_ITERATIONS + 1):
        users = _update_factors(pairs, "user_id", estimate, "merchant_id", rate)
        merchants = _update_factors(pairs, "merchant_id", users, "user_id", rate)
        previous_estimate = estimate.withColumnRenamed("factor", "guess").drop(
            "redeemed"
        )
        merchants = materialize(
            _record_step(merchants.join(previous_estimate, "merchant_id"))
        )
        error, gram_matrix = _measure_convergence(
            merchants, min(iteration, ACCELERATION_HISTORY_SIZE)
        )
        if error <= tolerance:
            merchants = merchants.select(
                "merchant_id", "receipts", "redeemed", "factor"
            )
            return Factors(
                _update_factors(pairs, "user_id", merchants, "merchant_id", rate).drop(
                    "echo"
                ),
                merchants,
            )
        estimate = _extrapolate_factors(merchants, gram_matrix)
    raise RuntimeError(f"The factors did not settle within {MAX_ITERATIONS} passes.")


def _update_factors(
    pairs: DataFrame, key: str, other_side: DataFrame, other_key: str, rate: float
) -> DataFrame:
    """Update one side's factors with the other side held fixed.

    ``echo`` times a factor is the fraction of its step that the other side's next update cancels.
    """
    fixed_factors = other_side.select(
        other_key, "factor", (1 + F.col("redeemed")).alias("weight")
    )
    expected = rate * F.col("receipts") * F.col("factor")
    return (
        lookup(pairs, fixed_factors, [other_key])
        .groupBy(key)
        .agg(
            F.sum("receipts").alias("receipts"),
            F.sum("redeemed").alias("redeemed"),
            ((1 + F.sum("redeemed")) / (1 + F.sum(expected))).alias("factor"),
            (
                F.sum(expected * expected / F.col("weight")) / (1 + F.sum(expected))
            ).alias("echo"),
        )
    )


def _record_step(merchants: DataFrame) -> DataFrame:
    """Prepend this iteration's step and target, both in log space, to the acceleration history."""
    raw_step = F.log(F.col("factor") / F.col("guess"))
    step = _clip_extrapolation(
        raw_step, raw_step / (1 - F.col("guess") * F.col("echo"))
    )
    latest = {"moves": step, "targets": F.log("guess") + step}
    return merchants.withColumns(
        {
            name: F.slice(F.array_prepend(name, value), 1, ACCELERATION_HISTORY_SIZE)
            for name, value in latest.items()
        }
    )


def _measure_convergence(
    merchants: DataFrame, history_size: int
) -> tuple[float, np.ndarray]:
    """Return a bound on the estimate's relative error and the Gram matrix of the stored steps.

    Step size is an unreliable stopping criterion when convergence is slow. The residual between the ``1 + expected``
    implied by the estimate and its actual value does bound the error, to first order.
    """
    weight = 1 + F.col("redeemed")
    steps = F.col("moves")
    residual = F.abs(
        weight / F.col("guess") - weight / F.col("factor")
    ) - _ROUNDING_TOLERANCE * weight / F.col("factor")
    indices = list(combinations_with_replacement(range(history_size), 2))
    error, *sums = merchants.agg(
        F.max(residual), *(F.sum(weight * steps[i] * steps[j]) for i, j in indices)
    ).first()
    gram_matrix = np.zeros((history_size, history_size))
    for (i, j), value in zip(indices, sums):
        gram_matrix[i, j] = gram_matrix[j, i] = value or 0.0
    return error or 0.0, gram_matrix


def _extrapolate_factors(merchants: DataFrame, gram_matrix: np.ndarray) -> DataFrame:
    """Compute the next estimate by weighting the stored targets to minimize the norm of their combined steps."""
    norms = np.sqrt(gram_matrix.diagonal())
    cosines = gram_matrix / np.outer(norms, norms) + 1e-10 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    targets = F.col("targets")
    weighted_target = sum(
        targets[i] * float(weight) for i, weight in enumerate(weights / weights.sum())
    )
    factor = F.exp(_clip_extrapolation(targets[0], weighted_target)).alias("factor")
    return merchants.select("merchant_id", "redeemed", factor, "moves", "targets")


def _clip_extrapolation(baseline: Column, extrapolated: Column) -> Column:
    return F.greatest(
        F.least(extrapolated, baseline + _MAX_EXTRAPOLATION),
        baseline - _MAX_EXTRAPOLATION,
    )
