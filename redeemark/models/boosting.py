"""Train boosted trees on Spark.

MLlib's boosted trees lack pairwise loss, missing-value branches, leaf regularization and warm starts from a saved
model, and the ranker needs all four. Rows stay on the executors throughout; only per-bin sums are collected.
"""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemark.models.blocks import BinEdges, BlockTable, compute_bin_edges
from redeemark.models.growing import grow_tree, with_value_thresholds
from redeemark.models.losses import LOSSES, estimate_auc_from_histogram
from redeemark.models.progress import CheckpointStore
from redeemark.models.settings import BoostSettings
from redeemark.models.trees import Ensemble, Node, TreeArrays
from redeemark.session import planned_as_recommended

logger = logging.getLogger(__name__)

# Checkpoint interval for scores and trees. In between, each round reapplies the trees grown since the last checkpoint.
ROUNDS_PER_CHECKPOINT = 10


class RoundMetrics(NamedTuple):
    """The AUC after a boosting round; None for a dataset that is absent or lacks a class.

    The exact training AUC is guaranteed to be within ``train_auc_error`` of ``train_auc``. ``valid_auc`` is always exact.
    """

    round_no: int
    train_auc: float | None
    valid_auc: float | None
    train_auc_error: float | None


@dataclass(frozen=True)
class FitResult:
    """A trained model and the AUC after each completed round."""

    model: Ensemble
    curve: list[RoundMetrics]


@dataclass(frozen=True)
class TrainingData:
    """Binned ``train`` and optional ``valid`` datasets, scored by the initial model ``start``. Reusable across fits."""

    edges: BinEdges
    sets: Mapping[str, BlockTable]
    start: Ensemble


def best_round(curve: Sequence[RoundMetrics]) -> int:
    """Return the earliest round with the highest validation AUC."""
    return max(curve, key=lambda metrics: metrics.valid_auc or 0.0).round_no


def prior_model(train: DataFrame) -> Ensemble:
    """Return a model with no trees whose base score is the log odds of label 1, smoothed to stay finite."""
    positive_count, row_count = train.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    return Ensemble(
        base_score=math.log((positive_count + 0.5) / (row_count - positive_count + 0.5))
    )


@contextmanager
def training_data(
    train: DataFrame,
    valid: DataFrame | None,
    inputs: Sequence[str],
    bins: int,
    start: Ensemble,
) -> Iterator[TrainingData]:
    """Bin distinct rows that have a ``label``. They are scanned several times, so materialize them first."""
    input_dfs = {"train": train} if valid is None else {"train": train, "valid": valid}
    with planned_as_recommended(train.sparkSession):
        edges = compute_bin_edges(train, inputs, bins)
        datasets = {
            name: BlockTable.pack(df, edges, start) for name, df in input_dfs.items()
        }
    try:
        yield TrainingData(edges, datasets, start)
    finally:
        _release_datasets(datasets)


def fit_model(
    train: DataFrame,
    settings: BoostSettings,
    valid: DataFrame | None = None,
    start: Ensemble | None = None,
    out_dir: str | None = None,
) -> FitResult:
    """Train a model, optionally warm-starting from ``start``. ``valid`` is used only for evaluation."""
    if start is None:
        start = prior_model(train) if settings.loss == "logistic" else Ensemble()
    with training_data(
        train, valid, settings.inputs, settings.value_bins, start
    ) as data:
        return boost(data, settings, out_dir)


def boost(
    data: TrainingData, settings: BoostSettings, out_dir: str | None = None
) -> FitResult:
    """Add trees until the round limit or early stopping. If ``patience`` is set, keep only those up to the best round.

    Progress is checkpointed under ``out_dir``. A later call with the same data and settings resumes from there and
    produces the same model as an uninterrupted run.
    """
    if settings.patience and "valid" not in data.sets:
        raise ValueError("Stopping early needs a validation set.")
    if data.start.trees and data.start.inputs != settings.inputs:
        raise ValueError("A model can only be continued with the inputs it has.")
    checkpoint_store = _open_progress(data, settings, out_dir) if out_dir else None
    trees, round_metrics = checkpoint_store.load() if checkpoint_store else ([], [])
    curve, pending_trees, rescored_datasets = (
        [RoundMetrics(*metrics) for metrics in round_metrics],
        list(trees),
        {},
    )
    try:
        while num_rounds := _rounds_before_next_check(curve, settings):
            if pending_trees:
                tree_arrays, stale_datasets = [
                    TreeArrays(nodes, list(data.edges)) for nodes in pending_trees
                ], rescored_datasets
                rescored_datasets = {
                    name: blocks.advanced(tree_arrays)
                    for name, blocks in (rescored_datasets or data.sets).items()
                }
                _release_datasets(stale_datasets)
            pending_trees, round_metrics = _run_rounds(
                data, rescored_datasets or data.sets, len(curve), num_rounds, settings
            )
            trees += pending_trees
            curve += round_metrics
            if checkpoint_store:
                checkpoint_store.add(len(curve), pending_trees, round_metrics)
    finally:
        _release_datasets(rescored_datasets)
    final_trees = (
        with_value_thresholds(nodes, data.edges)
        for nodes in trees[: best_round(curve) if settings.patience else None]
    )
    return FitResult(
        Ensemble(
            (*data.start.trees, *final_trees), settings.inputs, data.start.base_score
        ),
        curve,
    )


def _open_progress(
    data: TrainingData, settings: BoostSettings, out_dir: str
) -> CheckpointStore:
    run_key = repr(
        (settings, data.start, [blocks.digest for blocks in data.sets.values()])
    )
    return CheckpointStore(
        data.sets["train"].spark,
        f"{out_dir}/progress/{hashlib.sha256(run_key.encode()).hexdigest()}",
    )


def _rounds_before_next_check(
    curve: Sequence[RoundMetrics], settings: BoostSettings
) -> int:
    """Return the number of rounds until the next checkpoint or stopping check.

    Early stopping can't trigger until ``patience`` rounds after the best so far, so those are evaluated together.
    """
    last_round = settings.rounds
    if settings.patience:
        last_round = min(
            last_round, (best_round(curve) if curve else 1) + settings.patience
        )
    return min(last_round - len(curve), ROUNDS_PER_CHECKPOINT)


def _run_rounds(
    data: TrainingData,
    datasets: Mapping[str, BlockTable],
    completed_rounds: int,
    num_rounds: int,
    settings: BoostSettings,
) -> tuple[list[list[Node]], list[RoundMetrics]]:
    """Grow trees up to the next checkpoint and evaluate the datasets after each one."""
    trees, tree_arrays, round_metrics, summary = (
        [],
        [],
        [],
        datasets["train"].summary([]),
    )
    for round_no in range(completed_rounds + 1, completed_rounds + num_rounds + 1):
        loss = LOSSES[settings.loss](summary[:2])
        trees.append(
            grow_tree(
                datasets["train"],
                data.edges,
                tree_arrays,
                loss,
                len(data.start.trees) + round_no,
                settings,
            )
        )
        tree_arrays.append(TreeArrays(trees[-1], list(data.edges)))
        summary = datasets["train"].summary(tree_arrays)
        auc, error = estimate_auc_from_histogram(summary)
        round_metrics.append(RoundMetrics(round_no, auc, None, error))
    if settings.exact_training_auc or "valid" in datasets:
        valid_aucs = (
            datasets["valid"].exact_aucs(tree_arrays)
            if "valid" in datasets
            else [None] * num_rounds
        )
        round_metrics = [
            RoundMetrics(metrics.round_no, auc, valid_auc, None if auc is None else 0.0)
            for metrics, auc, valid_auc in zip(
                round_metrics, datasets["train"].exact_aucs(tree_arrays), valid_aucs
            )
        ]
    for metrics in round_metrics:
        logger.info(
            "Boosting round %d: training AUC %s, validation AUC %s, the former within %s",
            *metrics,
        )
    return trees, round_metrics


def _release_datasets(datasets: Mapping[str, BlockTable]) -> None:
    for blocks in datasets.values():
        blocks.release()
