"""Grow a single tree level-wise, with one Spark aggregation per level.

Each aggregation sums the gradients and Hessians per active node, feature and bin. The size of these histograms does not
depend on the row count. They determine the splits and leaf values by second-order gradient boosting (Friedman,
Hastie and Tibshirani, "Additive Logistic Regression", 2000).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from redeemark.models.blocks import BinEdges, Block, BlockTable, total
from redeemark.models.losses import Derivatives
from redeemark.models.settings import BoostSettings
from redeemark.models.trees import Node, TreeArrays, add_tree_outputs

# Derivatives are quantized to this step with unbiased stochastic rounding, so tiny values still count in expectation.
# Their sums are then exact regardless of task completion order.
_QUANTIZATION_STEP = 2.0**-16

_RowSample = tuple[np.ndarray, np.ndarray]


class _Split(NamedTuple):
    gain: float
    feature: str
    first_bin_of_no: int
    missing_goes_yes: bool
    yes_sums: np.ndarray
    no_sums: np.ndarray


def grow_tree(
    blocks: BlockTable,
    edges: BinEdges,
    recent: Sequence[TreeArrays],
    loss: Derivatives,
    round_no: int,
    settings: BoostSettings,
) -> list[Node]:
    """Grow the next tree, with bin indices as thresholds. ``recent`` holds the trees not yet in the blocks' scores.

    Uses histogram subtraction: only the child with the smaller Hessian sum is aggregated, and its histogram is
    subtracted from the parent's to get the sibling's.
    """
    rng = np.random.default_rng([settings.seed, round_no])
    features = _sample_features(settings.inputs, settings.input_share_per_tree, rng)
    columns = [list(edges).index(name) for name in features]
    bin_counts = [max(len(edges[name]), 1) + 1 for name in features]
    nodes, to_aggregate, to_subtract = [Node(0, 0, leaf_value=0.0)], [0], {}
    with blocks.derived(
        partial(
            _sample_rows,
            recent,
            loss,
            columns,
            round_no,
            settings.seed,
            settings.row_share,
        )
    ) as sampled_rdd:
        for depth in range(settings.max_depth):
            if not to_aggregate:
                break
            histograms = dict(
                zip(
                    to_aggregate,
                    _build_gradient_histograms(
                        sampled_rdd,
                        TreeArrays(nodes, features),
                        to_aggregate,
                        bin_counts,
                    ),
                )
            )
            histograms |= {
                larger_id: parent_hist - histograms[smaller_id]
                for larger_id, (parent_hist, smaller_id) in to_subtract.items()
            }
            level, to_aggregate, to_subtract = sorted(histograms), [], {}
            stacked = np.stack([histograms[node_id] for node_id in level], axis=1)
            by_feature = dict(
                zip(features, np.split(stacked, np.cumsum(bin_counts)[:-1], axis=2))
            )
            level_features = _sample_features(
                features, settings.input_share_per_level, rng
            )
            for node_id, splits in zip(
                level,
                zip(
                    *(
                        _find_best_splits(name, by_feature[name], settings)
                        for name in level_features
                    )
                ),
            ):
                best = max(splits, key=lambda split: split.gain)
                if best.gain <= settings.min_split_gain:
                    nodes[node_id] = _make_leaf(
                        node_id, depth, best.yes_sums + best.no_sums, settings
                    )
                    continue
                yes_id, no_id = len(nodes), len(nodes) + 1
                missing_id = yes_id if best.missing_goes_yes else no_id
                nodes[node_id] = Node(
                    node_id,
                    depth,
                    best.feature,
                    best.first_bin_of_no,
                    yes_id,
                    no_id,
                    missing_id,
                )
                nodes += [
                    _make_leaf(yes_id, depth + 1, best.yes_sums, settings),
                    _make_leaf(no_id, depth + 1, best.no_sums, settings),
                ]
                smaller_id, larger_id = (
                    (yes_id, no_id)
                    if best.yes_sums[1] <= best.no_sums[1]
                    else (no_id, yes_id)
                )
                to_aggregate.append(smaller_id)
                to_subtract[larger_id] = histograms[node_id], smaller_id
    return nodes


def with_value_thresholds(nodes: Sequence[Node], edges: BinEdges) -> tuple[Node, ...]:
    """Return the tree with its thresholds converted from bin indices to feature values."""
    return tuple(
        (
            node._replace(threshold=float(edges[node.feature][node.threshold - 1]))
            if node.feature
            else node
        )
        for node in nodes
    )


def _sample_features(
    names: Sequence[str], share: float, rng: np.random.Generator
) -> list[str]:
    sampled_indices = rng.choice(
        len(names), max(1, round(share * len(names))), replace=False
    )
    return [names[idx] for idx in sorted(sampled_indices)]


def _make_leaf(
    node_id: int, depth: int, sums: np.ndarray, settings: BoostSettings
) -> Node:
    gradient, hessian = sums
    return Node(
        node_id,
        depth,
        leaf_value=float(
            -settings.learning_rate * gradient / (hessian + settings.leaf_penalty)
        ),
    )


def _sample_rows(
    recent: Sequence[TreeArrays],
    loss: Derivatives,
    columns: list[int],
    round_no: int,
    seed: int,
    share: float,
    block: Block,
) -> _RowSample:
    """Sample a block's rows for this round and return their bins in ``columns`` and quantized loss derivatives.

    Sampling is seeded by round and block, so task retries are deterministic.
    """
    block_id, positive, bins, scores = block
    rng = np.random.default_rng([seed, round_no, block_id + 1])
    mask = rng.random(len(scores)) < share
    derivatives = loss(
        add_tree_outputs(scores[mask], recent, bins[mask]), positive[mask]
    )
    return (
        bins[mask].take(columns, axis=1),
        np.floor(derivatives / _QUANTIZATION_STEP + rng.random(derivatives.shape))
        * _QUANTIZATION_STEP,
    )


def _build_gradient_histograms(
    sampled_rdd: RDD, tree: TreeArrays, node_ids: list[int], bin_counts: list[int]
) -> np.ndarray:
    """Sum gradients and Hessians per bin for each leaf in ``node_ids``, with the bins of all features concatenated."""
    num_nodes = len(node_ids)
    slot_by_node = np.full(tree.dead_end, -1)
    slot_by_node[node_ids] = range(num_nodes)

    def build_block_histogram(sample: _RowSample) -> np.ndarray:
        bins, derivatives = sample
        slots = slot_by_node[tree.walk(bins)[-1]]
        rows = np.flatnonzero(slots >= 0)
        hist_rows = 2 * slots[rows] + [[0], [1]]
        weights = derivatives[:, rows].ravel()
        flat_indices = (
            ((hist_rows * num_bins + column).ravel(), num_bins)
            for column, num_bins in zip(bins[rows].T, bin_counts)
        )
        return np.dstack(
            [
                np.bincount(indices, weights, 2 * num_nodes * num_bins).reshape(
                    num_nodes, 2, num_bins
                )
                for indices, num_bins in flat_indices
            ]
        )

    return total(sampled_rdd, build_block_histogram, (num_nodes, 2, sum(bin_counts)))


def _find_best_splits(
    feature: str, histograms: np.ndarray, settings: BoostSettings
) -> list[_Split]:
    """Return each node's best split on one feature, trying missing values on both sides of every threshold."""

    def structure_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + settings.leaf_penalty)

    missing = histograms[..., :1]
    present = histograms[..., 1:]
    node_sums = histograms.sum(axis=2, keepdims=True)
    prefix_sums = present.cumsum(axis=2) - present
    yes_sums = np.concatenate([prefix_sums, prefix_sums + missing], axis=2)
    no_sums = node_sums - yes_sums
    is_valid = np.minimum(yes_sums[1], no_sums[1]) >= max(
        settings.min_child_weight, _QUANTIZATION_STEP
    )
    gains = np.where(
        is_valid,
        structure_score(yes_sums)
        + structure_score(no_sums)
        - structure_score(node_sums),
        -np.inf,
    )
    num_bins = present.shape[2]
    return [
        _Split(
            gains[slot, best],
            feature,
            best % num_bins + 1,
            best >= num_bins,
            yes_sums[:, slot, best],
            no_sums[:, slot, best],
        )
        for slot, best in enumerate(gains.argmax(axis=1).tolist())
    ]
