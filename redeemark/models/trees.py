"""Tree ensembles and vectorized tree traversal over batches of rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from redeemark.schemas import MODEL_INPUTS

# Training traverses trees using bin indices instead of raw values. This bin is reserved for missing values.
MISSING_BIN = 0


class Node(NamedTuple):
    """A leaf, or a split that sends values below ``threshold`` to ``yes_id`` and nulls to ``missing_id``."""

    node_id: int
    depth: int
    feature: str | None = None
    threshold: float | None = None
    yes_id: int | None = None
    no_id: int | None = None
    missing_id: int | None = None
    leaf_value: float | None = None


class TreeArrays:
    """A tree as arrays indexed by node position, for matrices with one row per receipt and one column per feature.

    Malformed trees are tolerated: an unknown feature is treated as missing, and a traversal that hits a missing node
    or a cycle ends at a sentinel position with the value 0.
    """

    def __init__(self, nodes: Sequence[Node], inputs: Sequence[str]) -> None:
        self.dead_end = len(nodes)
        position_by_id = {node.node_id: idx for idx, node in enumerate(nodes)}
        column_indices = {name: idx for idx, name in enumerate(inputs)}
        self.root = position_by_id.get(0, self.dead_end)
        self.is_split = np.array([node.feature is not None for node in nodes] + [False])
        self.column = np.array(
            [column_indices.get(node.feature, -1) for node in nodes] + [-1]
        )
        self.threshold = np.array([node.threshold or 0.0 for node in nodes] + [0.0])
        self.value = np.array([node.leaf_value or 0.0 for node in nodes] + [0.0])
        self.branches = np.repeat(np.arange(len(nodes) + 1), 3)
        for idx, node in enumerate(nodes):
            if node.feature is not None:
                child_ids = (
                    (node.no_id, node.yes_id, node.missing_id)
                    if node.feature in column_indices
                    else [node.missing_id]
                )
                self.branches[3 * idx : 3 * idx + 3] = [
                    position_by_id.get(child_id, self.dead_end)
                    for child_id in child_ids
                ]

    def walk(self, matrix: np.ndarray) -> list[np.ndarray]:
        """Return every row's node position at each depth, starting at the root. Rows that reach a leaf stay there."""
        flat_values = matrix.ravel()
        row_offsets = np.arange(len(matrix)) * matrix.shape[1]
        path = [np.full(len(matrix), self.root)]
        while self.is_split[positions := path[-1]].any():
            if len(path) > self.dead_end:
                return self._without_loops(path)
            values = flat_values[row_offsets + self.column[positions]]
            is_missing = (
                np.isnan(values) if values.dtype.kind == "f" else values == MISSING_BIN
            )
            path.append(
                self.branches[
                    3 * positions
                    + np.where(is_missing, 2, values < self.threshold[positions])
                ]
            )
        return path

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return self.value[self.walk(matrix)[-1]]

    def _without_loops(self, path: list[np.ndarray]) -> list[np.ndarray]:
        steps = np.array(path)
        revisited = [
            self.is_split[positions] & (steps[:depth] == positions).any(axis=0)
            for depth, positions in enumerate(steps)
        ]
        return list(np.where(revisited, self.dead_end, steps))


def add_tree_outputs(
    base_score: float | np.ndarray, trees: Iterable[TreeArrays], matrix: np.ndarray
) -> np.ndarray:
    """Return ``base_score`` plus the tree outputs, summed in order so identical rows get bit-identical scores."""
    scores = np.zeros(len(matrix)) + base_score
    for tree in trees:
        scores += tree.predict(matrix)
    return scores


@dataclass(frozen=True)
class Ensemble:
    """Trees in boosting order. A row's raw score is ``base_score`` plus the sum of its leaf values."""

    trees: tuple[tuple[Node, ...], ...] = ()
    inputs: tuple[str, ...] = MODEL_INPUTS
    base_score: float = 0.0

    def arrays(self) -> list[TreeArrays]:
        """Convert the trees to :class:`TreeArrays` for matrices whose columns are ``inputs``."""
        return [TreeArrays(nodes, self.inputs) for nodes in self.trees]
