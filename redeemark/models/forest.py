"""Bit-parallel scoring of flattened trees, evaluating a split for 64 rows per machine word.

Ordinary traversal costs several lookups per row and level. Here each distinct split condition is evaluated once into
a bitmask with one bit per row. Each tree is stored as a complete binary tree in level order, and bitwise operations
select a row's branch at each level from that level's conditions, based on the branches taken above it. The branch bits
form the leaf index, so the leaf value is the only lookup per row and tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

from redeemark.models.trees import Node, TreeArrays

# A leaf index must fit in one byte.
MAX_FLAT_DEPTH = 8

# Row and tree batch sizes chosen to keep the bitmasks in the CPU cache.
_ROWS_AT_ONCE, _TREES_PER_PACK = 4096, 32

# Limits a row batch's bitmasks to about 8 MB, regardless of how many distinct thresholds the model has.
_CONDITIONS_PER_GROUP = 1 << 14

# Column index, threshold, and whether missing values take the yes branch.
_SplitCondition = tuple[int, float, bool]


class _FlatTree(NamedTuple):
    """A complete tree's split conditions in level order (None where both branches are equivalent) and leaf values."""

    tests: list[_SplitCondition | None]
    values: list[float]


class _TreeBatch(NamedTuple):
    """Condition indices and leaf values of consecutive trees, one row per tree, padded to the same depth."""

    tests: np.ndarray
    values: np.ndarray


class Forest:
    """Trees compiled to score matrices whose columns are ``inputs``, with NaN for missing values.

    Trees that cannot be flattened (too deep, cyclic or with a three-way split) fall back to ordinary traversal.
    Tree order is preserved.
    """

    def __init__(self, trees: Sequence[Sequence[Node]], inputs: Sequence[str]) -> None:
        column_indices = {name: idx for idx, name in enumerate(inputs)}
        compiled_trees = [
            _flatten_tree(nodes, column_indices) or TreeArrays(nodes, inputs)
            for nodes in trees
        ]
        self._stands = [
            _TreeGroup(group, len(inputs))
            for group in _group_trees_by_condition_limit(compiled_trees)
        ]

    def outputs(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf value of every row for each tree, in order."""
        for group in self._stands:
            yield from group.outputs(matrix)

    def scores(
        self, matrix: np.ndarray, base_score: float | np.ndarray = 0.0
    ) -> np.ndarray:
        """Return ``base_score`` plus the tree outputs, summed in order so identical rows get bit-identical scores."""
        scores = np.zeros(len(matrix)) + base_score
        for offset in range(0, len(matrix), _ROWS_AT_ONCE):
            batch_scores = scores[offset : offset + _ROWS_AT_ONCE]
            for output in self.outputs(matrix[offset : offset + _ROWS_AT_ONCE]):
                batch_scores += output
        return scores


class _TreeGroup:
    """Consecutive trees whose split conditions are evaluated together."""

    def __init__(
        self, trees: Sequence[_FlatTree | TreeArrays], num_features: int
    ) -> None:
        conditions = sorted(set().union(*map(_get_split_conditions, trees)))
        condition_indices = {
            None: len(conditions),
            **{condition: idx for idx, condition in enumerate(conditions)},
        }
        self._thresholds = np.array(
            [threshold for _, threshold, _ in conditions], float
        )
        self._missing_says_yes = np.array(
            [missing_goes_yes for _, _, missing_goes_yes in conditions], bool
        )
        self._first_tests = np.searchsorted(
            [column for column, _, _ in conditions], range(num_features + 1)
        )
        self._parts: list[_TreeBatch | TreeArrays] = []
        for is_flat, run in groupby(trees, lambda tree: isinstance(tree, _FlatTree)):
            self._parts += (
                _batch_trees(list(run), condition_indices) if is_flat else run
            )

    def outputs(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        bitmasks = self._answers(matrix)
        for part in self._parts:
            if isinstance(part, _TreeBatch):
                yield from map(
                    np.take,
                    part.values,
                    _compute_leaf_indices(bitmasks[part.tests], len(matrix)),
                )
            else:
                yield part.predict(matrix)

    def _answers(self, matrix: np.ndarray) -> np.ndarray:
        """Return a bitmask of the rows that satisfy each condition, followed by an all-zero mask.

        Thresholds are sorted per column, so a value below one is below all later ones. Each row's bit is set only at
        the first matching threshold and then propagated with a cumulative OR.
        """
        rows = np.arange(len(matrix))
        num_words = -(-len(matrix) // 64)
        word_indices = rows // 64
        row_bits = np.uint64(1) << (rows % 64).astype(np.uint64)
        bitmasks = np.zeros((len(self._thresholds) + 1, num_words), np.uint64)
        for values, start, end in zip(
            matrix.T, self._first_tests, self._first_tests[1:]
        ):
            if start < end:
                bin_masks = np.zeros((end - start + 2, num_words), np.uint64)
                bins = np.searchsorted(
                    self._thresholds[start:end], values, "right"
                ) + np.isnan(values)
                np.add.at(bin_masks.ravel(), bins * num_words + word_indices, row_bits)
                below_threshold = np.bitwise_or.accumulate(
                    bin_masks[:-2], out=bitmasks[start:end]
                )
                below_threshold[self._missing_says_yes[start:end]] |= bin_masks[-1]
        return bitmasks


def _get_split_conditions(tree: _FlatTree | TreeArrays) -> set[_SplitCondition]:
    return set(tree.tests) - {None} if isinstance(tree, _FlatTree) else set()


def _group_trees_by_condition_limit(
    trees: Sequence[_FlatTree | TreeArrays],
) -> Iterator[Sequence[_FlatTree | TreeArrays]]:
    """Yield groups of consecutive trees, ending each group once its distinct conditions reach the limit."""
    start, conditions = 0, set()
    for end, tree in enumerate(trees, 1):
        conditions |= _get_split_conditions(tree)
        if len(conditions) >= _CONDITIONS_PER_GROUP or end == len(trees):
            yield trees[start:end]
            start, conditions = end, set()


def _compute_leaf_indices(bitmasks: np.ndarray, num_rows: int) -> np.ndarray:
    """Return the leaf index for each tree and row, given bitmasks of shape (trees, conditions, words)."""
    leaves = np.zeros((len(bitmasks), num_rows), np.uint8)
    branch_masks = []
    for level in range(bitmasks.shape[1].bit_length()):
        candidates = bitmasks[:, 2**level - 1 : 2 ** (level + 1) - 1]
        for branch_mask in branch_masks:
            half = candidates.shape[1] // 2
            no_subtree = candidates[:, :half]
            yes_subtree = candidates[:, half:]
            candidates = no_subtree ^ (no_subtree ^ yes_subtree) & branch_mask
        branch_masks.append(candidates)
        leaves += leaves
        leaves += np.unpackbits(
            np.ascontiguousarray(candidates[:, 0], "<u8").view(np.uint8),
            1,
            num_rows,
            "little",
        )
    return leaves


def _flatten_tree(
    nodes: Sequence[Node], column_indices: Mapping[str, int]
) -> _FlatTree | None:
    """Pad a tree to a complete binary tree, or return None if it cannot be flattened.

    Shallow leaves are replicated into every position below them. Missing nodes have the value 0.
    """
    by_id = {node.node_id: node for node in nodes}
    level, conditions = [by_id.get(0)], []
    while any(node and node.feature is not None for node in level):
        if len(level) == 2**MAX_FLAT_DEPTH:
            return None
        next_level = []
        for node in level:
            if node is None or node.feature not in column_indices:
                conditions.append(None)
                next_level += 2 * [
                    (
                        node
                        if node is None or node.feature is None
                        else by_id.get(node.missing_id)
                    )
                ]
            elif node.missing_id in (node.yes_id, node.no_id):
                conditions.append(
                    (
                        column_indices[node.feature],
                        node.threshold,
                        node.missing_id == node.yes_id,
                    )
                )
                next_level += [by_id.get(node.no_id), by_id.get(node.yes_id)]
            else:
                return None
        level = next_level
    return _FlatTree(conditions, [node and node.leaf_value or 0.0 for node in level])


def _batch_trees(
    trees: Sequence[_FlatTree], condition_indices: Mapping[_SplitCondition | None, int]
) -> Iterator[_TreeBatch]:
    for offset in range(0, len(trees), _TREES_PER_PACK):
        batch = trees[offset : offset + _TREES_PER_PACK]
        num_leaves = max(len(tree.values) for tree in batch)
        indices = [
            [
                condition_indices[condition]
                for condition in tree.tests + [None] * (num_leaves - len(tree.values))
            ]
            for tree in batch
        ]
        values = [
            np.repeat(tree.values, num_leaves // len(tree.values)) for tree in batch
        ]
        yield _TreeBatch(np.array(indices, np.int32), np.array(values, float))
