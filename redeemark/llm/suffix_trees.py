"""Word-level suffix subtrees, built top-down one level at a time.

Implements the partition-and-build scheme of Tata, Hankins and Patel ("Practical Suffix Tree Construction", 2004).
Trees are truncated at a given height, since everything below a node at that depth is already a repeat.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from redeemark.llm.batches import changes, concat_ranges

# Sentinel for a position outside the text. Treated as unequal to every word, including itself.
NO_WORD = -1


class Subtrees(NamedTuple):
    """The internal nodes of a set of suffix subtrees.

    A node represents a prefix of ``depth`` words and covers ``size`` suffixes in ``leaves``, starting at ``first``. Its
    range is therefore nested in its parent's. Suffixes that match up to the full height keep their input order.
    """

    leaves: np.ndarray
    depth: np.ndarray
    first: np.ndarray
    size: np.ndarray


class Repeats(NamedTuple):
    """Suffixes that share a full-depth node with an earlier suffix, with flags for left and right maximality."""

    suffixes: np.ndarray
    left_maximal: np.ndarray
    right_maximal: np.ndarray


def build_subtrees(
    symbols: np.ndarray, starts: np.ndarray, groups: np.ndarray, height: int
) -> Subtrees:
    """Build one subtree per distinct value in ``groups`` over the suffixes of ``symbols`` at ``starts``.

    Every suffix must have at least ``height`` symbols. An edge extends while all its suffixes share the next symbol and
    ends in a node where they diverge. Suffixes are sorted only at those nodes, and singletons need no further work.
    """
    leaves = np.argsort(groups, kind="stable")
    positions = np.arange(len(leaves))
    is_node_start = changes(groups[leaves])
    nodes = []
    for depth in range(height + 1):
        non_singleton = ~(is_node_start & np.roll(is_node_start, -1))
        positions = positions[non_singleton]
        is_node_start = is_node_start[non_singleton]
        node_starts = np.flatnonzero(is_node_start)
        sizes = np.diff(node_starts, append=len(positions))
        if depth < height:
            next_symbols = symbols[starts[leaves[positions]] + depth]
            branching = np.unique(
                np.searchsorted(
                    node_starts, np.flatnonzero(changes(next_symbols) & ~is_node_start)
                )
                - 1
            )
            node_starts = node_starts[branching]
            sizes = sizes[branching]
            members = concat_ranges(node_starts, sizes)
            by_child = members[
                np.argsort(
                    np.repeat(node_starts, sizes) << 32 | next_symbols[members],
                    kind="stable",
                )
            ]
            leaves[positions[members]] = leaves[positions[by_child]]
            is_node_start[members] |= changes(next_symbols[by_child])
        nodes.append((np.full(len(node_starts), depth), positions[node_starts], sizes))
    return Subtrees(leaves, *map(np.concatenate, zip(*nodes)))


def find_full_depth_repeats(
    trees: Subtrees, height: int, before: np.ndarray, after: np.ndarray
) -> Repeats:
    """Extract repeats from the full-depth nodes. The input suffixes must have been ordered earliest first.

    ``before`` and ``after`` hold the symbols on either side of each suffix's first ``height`` symbols. A leaf starts a
    maximal repeat if no earlier leaf of its node has the same preceding symbol, and ends one if none has the same
    following symbol.
    """
    is_full_depth = trees.depth == height
    leaves = trees.leaves[
        concat_ranges(trees.first[is_full_depth], trees.size[is_full_depth])
    ]
    node_ids = np.repeat(np.arange(is_full_depth.sum()), trees.size[is_full_depth])
    is_repeat = ~changes(node_ids)

    def has_new_context(context: np.ndarray) -> np.ndarray:
        is_new = context == NO_WORD
        is_new[np.unique(node_ids << 32 | context - NO_WORD, return_index=True)[1]] = (
            True
        )
        return is_new[is_repeat]

    return Repeats(
        leaves[is_repeat],
        has_new_context(before[leaves]),
        has_new_context(after[leaves]),
    )
