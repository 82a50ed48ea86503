"""Prune boilerplate subtrees from a page layout using node importance scores from the site style tree."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from redeemark.llm.html_pages import ARTICLE, BOX, CELL, FURNITURE, MAIN, PART

# Each additional style of a node scales its subtree's weight by this factor, in favor of its presentation entropy.
ATTENUATION = 0.9

# Boost applied during core node selection to text that is marked up as the article or has a title.
MARKED_WEIGHT = 10.0

# Entropy can't distinguish rotating ads or comments from an article, so penalize nodes named or structured like them.
SUSPECT_WEIGHT = 0.2

# Minimum text size, relative to the article, for a dissimilar sibling to count as content rather than a teaser.
MIN_SIBLING_RATIO = 0.2


class Node(NamedTuple):
    """A layout node with its style tree statistics, aggregated over all pages of the site.

    ``presentation`` is the entropy of the node's ``styles``. ``content`` is the importance of its own text, from 0 to
    1, and ``chars`` is that text's mean length. ``recurring`` holds its leaves: the blocks that appear on most of its
    pages, each with a ``feature`` and an ``importance``.
    """

    parent: int
    label: int
    kind: str
    suspect: bool
    titled: bool
    has_text: bool
    styles: int
    presentation: float
    content: float
    chars: float
    recurring: list[dict]


def prune(nodes: Sequence[Node], min_importance: float) -> tuple[list[bool], list[int]]:
    """Return a mask of the nodes whose own text is main content, and the features of boilerplate blocks.

    Parents must precede their children in ``nodes``. The core is the node with the most informative text. The article
    around it is kept, except for subtrees and blocks whose importance is below ``min_importance`` times the core's.
    Tables are kept or dropped as a whole.
    """
    confidence = []
    for node in nodes:
        node_weight = (
            0.0 if node.kind == FURNITURE else SUSPECT_WEIGHT if node.suspect else 1.0
        )
        confidence.append(
            node_weight * (confidence[node.parent] if confidence else 1.0)
        )
    char_counts = [
        node.chars if node.has_text and weight else 0.0
        for node, weight in zip(nodes, confidence)
    ]
    core = _find_core_node(nodes, char_counts, confidence)
    if not char_counts[core] * nodes[core].content:
        return [False] * len(nodes), []
    threshold = min_importance * nodes[core].content
    path = _path_to_root(nodes, core)
    importance, sizes = _composite_importance(nodes, char_counts)

    titles = (
        idx
        for idx in range(core, -1, -1)
        if nodes[idx].titled and confidence[idx] >= confidence[core]
    )
    title = next((idx for idx in titles if nodes[idx].content >= threshold), None)
    body, root = _article_bounds(nodes, path, title)
    child_on_path = {nodes[idx].parent: idx for idx in path}
    comment_sections = _find_comment_sections(nodes, threshold)
    keep_mask = [idx == root for idx in range(len(nodes))]
    for idx, node in enumerate(nodes[root + 1 :], root + 1):
        path_sibling = child_on_path.get(node.parent)
        is_similar = (
            path_sibling is not None
            and node.label == nodes[path_sibling].label
            and node.kind != CELL
        )
        is_suspect = not is_similar and (
            node.suspect or idx > core and idx in comment_sections
        )
        is_content = (
            importance[idx] * (SUSPECT_WEIGHT if is_suspect else 1) >= threshold
        )
        if path_sibling is not None and node.parent < body:
            is_intro = (
                title is not None
                and idx < core
                and (idx >= title or idx in _path_to_root(nodes, title))
            )
            is_content &= (
                is_similar
                or is_intro
                or sizes[idx] >= MIN_SIBLING_RATIO * sizes[path_sibling]
            )
        else:
            is_content |= node.kind == CELL and not node.suspect
        keep_mask[idx] = keep_mask[node.parent] and (idx == path_sibling or is_content)
    blocks = (block for node in nodes if node.kind != CELL for block in node.recurring)
    return keep_mask, [
        block["feature"] for block in blocks if block["importance"] < threshold
    ]


def _path_to_root(nodes: Sequence[Node], idx: int) -> list[int]:
    path = [idx]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    return path


def _find_core_node(
    nodes: Sequence[Node], char_counts: Sequence[float], confidence: Sequence[float]
) -> int:
    in_article, scores = [], []
    for node, size, weight in zip(nodes, char_counts, confidence):
        in_article.append(
            node.kind in (ARTICLE, MAIN) or node.parent >= 0 and in_article[node.parent]
        )
        under_title = node.titled or node.parent > 0 and nodes[node.parent].titled
        scores.append(
            size
            * node.content**2
            * weight
            * MARKED_WEIGHT ** (in_article[-1] + 0.5 * under_title)
        )
    return scores.index(max(scores))


def _article_bounds(
    nodes: Sequence[Node], path: Sequence[int], title: int | None
) -> tuple[int, int]:
    """Walk up from the core and return the article body and the root whose children may continue the article.

    The body is the declared article, or else the lowest container that is not part of a larger one. The root extends up
    to include the title or, if there is none, to the declared main area or the body's parent.
    """
    article, main = (
        next((idx for idx in path if nodes[idx].kind == kind), 0)
        for kind in (ARTICLE, MAIN)
    )
    if article:
        return article, article
    body = next(idx for idx in path if nodes[idx].titled or nodes[idx].kind != PART)
    if title is None:
        return body, min(body, main or max(nodes[body].parent, 0))
    root = min(body, max(set(path) & set(_path_to_root(nodes, title))))
    return root if root == title != 0 else body, root


def _find_comment_sections(nodes: Sequence[Node], threshold: float) -> set[int]:
    """Find comment sections in any language: containers with a static heading and several children of one label."""
    child_counts = Counter(
        (node.parent, node.label) for node in nodes if node.kind in (BOX, ARTICLE)
    )
    candidates = {
        parent: nodes[parent]
        for (parent, _), count in child_counts.items()
        if count > 1
    }
    return {
        idx
        for idx, node in candidates.items()
        if node.kind == BOX and node.has_text and node.content < threshold
    }


def _composite_importance(
    nodes: Sequence[Node], char_counts: Sequence[float]
) -> tuple[list[float], list[float]]:
    """Compute subtree importance (presentation entropy blended with mean text importance) and text size, bottom-up."""
    sizes = list(char_counts)
    weighted_sums = [size * node.content for node, size in zip(nodes, char_counts)]
    importance = [0.0] * len(nodes)
    for idx in range(len(nodes) - 1, -1, -1):
        node = nodes[idx]
        if sizes[idx]:
            text_weight = ATTENUATION**node.styles
            importance[idx] = (
                1 - text_weight
            ) * node.presentation + text_weight * weighted_sums[idx] / sizes[idx]
        if idx:
            sizes[node.parent] += sizes[idx]
            weighted_sums[node.parent] += sizes[idx] * importance[idx]
    return importance, sizes
