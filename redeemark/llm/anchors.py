"""Compute anchors (minimizers) to co-locate identical byte windows and rule out text that cannot be duplicated.

A window's anchor is the minimum hash of its k-grams (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). It depends
only on the window's content, so identical windows have the same anchor regardless of position. Adjacent windows usually
share an anchor and are processed together as one *span*.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from redeemark.llm.batches import changes

# Offsets within a span fit in one byte.
MAX_SPAN_WINDOWS = 256

_BLOCK_SIZE = 1 << 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class AnchorSpans(NamedTuple):
    """Parallel arrays of each span's row index, starting byte offset within that row, window count and anchor.

    A span is ``periodic`` if its anchor occurs at multiple positions, so it may contain repeats of itself.
    """

    row: np.ndarray
    start: np.ndarray
    strings: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def stretches(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Iterator[AnchorSpans]:
    """Yield spans that cover each ``window_size``-byte window of the texts delimited by ``offsets`` exactly once."""
    boundaries = np.union1d(offsets, offsets - window_size + 1)
    for block_start in range(offsets[0], offsets[-1] - window_size + 1, _BLOCK_SIZE):
        block_end = min(block_start + _BLOCK_SIZE, offsets[-1] - window_size + 1)
        hashes, anchors = _anchors(
            data[block_start : block_end + window_size - 1], window_size
        )
        is_span_start = changes(anchors)
        is_span_start[
            boundaries[slice(*np.searchsorted(boundaries, [block_start, block_end]))]
            - block_start
        ] = True
        grid = slice(None, None, MAX_SPAN_WINDOWS // 2)
        is_span_start[grid] |= ~changes(anchors[grid])
        span_starts = np.flatnonzero(is_span_start)

        periodic = np.zeros(len(span_starts), bool)
        repeated_anchor_positions = np.flatnonzero(
            (hashes[: len(anchors) - 1] == anchors[1:]) & ~is_span_start[1:]
        )
        periodic[
            np.searchsorted(span_starts, repeated_anchor_positions, "right") - 1
        ] = True
        rows = np.searchsorted(offsets, block_start + span_starts, "right") - 1
        spans = AnchorSpans(
            rows,
            block_start + span_starts - offsets[rows],
            np.diff(span_starts, append=block_end - block_start),
            anchors[span_starts],
            periodic,
        )
        in_bounds = block_start + span_starts + window_size <= offsets[rows + 1]
        yield AnchorSpans(*(values[in_bounds] for values in spans))


def _anchors(data: np.ndarray, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all k-gram hashes, with k up to a third of ``window_size``, and the minimum hash in each window."""
    hashes = (data + np.uint64(1)) * np.uint64(_HASH_MULTIPLIER)
    kgram_size = 1
    hashes ^= hashes >> 29
    while 6 * kgram_size <= window_size:
        hashes = (
            hashes[:-kgram_size] * np.uint64(pow(_HASH_MULTIPLIER, kgram_size, 1 << 64))
            + hashes[kgram_size:]
        )
        kgram_size *= 2
    anchors = hashes = hashes.view(np.int64)
    covered_bytes = kgram_size
    while covered_bytes < window_size:
        step = min(covered_bytes - kgram_size + 1, window_size - covered_bytes)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered_bytes = covered_bytes + step
    return hashes, anchors
