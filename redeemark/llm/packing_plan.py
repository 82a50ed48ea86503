"""Plan how to pack chunks into sequences using only the histogram of chunk lengths.

Uses non-negative least-squares histogram packing (Krell et al., "Efficient Sequence Packing", 2021). Runtime and plan
size depend only on the maximum sequence length, not on the number of chunks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """The number of chunks of each length in a sequence, and the number of sequences that use this pattern."""

    pieces: Counter[int]
    repeats: int

    @property
    def tokens(self) -> int:
        """The number of tokens in one sequence with this pattern."""
        return sum(length * count for length, count in self.pieces.items())


def plan_packing(
    histogram: np.ndarray, depth: int = 3, classes: int = 256
) -> list[PackingPattern]:
    """Return patterns that exactly cover ``histogram``, the chunk counts for lengths 0 to the maximum sequence length.

    Lengths are rounded up into at most ``classes`` buckets. All combinations of up to ``depth`` buckets that fill a
    sequence are enumerated, and their repeat counts are fitted to the histogram and rounded. The remaining chunks are
    packed greedily, using their exact lengths and no depth limit.
    """
    max_length = len(histogram) - 1
    remaining = histogram.tolist()
    bucket_width = -(-max_length // classes)
    num_buckets = max_length // bucket_width
    combinations = list(integer_partitions(num_buckets, depth, num_buckets))
    packing_matrix = np.transpose(
        [np.bincount(sizes, minlength=num_buckets + 1)[1:] for sizes in combinations]
    )
    bucket_counts = (
        histogram[1 : num_buckets * bucket_width + 1]
        .reshape(num_buckets, bucket_width)
        .sum(axis=1)
    )
    repeats = non_negative_least_squares(
        packing_matrix.astype(float), bucket_counts.astype(float)
    )

    patterns = []
    for idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        length_ranges = [
            range(size * bucket_width, (size - 1) * bucket_width, -1)
            for size in combinations[idx]
        ]
        patterns += _allocate_chunks(length_ranges, round(repeats[idx]), remaining)
    return _pack_best_fit(patterns, remaining)


def integer_partitions(
    total: int, depth: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield every partition of ``total`` into at most ``depth`` non-increasing parts no larger than ``max_part``."""
    if total == 0:
        yield ()
    elif depth:
        for part in range(min(total, max_part), (total - 1) // depth, -1):
            yield from (
                (part, *rest)
                for rest in integer_partitions(total - part, depth - 1, part)
            )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimize ``||matrix @ x - target||`` for ``x >= 0`` with the active-set method of Lawson and Hanson (1974).

    The solution has no more positive entries than the matrix has rows, so rounding it introduces little error.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.empty(0, int)
    tolerance = 1e-7 * max(np.abs(target).max(), 1.0)
    for _ in range(3 * matrix.shape[1]):
        neg_gradient = (
            target - matrix[:, passive_set] @ solution[passive_set]
        ) @ matrix
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, neg_gradient.argmax())
        while True:
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            candidate = np.linalg.solve(columns.T @ columns, target @ columns)
            negative = np.flatnonzero(candidate < 0)
            if not len(negative):
                solution[passive_set] = candidate
                break
            step_sizes = current[negative] / (current[negative] - candidate[negative])
            blocking_idx = negative[step_sizes.argmin()]
            solution[passive_set] = np.maximum(
                current + step_sizes.min() * (candidate - current), 0
            )
            solution[passive_set[blocking_idx]] = 0
            passive_set = np.delete(passive_set, blocking_idx)
    return solution


def _allocate_chunks(
    length_ranges: list[range], repeats: int, remaining: list[int]
) -> Iterator[PackingPattern]:
    """Yield patterns for up to ``repeats`` sequences with one chunk per range, consuming ``remaining`` in place."""
    while repeats:
        chunks = Counter()
        for lengths in length_ranges:
            length = next(
                (length for length in lengths if remaining[length] > chunks[length]),
                None,
            )
            if length is None:
                return
            chunks[length] += 1
        num_sequences = min(
            repeats, *(remaining[length] // count for length, count in chunks.items())
        )
        for length, count in chunks.items():
            remaining[length] -= count * num_sequences
        repeats -= num_sequences
        yield PackingPattern(chunks, num_sequences)


def _pack_best_fit(
    patterns: list[PackingPattern], remaining: list[int]
) -> list[PackingPattern]:
    """Pack the ``remaining`` chunks using best-fit decreasing, starting new sequences when no existing one fits."""
    max_length = len(remaining) - 1
    by_free_space = [[] for _ in remaining]
    for pattern in patterns:
        by_free_space[max_length - pattern.tokens].append(pattern)
    for length in range(max_length, 0, -1):
        count = remaining[length]
        while count:
            space = next(
                (space for space in range(length, max_length) if by_free_space[space]),
                max_length,
            )
            chunks, repeats = (
                by_free_space[space].pop() if space < max_length else (Counter(), count)
            )
            per_seq = min(space // length, count)
            filled = min(repeats, count // per_seq)
            by_free_space[space - per_seq * length].append(
                PackingPattern(chunks + Counter({length: per_seq}), filled)
            )
            if chunks and filled < repeats:
                by_free_space[space].append(PackingPattern(chunks, repeats - filled))
            count -= per_seq * filled
    return [pattern for group in by_free_space for pattern in group]
