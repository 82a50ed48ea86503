"""Partition suffixes into bounded-size groups by variable-length prefix (Mansour et al., "ERA", 2011).

Suffixes are first counted by their leading word. Hot prefixes, those shared by too many suffixes, are extended and
recounted until every group fits. Only the hot prefixes are needed to assign any suffix to its group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemark.llm.batches import broadcast
from redeemark.llm.words import HASH_MULTIPLIER

# Caps the broadcast size per prefix length. The group size is increased if the cap could be exceeded.
MAX_HOT_PREFIXES = 1 << 22

# Maps record batches to their word hashes and the start offsets of their suffixes within those hashes.
SuffixReader = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]
]


class HotPrefixes(NamedTuple):
    """The sorted ``hashes`` of hot prefixes of ``length`` words, and the number of ``groups`` each one needs."""

    length: int
    hashes: np.ndarray
    groups: np.ndarray


def plan_prefixes(
    df: DataFrame,
    read: SuffixReader,
    num_suffixes: int,
    group_size: int,
    max_length: int,
) -> list[Broadcast]:
    """Find and broadcast the hot prefixes of 1, 2, 4, ... up to ``max_length`` words over all suffixes in ``df``."""
    group_size = max(group_size, num_suffixes // MAX_HOT_PREFIXES)
    plan = []
    length = 0
    while length < max_length:
        length = min(2 * length or 1, max_length)
        counts = df.mapInArrow(
            partial(_count, read, tuple(plan), length), "prefix long, suffixes long"
        )
        group_counts = counts.groupBy("prefix").agg(
            F.ceil(F.sum("suffixes") / group_size).alias("groups")
        )
        hot_prefixes = (
            group_counts.filter(F.col("groups") > 1).toArrow().sort_by("prefix")
        )
        if not len(hot_prefixes):
            break
        level = HotPrefixes(
            length, *(column.to_numpy() for column in hot_prefixes.columns)
        )
        plan.append(broadcast(df.sparkSession, level))
    return plan


def assign_prefixes(
    word_hashes: np.ndarray,
    starts: np.ndarray,
    plan: Sequence[Broadcast],
    max_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's prefix hash and group count, which is 1 unless the prefix is still hot at ``max_length``."""
    longest = plan[-1].value.length if plan else 0
    prefixes, active, hot_group_counts = _resolve_prefixes(
        word_hashes, starts, plan, min(2 * longest or 1, max_length)
    )
    group_counts = np.ones(len(starts), np.int64)
    if longest == max_length:
        group_counts[active] = hot_group_counts
    return prefixes, group_counts


def _count(
    read: SuffixReader,
    plan: Sequence[Broadcast],
    length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for word_hashes, starts in read(batches):
        prefixes, active, _ = _resolve_prefixes(word_hashes, starts, plan, length)
        yield pa.record_batch(
            list(np.unique(prefixes[active], return_counts=True)),
            ["prefix", "suffixes"],
        )


def _resolve_prefixes(
    word_hashes: np.ndarray, starts: np.ndarray, plan: Sequence[Broadcast], length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all prefix hashes, plus indices and group counts of those still hot and extended to ``length`` words."""
    prefixes, active, group_counts, hashed_length = (
        np.zeros_like(starts),
        np.arange(len(starts)),
        np.ones_like(starts),
        0,
    )

    def extend_prefixes(target_length: int) -> None:
        for offset in range(hashed_length, target_length):
            prefixes[active] = (
                prefixes[active] * HASH_MULTIPLIER
                + word_hashes[starts[active] + offset]
            )

    for level in (broadcast_level.value for broadcast_level in plan):
        extend_prefixes(level.length)
        positions = np.searchsorted(level.hashes, prefixes[active]) % len(level.hashes)
        is_hot = level.hashes[positions] == prefixes[active]
        active, group_counts, hashed_length = (
            active[is_hot],
            level.groups[positions[is_hot]],
            level.length,
        )
    extend_prefixes(length)
    return prefixes, active, group_counts
