"""Partition rows by user once, so that all per-user steps share one shuffle.

Aggregations, windows and joins whose keys include the user need no further shuffle once rows are partitioned by user.
That would send a hot key, such as a shared card, to a single task, so the few skewed users form a separate group. Their
rows go through the same steps with one shuffle per step, which distributes the load.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemark.operators.joins import lookup, stack
from redeemark.operators.tallies import count_copies

# A user with more rows than this is treated as skewed. None of these constants affects results.
SKEWED_USER_ROW_THRESHOLD = 20_000
ROWS_PER_TASK = 400_000

# The largest users are selected first, so any remaining user has at most about 1 / MAX_SKEWED_USERS of the rows.
MAX_SKEWED_USERS = 10_000

_SAMPLE_FRACTION = 0.002


@dataclass(frozen=True, eq=False)
class UserGroup:
    """The rows matching the ``members`` predicate, partitioned by user if a partition count (``tasks``) is set."""

    members: Column
    tasks: int | None = None

    @property
    def is_gathered(self) -> bool:
        """Whether the rows are partitioned by user. If so, ``user_id`` is never null."""
        return self.tasks is not None

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Return the group's rows. If partitioned by user, all consumers in one plan share one scan and shuffle."""
        group_df = df.filter(self.members)
        if not self.is_gathered:
            return group_df
        # The generator stops Spark from pushing each consumer's filters and column pruning below the shuffle.
        other_cols = F.inline(
            F.array(F.struct(*(name for name in df.columns if name != "user_id")))
        )
        return (
            group_df.repartition(self.tasks, "user_id")
            .select("user_id", other_cols)
            .select(*df.columns)
        )

    def tallies_of(self, counts: DataFrame) -> DataFrame:
        """Return the group's rows from a table with ``copies``. All consumers share one scan, partitioned or not."""
        return (
            self.rows_of(counts)
            if self.is_gathered
            else count_copies(self.rows_of(counts))
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, keys: Iterable[str]
    ) -> DataFrame:
        """Join two DataFrames derived from the group's rows using :func:`lookup`. ``keys`` must include the user."""
        if not self.is_gathered:
            return lookup(df, lookup_df, keys)
        # Each partition of the lookup table is bounded, so use a shuffle hash join to avoid sorting either side.
        return lookup(df, lookup_df.hint("shuffle_hash"), keys, never_null=["user_id"])


def split_users_by_skew(*dfs: DataFrame) -> list[UserGroup]:
    """Split users into disjoint groups: one for regular users and, if needed, one for skewed or null user ids.

    Eagerly scans ``user_id``, using a sample to detect skewed users and choose a partition count for the rest.
    """
    user = F.col("user_id")
    sample = stack(df.select(user) for df in dfs).filter(
        user.isNull() | (F.rand(0) < _SAMPLE_FRACTION)
    )
    sizes = sample.rollup(user).agg(
        (F.count(user) / _SAMPLE_FRACTION).alias("rows"),
        F.grouping(user).alias("is_total"),
    )
    largest = sizes.filter(
        user.isNull() | (F.col("rows") > SKEWED_USER_ROW_THRESHOLD)
    ).orderBy(user.isNotNull(), F.desc("rows"))
    estimates = largest.limit(MAX_SKEWED_USERS + 2).collect()
    skewed_counts = {
        estimate.user_id: estimate.rows
        for estimate in estimates
        if not estimate.is_total
    }
    num_rows = sum(estimate.rows for estimate in estimates if estimate.is_total) - sum(
        skewed_counts.values()
    )

    cores = sample.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        2,
        min(
            math.ceil(num_rows / SKEWED_USER_ROW_THRESHOLD),
            cores * math.ceil(num_rows / ROWS_PER_TASK / cores),
        ),
    )
    is_regular = user.isNotNull()
    if skewed_ids := sorted(skewed_counts.keys() - {None}):
        is_regular &= ~user.isin(skewed_ids)
    regular_group = UserGroup(is_regular, num_partitions)
    return [regular_group, UserGroup(~is_regular)] if skewed_counts else [regular_group]
