"""Allocate limited stock in parallel, with the same result as a sequential greedy pass over all claims by ``turn``.

A claim is granted if its claimant (``taker``) has no allocation yet and its item is still in stock. Claimants and items
both prefer lower turns, so the result is the unique stable matching, which deferred acceptance (Gale and Shapley, 1962)
finds regardless of proposal order. Each round has two steps:

1. Partition the claimants so that competitors are co-located, and run the greedy pass on each partition independently.
   More competition never helps a claimant, so a local rejection is final. A local grant is a *proposal*.
2. Compute running counts per item in turn order, across partitions. A claim preceded by at least ``stock`` proposals is
   rejected. A proposal preceded by fewer than ``stock`` claims is final, and its claimant is removed.

The first step resolves long displacement chains in one pass, and the second ensures that each round shrinks the input.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redeemark.operators.joins import lookup, stack
from redeemark.operators.ordering import top_n_per_group, with_running_totals
from redeemark.sources.workspace import materialize, working_tables

CLAIM_COLUMNS = ("turn", "taker", "item", "stock", "market")


def add_priority_order(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a ``turn`` column that increases monotonically with ``order``, and materialize the result.

    ``order`` must have no ties. Turns are not consecutive.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(sorted_df.withColumn("turn", F.monotonically_increasing_id()))


def granted_claims(claims: DataFrame, claims_per_round: int = 512) -> DataFrame:
    """Return the ``taker`` and ``turn`` of each granted claim: at most one per claimant and ``stock`` per ``item``.

    ``turn``, ``taker`` and ``item`` must be non-null longs, and turns must be unique. Every claim on an item carries
    its ``stock``; null or less than 1 means out of stock. Items that the same claimants compete for should share a
    ``market``, which reduces the number of rounds. ``claims_per_round`` limits the claims per claimant sent to a task.
    Neither affects the result.
    """
    if claims_per_round < 1:
        raise ValueError("Every taker needs at least one claim per round.")
    pending = claims.filter(F.col("stock") > 0).select(*CLAIM_COLUMNS)
    granted_dfs = []
    with ExitStack() as previous_scope:
        while True:
            with ExitStack() as temp_scope, ExitStack() as current_scope:
                with working_tables(temp_scope):
                    counted_df = _add_claim_counts(
                        pending, _proposals(pending, claims_per_round)
                    )
                is_final = (F.col("proposals") == 1) & (
                    F.col("claims_before") < F.col("stock")
                )
                granted_dfs.append(
                    materialize(
                        counted_df.filter(is_final).select("taker", "turn", "item")
                    )
                )
                pending = materialize(
                    _get_pending_claims(counted_df, granted_dfs[-1]), current_scope
                )
                previous_scope.close()
                previous_scope.push(current_scope.pop_all())
            unmatched_df = (
                pending.groupBy("taker")
                .agg(F.max("proposals").alias("proposals"))
                .filter("proposals = 0")
            )
            if unmatched_df.isEmpty():
                # Every remaining claimant holds a proposal, so none can be displaced.
                granted_dfs.append(
                    materialize(pending.filter("proposals = 1").select("taker", "turn"))
                )
                return stack(granted_dfs).select("taker", "turn")


def _proposals(pending: DataFrame, claims_per_round: int) -> DataFrame:
    """Run the greedy allocation within each partition.

    Returns each claimant's last evaluated turn (``reached``) and whether that claim was granted locally (``holds``).
    """
    top_claims_df = top_n_per_group(
        pending, ["taker"], [F.col("turn")], claims_per_round
    )
    first_claim = F.first(F.struct("market", "turn")).over(
        Window.partitionBy("taker").orderBy("turn")
    )
    # Range partitioning co-locates each claimant's claims and spreads a skewed market across many tasks.
    partitioned_df = top_claims_df.withColumn("lead", first_claim).repartitionByRange(
        "lead.market", "lead.turn"
    )
    sorted_df = partitioned_df.sortWithinPartitions("turn").select(
        "turn", "taker", "item", "stock"
    )
    return sorted_df.mapInArrow(
        _allocate_partition, "taker long, reached long, holds boolean"
    )


def _allocate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last_turns = {}
    matched = set()
    allocated_counts = Counter()
    for batch in batches:
        for turn, claimant, item, stock in zip(
            *(column.to_numpy().tolist() for column in batch.columns)
        ):
            if claimant not in matched:
                last_turns[claimant] = turn
                if allocated_counts[item] < stock:
                    allocated_counts[item] += 1
                    matched.add(claimant)
    if last_turns:
        is_matched = [claimant in matched for claimant in last_turns]
        yield pa.record_batch(
            {
                "taker": list(last_turns),
                "reached": list(last_turns.values()),
                "holds": is_matched,
            }
        )


def _add_claim_counts(pending: DataFrame, proposals_df: DataFrame) -> DataFrame:
    """Drop locally rejected claims and add the per-item running totals ``claims_before`` and ``proposals_before``."""
    is_proposal = F.col("holds") & (F.col("turn") == F.col("reached"))
    active_df = lookup(pending, proposals_df, ["taker"]).filter(
        is_proposal | (F.col("turn") > F.col("reached"))
    )
    # Materialize so that sampling the range bounds for the running totals does not recompute the join.
    flagged_df = materialize(
        active_df.select(*CLAIM_COLUMNS, is_proposal.cast("int").alias("proposals"))
    )
    return with_running_totals(
        flagged_df.withColumn("claims", F.lit(1)),
        ["item"],
        F.col("turn"),
        ["claims", "proposals"],
    )


def _get_pending_claims(counted_df: DataFrame, granted_df: DataFrame) -> DataFrame:
    """Drop rejected claims and claimants with a final grant, and subtract the granted units from ``stock``."""
    eligible_df = counted_df.filter(F.col("proposals_before") < F.col("stock"))
    unallocated_df = lookup(eligible_df, granted_df.select("taker"), ["taker"], "anti")
    joined_df = lookup(
        unallocated_df,
        granted_df.groupBy("item").agg(F.count("*").alias("taken")),
        ["item"],
    )
    return joined_df.withColumn("stock", F.col("stock") - F.zeroifnull("taken")).select(
        *CLAIM_COLUMNS, "proposals"
    )
