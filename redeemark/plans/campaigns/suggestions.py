"""Recommend merchants whose coupons each user should receive.

Each merchant has a neighbour list, ranked by the fraction of its customers shared with each neighbour. A global
popularity list, which applies to every user, ranks all merchants by their share of all users. A user's affinity to a
merchant is that merchant's highest share on the popularity list or on the list of any merchant the user has visited.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.operators.folds import SCORING_FOLD, Fold
from redeemark.operators.joins import fan_out, lookup, stack
from redeemark.operators.neighbours import MIN_SHARED_CUSTOMERS, SharedCustomers
from redeemark.operators.ordering import top_n_per_group, with_running_totals
from redeemark.plans.features.inputs import history
from redeemark.sources.workspace import materialize

# Pseudo-count added to each merchant's customer total, which shrinks the affinities derived from small merchants.
DAMPING_CUSTOMERS = 10

# Factor by which the list scan depth grows on each iteration. Affects speed only.
_DEPTH_GROWTH_FACTOR = 4

# Approximate number of list entries processed per task. Affects speed and memory only.
ENTRIES_PER_TASK = 1_000_000

_VISIT_KEY = ["user_id", "merchant_id"]


def recommend_merchants(
    spark: SparkSession, data_dir: str, count: int = 5, fold: Fold = SCORING_FOLD
) -> DataFrame:
    """Recommend the highest-affinity unvisited merchants to each user in a fold's history."""
    return suggest_merchants(history(spark, data_dir, [fold]), count)


def suggest_merchants(rows: DataFrame, count: int) -> DataFrame:
    """Return each user's exact top ``count`` unvisited merchants by ``affinity``, computed from user-merchant ``rows``.

    Ties are broken by the merchant's rank on its list, then by the lower ID. The top list entries are enough for nearly
    every user; a list is scanned deeper only if its remaining entries could still improve some user's result.
    """
    customers = SharedCustomers(rows)
    visits = customers.visits.select(*_VISIT_KEY)
    popularity = _rank_merchants_by_popularity(customers)
    pending_lists = materialize(
        stack(
            [customers.visits, customers.visits.select("user_id", "reach").distinct()]
        )
    )
    depth = count
    final_results = []
    partial_results = []
    while not final_results or not pending_lists.isEmpty():
        depth *= _DEPTH_GROWTH_FACTOR
        top_entries = _get_top_list_entries(
            customers, popularity, pending_lists.select("merchant_id").distinct(), depth
        )
        entries, num_partitions = _select_candidate_entries(
            pending_lists, top_entries, count, depth
        )
        candidates = stack([entries, *partial_results]).repartition(
            num_partitions, *_VISIT_KEY
        )
        unvisited = (
            candidates.groupBy(*_VISIT_KEY)
            .agg(F.max("merit").alias("merit"))
            .join(visits, _VISIT_KEY, "left_anti")
        )
        top_merchants = materialize(
            top_n_per_group(
                unvisited, ["user_id"], [F.desc("merit"), F.asc("merchant_id")], count
            )
        )

        thresholds = top_merchants.filter(F.col("rank_no") == count).select(
            "user_id", F.col("merit").alias("to_beat")
        )
        # Users who visited fewer merchants already have ``count`` unvisited ones in the scanned part of any longer list.
        high_reach_lists = pending_lists.filter(F.col("reach") + count > depth)
        upper_bounds = lookup(
            high_reach_lists,
            top_entries.filter(F.col("partner_id").isNull()),
            ["merchant_id"],
            "inner",
        )
        can_improve = F.col("to_beat").isNull() | (F.col("merit") >= F.col("to_beat"))
        pending_lists = materialize(
            lookup(upper_bounds, thresholds, ["user_id"])
            .filter(can_improve)
            .select(*_VISIT_KEY, "reach")
        )
        pending_users = pending_lists.select("user_id").distinct()
        final_results.append(top_merchants.join(pending_users, "user_id", "left_anti"))
        partial_results = [top_merchants.join(pending_users, "user_id", "left_semi")]
    return stack(final_results).select(
        "user_id", "rank_no", "merchant_id", "merit.affinity"
    )


def _select_candidate_entries(
    pending_lists: DataFrame, top_entries: DataFrame, count: int, depth: int
) -> tuple[DataFrame, int]:
    """Return the candidate entries from each user's pending lists, and the number of partitions to process them in.

    A user has visited only ``reach`` merchants, so any entry ranked beyond ``count + reach`` is preceded by at least
    ``count`` unvisited ones and can be pruned.
    """
    max_rank = F.least(F.col("reach") + count, F.lit(depth))
    max_entries = pending_lists.agg(F.sum(max_rank)).first()[0] or 0
    num_partitions = max(
        math.ceil(max_entries / ENTRIES_PER_TASK),
        pending_lists.sparkSession.sparkContext.defaultParallelism,
    )
    user_counts = pending_lists.groupBy("merchant_id").agg(F.count("*").alias("rows"))
    entries = fan_out(
        pending_lists,
        top_entries.filter(F.col("partner_id").isNotNull()),
        ["merchant_id"],
        user_counts,
        "user_id",
        num_partitions,
    )
    entries = entries.filter(-F.col("merit.height") <= max_rank)
    return (
        entries.select("user_id", F.col("partner_id").alias("merchant_id"), "merit"),
        num_partitions,
    )


def _rank_merchants_by_popularity(customers: SharedCustomers) -> DataFrame:
    """Build a distributed ranking of all merchants by customer count, keyed by a null ``merchant_id``."""
    share = (
        F.col("customers") / customers.visits.agg(F.count_distinct("user_id")).scalar()
    )
    shares = customers.sizes.select(
        F.col("merchant_id").alias("partner_id"), share.alias("affinity")
    )
    entries = shares.withColumns(
        {"merchant_id": F.lit(None).cast("bigint"), "entries": F.lit(1)}
    )
    ranked_entries = with_running_totals(
        entries,
        ["merchant_id"],
        F.struct(-F.col("affinity"), "partner_id"),
        ["entries"],
    )
    return ranked_entries.withColumn("rank_no", F.col("entries_before") + 1)


def _get_top_list_entries(
    customers: SharedCustomers,
    popularity: DataFrame,
    source_merchants: DataFrame,
    depth: int,
) -> DataFrame:
    """Return the top ``depth`` entries of each source merchant's neighbour list and of the popularity list.

    A truncated list ends with a sentinel entry (null ``partner_id``) that is an upper bound on its remaining entries.
    A user is never a customer of a merchant recommended to them, so the bound caps shared customers at the source
    merchant's multi-merchant (``roaming``) customers minus one.
    """
    is_sentinel = F.col("rank_no") > depth
    shared_count = F.col("shared")
    neighbours = customers.closest(depth + 1, ("shared", "jaccard"), source_merchants)
    neighbours = neighbours.withColumn(
        "shared",
        F.when(is_sentinel, F.least(shared_count, F.col("roaming") - 1)).otherwise(
            shared_count
        ),
    )
    neighbours = neighbours.filter(shared_count >= MIN_SHARED_CUSTOMERS).withColumn(
        "affinity", shared_count / (F.col("customers") + DAMPING_CUSTOMERS)
    )
    entries = stack([neighbours, popularity.filter(F.col("rank_no") <= depth + 1)])
    sort_key = F.struct("affinity", (-F.col("rank_no")).alias("height")).alias("merit")
    return materialize(
        entries.select(
            "merchant_id",
            F.when(~is_sentinel, F.col("partner_id")).alias("partner_id"),
            sort_key,
        )
    )
