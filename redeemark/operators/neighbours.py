"""Exact nearest neighbours of each merchant by shared customers, robust to customers who visit nearly every merchant.

A low-degree customer visits a bounded number of merchants, so self-joining those visits has a constant cost per visit.
Visits by high-degree customers are never self-joined. Instead:

* Low-degree customers alone give each merchant a lower bound on its top scores, which prunes most candidates.
* Merchants with the same high-degree customers differ only in size, so the smallest few represent them as candidates.
* The remaining merchants are compared with these candidates block by block, and each task keeps the top N per merchant.
  Blocks are ordered by merchant size, so those too small or too large to reach a lower bound are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemark.operators.joins import lookup, stack
from redeemark.operators.ordering import top_n_per_group, with_running_totals
from redeemark.sources.workspace import materialize

MIN_SHARED_CUSTOMERS = 2

# A customer of more merchants than this is high-degree. The value only affects performance.
HIGH_DEGREE_THRESHOLD = 64

# Given n visits by high-degree customers, each block holds about BLOCK_FACTOR * sqrt(n) of them.
BLOCK_FACTOR = 256

_PAIR_KEY = ["merchant_id", "partner_id"]


def closest_merchants(
    rows: DataFrame,
    count: int,
    rank_by: Sequence[str] = ("jaccard",),
    busy_above: int = HIGH_DEGREE_THRESHOLD,
) -> DataFrame:
    """Return each merchant's nearest neighbours from user-merchant ``rows``. See :meth:`SharedCustomers.closest`."""
    return SharedCustomers(rows, busy_above).closest(count, rank_by)


class SharedCustomers:
    """Customer overlap between merchants, built once from user-merchant rows and reused across searches.

    ``visits`` holds the distinct user-merchant pairs. ``sizes`` holds each merchant's number of ``customers``, how many
    of them also visit other merchants (``roaming``), and how many are high-degree (``busy``).
    """

    def __init__(
        self, rows: DataFrame, busy_above: int = HIGH_DEGREE_THRESHOLD
    ) -> None:
        visits = rows.select("user_id", "merchant_id").distinct()
        degree = F.col("reach")
        self.visits = materialize(
            lookup(
                visits,
                visits.groupBy("user_id").agg(F.count("*").alias("reach")),
                ["user_id"],
            )
        )
        self.sizes = self.visits.groupBy("merchant_id").agg(
            F.count("*").alias("customers"),
            F.count_if(degree > 1).alias("roaming"),
            F.count_if(degree > busy_above).alias("busy"),
        )
        self._busy = self.visits.filter(degree > busy_above).drop("reach")
        self._busy_visits = self._busy.count()
        low_degree = self.visits.filter(degree.between(2, busy_above)).drop("reach")
        pairs = low_degree.join(
            low_degree.withColumnRenamed(*_PAIR_KEY), "user_id"
        ).filter("merchant_id != partner_id")
        self._pairs = pairs.groupBy(*_PAIR_KEY).agg(F.count("*").alias("shared"))

    def closest(
        self,
        count: int,
        rank_by: Sequence[str] = ("jaccard",),
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Return up to ``count`` neighbours per merchant, each sharing at least two customers with it.

        ``only`` restricts the result to the given merchants. The result has ``rank_no``, ``partner_id``, ``shared``,
        ``jaccard`` and the merchant's own customer counts. Neighbours are ranked by the ``rank_by`` metrics descending,
        the last of which must be ``jaccard``, and then by id.
        """
        pairs, merchants = (
            self._stored_pairs if self._busy_visits else self._pairs
        ), self.sizes
        if only is not None:
            pairs, merchants = (
                lookup(df, only, ["merchant_id"], "semi")
                for df in (self._stored_pairs, merchants)
            )
        if self._busy_visits:
            pairs = self._with_busy_customers(pairs, merchants, count, rank_by)
        return self._best(pairs, count, rank_by).drop(
            "partner_customers", "partner_busy"
        )

    @cached_property
    def _stored_pairs(self) -> DataFrame:
        return materialize(self._pairs)

    def _sized(self, pairs: DataFrame) -> DataFrame:
        partner_sizes = self.sizes.drop("roaming").toDF(
            "partner_id", "partner_customers", "partner_busy"
        )
        return lookup(
            lookup(pairs, self.sizes, ["merchant_id"]), partner_sizes, ["partner_id"]
        )

    def _best(self, pairs: DataFrame, count: int, rank_by: Sequence[str]) -> DataFrame:
        with_sizes = self._sized(pairs.filter(F.col("shared") >= MIN_SHARED_CUSTOMERS))
        scored = with_sizes.withColumns(
            _similarity_metrics(
                *map(F.col, ("shared", "customers", "partner_customers"))
            )
        )
        return top_n_per_group(
            scored, ["merchant_id"], [*map(F.desc, rank_by), F.asc("partner_id")], count
        )

    def _with_busy_customers(
        self, pairs: DataFrame, merchants: DataFrame, count: int, rank_by: Sequence[str]
    ) -> DataFrame:
        """Count all shared customers of each candidate pair, including pairs that share only high-degree customers."""
        cutoff_pairs = self._best(pairs, count, rank_by).filter(
            F.col("rank_no") == count
        )
        lower_bounds = materialize(
            cutoff_pairs.select("merchant_id", F.col(rank_by[0]).alias("floor"))
        )

        def prune_by_bound(
            rows: DataFrame, max_shared: Column, partner_size: Column
        ) -> DataFrame:
            upper_bound = _similarity_metrics(
                max_shared, F.col("customers"), partner_size
            )[rank_by[0]]
            return lookup(rows, lower_bounds, ["merchant_id"]).filter(
                (max_shared >= MIN_SHARED_CUSTOMERS)
                & (upper_bound >= F.zeroifnull("floor"))
            )

        candidates = self._offers(
            prune_by_bound(merchants, F.col("busy"), F.col("busy")), count, rank_by
        )
        extra_pairs = self._best(candidates, count, rank_by).select(
            *_PAIR_KEY, F.lit(0).alias("shared")
        )
        pairs = self._sized(
            stack([pairs, extra_pairs])
            .groupBy(*_PAIR_KEY)
            .agg(F.sum("shared").alias("shared"))
        )
        pairs = materialize(
            prune_by_bound(
                pairs,
                F.col("shared") + F.least("busy", "partner_busy"),
                F.col("partner_customers"),
            )
        )

        # Take the high-degree customers of the merchant that has fewer, and look them up in the other's visits.
        sides = F.when(
            F.col("busy") <= F.col("partner_busy"), F.array(*_PAIR_KEY)
        ).otherwise(F.array(*_PAIR_KEY[::-1]))
        probes = pairs.select(
            *_PAIR_KEY, sides[0].alias("fewer"), sides[1].alias("other")
        )
        probes = lookup(
            probes,
            self._busy.withColumnRenamed("merchant_id", "fewer"),
            ["fewer"],
            "inner",
        )
        matches = lookup(
            probes,
            self._busy.withColumnRenamed("merchant_id", "other"),
            ["other", "user_id"],
            "semi",
        )
        partial_counts = stack([pairs, matches.withColumn("shared", F.lit(1))])
        return partial_counts.groupBy(*_PAIR_KEY).agg(F.sum("shared").alias("shared"))

    def _offers(
        self, queries: DataFrame, count: int, rank_by: Sequence[str]
    ) -> DataFrame:
        """Return each query merchant's top ``count`` neighbours per candidate block, by high-degree customers only."""
        # Identify each set of users by two independent 64-bit digests, which avoids collecting its members.
        digest = F.struct(
            *(
                F.bit_xor(F.xxhash64(F.lit(salt), "user_id")).alias(salt)
                for salt in ("high", "low")
            )
        )
        digests = (
            self._busy.groupBy("merchant_id")
            .agg(digest.alias("circle"))
            .join(self.sizes, "merchant_id")
        )
        # Keep ``count + 1`` per digest, since the query merchant itself may be among the smallest.
        by_size = [F.asc("customers"), F.asc("merchant_id")]
        candidates = top_n_per_group(
            digests.filter(F.col("busy") >= MIN_SHARED_CUSTOMERS),
            ["circle"],
            by_size,
            count + 1,
        )
        num_blocks = math.ceil(math.sqrt(self._busy_visits) / BLOCK_FACTOR)
        sides = build_block_grid(
            queries,
            candidates.select("merchant_id", "customers", "busy"),
            num_blocks,
            rank_by[0],
        )

        def compare_blocks(
            query_visits: pa.Table, candidate_visits: pa.Table
        ) -> pa.Table:
            return _find_top_neighbours_in_block(
                query_visits, candidate_visits, count, rank_by
            )

        visits = (lookup(self._busy, side, ["merchant_id"], "inner") for side in sides)
        left, right = (
            side.toDF(*side.columns).groupBy("row", "column") for side in visits
        )
        return left.cogroup(right).applyInArrow(
            compare_blocks, "merchant_id long, partner_id long, shared long"
        )


def build_block_grid(
    queries: DataFrame, candidates: DataFrame, num_blocks: int, metric: str
) -> tuple[DataFrame, DataFrame]:
    """Assign query and candidate merchants to the grid cells (``row``, ``column``) in which they must be compared.

    Both inputs need ``customers`` and ``busy`` counts. A query is assigned only to the columns in which ``metric``
    could reach its lower bound (``floor``), and a candidate only to the cells of its column that contain a query.
    """

    def assign_blocks(merchants: DataFrame, block_col: str) -> DataFrame:
        cumulative = with_running_totals(
            merchants, [], F.struct("customers", "merchant_id"), ["busy"]
        )
        return cumulative.withColumn(
            block_col, F.floor(F.col("busy_before") * num_blocks / F.col("busy_total"))
        )

    def can_qualify(block: Column) -> Column:
        shared = F.least("busy", block["most_busy"])
        upper_bound = _similarity_metrics(
            shared, F.col("customers"), F.greatest(block["smallest"], shared)
        )[metric]
        return upper_bound >= F.zeroifnull("floor")

    candidate_df = materialize(assign_blocks(candidates, "column"))
    cols = ["merchant_id", "customers", "row", "column"]
    # Small enough to collect: one entry per block, and the block count grows with the square root of the visit count.
    limits = candidate_df.groupBy("column").agg(
        F.max("busy").alias("most_busy"), F.min("customers").alias("smallest")
    )
    query_df = assign_blocks(queries, "row").withColumn(
        "limits", limits.agg(F.collect_list(F.struct("*"))).scalar()
    )
    query_df = materialize(
        query_df.withColumn(
            "column", F.explode(F.filter("limits", can_qualify)["column"])
        ).select(cols)
    )
    cells = query_df.select("column", "row").distinct().toDF("column", "row")
    return query_df, lookup(candidate_df, cells, ["column"], "inner").select(cols)


def _similarity_metrics(
    shared: Column | np.ndarray, size: Column | int, partner_size: Column | np.ndarray
) -> dict:
    return {"shared": shared, "jaccard": shared / (size + partner_size - shared)}


def _find_top_neighbours_in_block(
    queries: pa.Table, candidates: pa.Table, count: int, rank_by: Sequence[str]
) -> pa.Table:
    """Find each query merchant's top neighbours using an inverted index from user to candidates.

    A neighbour must share at least two customers, so the longest posting list is binary-searched instead of scanned.
    """
    ids, first_idx, inverse = np.unique(
        candidates["merchant_id"].to_numpy(), return_index=True, return_inverse=True
    )
    sizes = candidates["customers"].to_numpy()[first_idx]
    by_user = (
        pa.table({"user": candidates["user_id"], "place": inverse})
        .group_by("user")
        .aggregate([("place", "list")])
    )
    user_index = {
        user.as_py(): np.sort(indices.values)
        for user, indices in zip(by_user["user"], by_user["place_list"])
    }
    results = [np.empty((3, 0), np.int64)]
    for query in (
        queries.group_by(["merchant_id", "customers"])
        .aggregate([("user_id", "list")])
        .to_pylist()
    ):
        postings = sorted(
            (user_index[user] for user in query["user_id_list"] if user in user_index),
            key=len,
        )
        if len(postings) >= MIN_SHARED_CUSTOMERS:
            matches, shared = np.unique(
                np.concatenate(postings[:-1]), return_counts=True
            )
            shared += (
                postings[-1].take(np.searchsorted(postings[-1], matches), mode="clip")
                == matches
            )
            metrics = _similarity_metrics(shared, query["customers"], sizes[matches])
            order = np.lexsort([-metrics[name] for name in reversed(rank_by)])
            top = order[
                (shared[order] >= MIN_SHARED_CUSTOMERS)
                & (ids[matches[order]] != query["merchant_id"])
            ][:count]
            results.append(
                np.array(
                    [
                        np.full(len(top), query["merchant_id"]),
                        ids[matches[top]],
                        shared[top],
                    ]
                )
            )
    return pa.table(list(np.hstack(results)), [*_PAIR_KEY, "shared"])
