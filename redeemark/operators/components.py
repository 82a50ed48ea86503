"""Connected components by iterative graph contraction (Lacki, Mirrokni and Wlodarczyk, 2018).

Each iteration labels every node with its lowest-ranked neighbour, including itself, and merges nodes with the same
label. Iterations alternate between ranking by node ID, which collapses a star around its smallest node in one step,
and a random ranking, which shrinks even long chains by a constant factor. High-degree nodes add no extra cost, because
adjacency lists are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemark.operators.joins import lookup
from redeemark.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` of the undirected edges ``a``-``b`` to a ``component``, identified by one of its nodes."""
    mappings = []
    while not mappings or not edges.isEmpty():
        node_mapping = materialize(_find_min_rank_neighbours(edges, step=len(mappings)))
        mappings.append(node_mapping)
        edges = materialize(_contract_edges(edges, node_mapping))

    components = mappings.pop()
    while mappings:
        joined = lookup(
            mappings.pop(), components.toDF("component", "later"), ["component"]
        )
        components = joined.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return components


def _find_min_rank_neighbours(edges: DataFrame, step: int) -> DataFrame:
    rank_a, rank_b = (
        F.xxhash64(F.lit(step), endpoint) if step % 2 else F.col(endpoint)
        for endpoint in ("a", "b")
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank_a <= rank_b, F.col("a")).otherwise(F.col("b")).alias("first"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    return endpoints.groupBy("node").agg(F.min_by("first", "rank").alias("component"))


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup(
            edges, node_mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    cross_edges = edges.filter(F.col("new_a") != F.col("new_b"))
    return cross_edges.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    ).distinct()
