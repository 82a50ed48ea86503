"""Parse and write model text dumps: a table with one ``dump_text`` per tree and one line per node.

Lines are indented by one tab per level. A split is written as ``3:[distance<2.5] yes=7,no=8,missing=7`` and a leaf as
``7:leaf=-0.046875``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redeemark.models.trees import Ensemble, Node
from redeemark.operators.ordering import top_n_per_group
from redeemark.schemas import MODEL_INPUTS, MODEL_TREES
from redeemark.sources.literals import create_literal_df

# The model is shipped to every task, so its size is capped. 5,000 full trees of depth 5 have 315,000 nodes.
MAX_MODEL_NODES = 2_000_000

_NODE = "([0-9]{1,9})"
_DECIMAL = r"(-?[0-9]+(?:\.[0-9]+)?)"
_SPLIT_PATTERN = (
    rf"\[([A-Za-z0-9_]+)<{_DECIMAL}\] yes={_NODE},no={_NODE},missing={_NODE}"
)
_LINE_PATTERN = rf"\A(\t*){_NODE}:(?:{_SPLIT_PATTERN}|leaf={_DECIMAL})\z"


def parse_tree_nodes(trees: DataFrame) -> DataFrame:
    """Parse tree dumps into one row per node, skipping malformed lines and keeping the first line for each node id."""

    def extract_group(group: int, data_type: str) -> Column:
        return F.nullif(F.get("parts", group - 1), F.lit("")).cast(data_type)

    lines = trees.select(
        "tree_id", F.posexplode(F.split("dump_text", "\n")).alias("line_no", "line")
    )
    # No capture group can contain a comma, so a single regex match extracts them all.
    groups = F.split(
        F.regexp_replace("line", _LINE_PATTERN, "$1,$2,$3,$4,$5,$6,$7,$8"), ","
    )
    valid_lines = lines.filter(F.col("line").rlike(_LINE_PATTERN)).withColumn(
        "parts", groups
    )
    nodes = valid_lines.select(
        "tree_id",
        "line_no",
        extract_group(2, "int").alias("node_id"),
        F.length(F.get("parts", 0)).alias("depth"),
        extract_group(3, "string").alias("feature"),
        extract_group(4, "double").alias("threshold"),
        extract_group(5, "int").alias("yes_id"),
        extract_group(6, "int").alias("no_id"),
        extract_group(7, "int").alias("missing_id"),
        extract_group(8, "double").alias("leaf_value"),
    )
    return top_n_per_group(nodes, ["tree_id", "node_id"], [F.col("line_no")], 1).drop(
        "line_no", "rank_no"
    )


def count_splits_by_feature(trees: DataFrame) -> DataFrame:
    """Count the splits on each feature used by the trees, ranked by descending count."""
    splits = parse_tree_nodes(trees).filter(F.col("feature").isNotNull())
    counts = splits.groupBy("feature").agg(F.count("*").alias("score"))
    # An unpartitioned window is safe here because there is only one row per feature.
    return counts.withColumn(
        "rank_no", F.row_number().over(Window.orderBy(F.desc("score"), "feature"))
    )


def read_ensemble(
    trees: DataFrame, inputs: Sequence[str] = MODEL_INPUTS, base_score: float = 0.0
) -> Ensemble:
    """Load an ensemble from tree dumps in ``tree_id`` order. A tree with no valid lines is kept as an empty tree."""
    # A saved model is one file. Repartition by tree to parse on all cores and avoid shuffling the parsed nodes.
    partitioned = trees.repartition(
        trees.sparkSession.sparkContext.defaultParallelism, "tree_id"
    )
    nodes = parse_tree_nodes(partitioned).unionByName(
        partitioned.select("tree_id"), allowMissingColumns=True
    )
    table = nodes.select("tree_id", *Node._fields).limit(MAX_MODEL_NODES + 1).toArrow()
    if len(table) > MAX_MODEL_NODES:
        raise ValueError(
            f"The model has more than {MAX_MODEL_NODES:,} nodes, too many to ship to every task."
        )
    sorted_table = table.sort_by([("tree_id", "ascending"), ("node_id", "ascending")])
    tree_ids, *fields = (column.to_pylist() for column in sorted_table.columns)
    nodes_by_tree = groupby(zip(tree_ids, map(Node, *fields)), itemgetter(0))
    parsed_trees = (
        tuple(node for _, node in tree if node.node_id is not None)
        for _, tree in nodes_by_tree
    )
    return Ensemble(tuple(parsed_trees), tuple(inputs), base_score)


def dump_ensemble(spark: SparkSession, model: Ensemble) -> DataFrame:
    """Serialize a model to tree dumps, the inverse of :func:`read_ensemble`. All numbers round-trip exactly."""
    return create_literal_df(
        spark,
        MODEL_TREES,
        enumerate("\n".join(map(_format_node, nodes)) for nodes in model.trees),
    )


def _format_node(node: Node) -> str:
    prefix = "\t" * node.depth + f"{node.node_id}:"
    if node.feature is None:
        return f"{prefix}leaf={_format_decimal(node.leaf_value)}"
    branches = f"yes={node.yes_id},no={node.no_id},missing={node.missing_id}"
    return f"{prefix}[{node.feature}<{_format_decimal(node.threshold)}] {branches}"


def _format_decimal(value: float) -> str:
    return np.format_float_positional(value, trim="-")
