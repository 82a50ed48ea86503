"""Feature ablation and per-feature contributions to model scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemark.models.scoring import count_classes_by_score
from redeemark.models.trees import Ensemble, TreeArrays
from redeemark.operators.matrix import to_feature_matrix, input_array


def compute_ablation_counts(labelled_df: DataFrame, model: Ensemble) -> DataFrame:
    """Return per-batch class counts by ``score`` with the feature at index ``place`` set to null.

    The index after the last feature holds the baseline, with no feature ablated. Summed per ``place``,
    ``changed_rows`` is the number of rows that reach a different leaf in at least one tree.
    """
    trees = model.arrays()
    base_score = model.base_score
    num_features = len(model.inputs)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_feature_matrix(batch["inputs"], num_features)
            positive = np.array(batch["label"]) == 1
            scores = np.full((num_features + 1, len(matrix)), base_score)
            changed = np.zeros(scores.shape, bool)
            for tree in trees:
                leaves = _find_ablated_leaves(tree, matrix)
                scores += tree.value[leaves]
                changed |= leaves != leaves[num_features]
            for feature_idx in range(num_features + 1):
                counts = count_classes_by_score(scores[feature_idx], positive)
                feature_indices = np.full(len(counts["score"]), feature_idx, np.int32)
                changed_rows = np.zeros(len(feature_indices), np.int64)
                changed_rows[:1] = changed[feature_idx].sum()
                yield pa.record_batch(
                    {"place": feature_indices, "changed_rows": changed_rows, **counts}
                )

    features_df = labelled_df.select("label", input_array(model.inputs).alias("inputs"))
    return features_df.mapInArrow(
        count_partition,
        "place int, changed_rows bigint, score double, positives bigint, negatives bigint",
    )


def _find_ablated_leaves(tree: TreeArrays, matrix: np.ndarray) -> np.ndarray:
    """Return the leaves reached with each feature ablated, followed by the baseline leaves.

    Only rows whose decision path uses the ablated feature are re-evaluated.
    """
    path = tree.walk(matrix)
    leaves = np.tile(path[-1], (matrix.shape[1] + 1, 1))
    path_columns = tree.column[np.array(path)]
    for column in np.unique(tree.column[tree.column >= 0]):
        uses_feature = (path_columns == column).any(axis=0)
        ablated = matrix[uses_feature]
        ablated[:, column] = np.nan
        leaves[column, uses_feature] = tree.walk(ablated)[-1]
    return leaves


def contributions(background_df: DataFrame, model: Ensemble) -> Column:
    """Return an array of feature contributions that sum to a row's raw score minus the ``background_df`` mean.

    A node's value is the mean output of its tree over the background rows that pass through it. At each split on the
    decision path, the change in that value is attributed to the split feature.
    """
    trees = model.arrays()
    num_features = len(model.inputs)
    node_means = _compute_node_means(background_df, model)

    @F.arrow_udf("array<double>")
    def compute_contributions(inputs: pa.Array) -> pa.Array:
        matrix = to_feature_matrix(inputs, num_features)
        rows = np.arange(len(matrix))
        # The extra last column absorbs splits on features that are not model inputs.
        contribs = np.zeros((len(matrix), num_features + 1))
        for tree, means in zip(trees, node_means):
            path = tree.walk(matrix)
            for parent, child in zip(path, path[1:]):
                contribs[rows, tree.column[parent]] += means[child] - means[parent]
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * num_features,
            contribs[:, :num_features].ravel(),
        )

    return compute_contributions(input_array(model.inputs))


def _compute_node_means(background_df: DataFrame, model: Ensemble) -> list[np.ndarray]:
    trees = model.arrays()
    num_features = len(model.inputs)

    def aggregate_node_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(tree.value), 2)) for tree in trees]
        for batch in batches:
            matrix = to_feature_matrix(batch["inputs"], num_features)
            for tree, total in zip(trees, totals):
                path = tree.walk(matrix)
                visited = np.zeros((len(tree.value), len(matrix)), bool)
                visited[np.array(path), np.arange(len(matrix))] = True
                total[:, 0] += visited.sum(axis=1)
                total[:, 1] += np.einsum("nr,r->n", visited, tree.value[path[-1]])
        for tree_idx, total in enumerate(totals):
            node_keys = {
                "tree": np.full(len(total), tree_idx),
                "position": np.arange(len(total)),
            }
            yield pa.record_batch(
                {**node_keys, "visits": total[:, 0], "output": total[:, 1]}
            )

    features_df = background_df.select(input_array(model.inputs).alias("inputs"))
    stats_df = features_df.mapInArrow(
        aggregate_node_stats,
        "tree bigint, position bigint, visits double, output double",
    )
    means_df = (
        stats_df.filter(F.col("visits") > 0)
        .groupBy("tree", "position")
        .agg(F.sum("output") / F.sum("visits"))
    )
    means = [np.zeros(len(tree.value)) for tree in trees]
    for tree, position, mean in means_df.collect():
        means[tree][position] = mean
    return means
