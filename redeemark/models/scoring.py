"""Score rows with a model.

Trees are evaluated with NumPy on Arrow batches. As SQL expressions, even a few dozen trees generate more code than the
JVM compiles efficiently, and a full model has thousands.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from redeemark.models.forest import Forest
from redeemark.models.trees import Ensemble
from redeemark.operators.matrix import to_feature_matrix, input_array

_VARIANTS_PER_BATCH = 8192


def raw_score(model: Ensemble) -> Column:
    """Return the model's raw score as a column. Requires the model's input columns."""
    return add_forest_score(
        F.lit(float(model.base_score)), Forest(model.trees, model.inputs), model.inputs
    )


def add_forest_score(
    base_score: Column, forest: Forest, inputs: Sequence[str]
) -> Column:
    """Return ``base_score`` plus the forest's tree outputs, computed from the ``inputs`` columns."""
    num_features = len(inputs)

    @F.arrow_udf("double")
    def score_batch(scores: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(
            forest.scores(to_feature_matrix(values, num_features), scores.to_numpy())
        )

    return score_batch(base_score, input_array(inputs))


def variant_scores(
    model: Ensemble, variants: Column, variant_features: Sequence[str]
) -> Column:
    """Return an array of raw scores, one per struct in ``variants``, whose fields supply the ``variant_features``.

    The remaining features come from the row's columns and are passed to the UDF once per row, not once per variant.
    """
    forest = Forest(model.trees, model.inputs)
    base_score = float(model.base_score)
    shared_features = [name for name in model.inputs if name not in variant_features]
    column_order = [
        [*shared_features, *variant_features].index(name) for name in model.inputs
    ]

    @F.arrow_udf("array<double>")
    def score_variants(shared_values: pa.Array, variant_values: pa.Array) -> pa.Array:
        counts = variant_values.value_lengths().to_numpy()
        shared_matrix = (
            shared_values.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(counts), len(shared_features))
        )
        variant_matrix = to_feature_matrix(
            variant_values.flatten(), len(variant_features)
        )
        parent_rows = np.repeat(np.arange(len(counts)), counts)
        scores = np.empty(len(variant_matrix))
        for offset in range(0, len(variant_matrix), _VARIANTS_PER_BATCH):
            batch = slice(offset, offset + _VARIANTS_PER_BATCH)
            scores[batch] = forest.scores(
                np.hstack([shared_matrix[parent_rows[batch]], variant_matrix[batch]])[
                    :, column_order
                ],
                base_score,
            )
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)), scores)

    variant_inputs = F.transform(
        variants,
        lambda variant: F.array(
            *(variant[name].cast("double") for name in variant_features)
        ),
    )
    return score_variants(
        input_array(shared_features).cast("array<double>"), variant_inputs
    )


def probability(score: Column) -> Column:
    """Convert a raw score to the probability of label 1, assuming the logistic loss."""
    return 1.0 / (1.0 + F.exp(-score))


def count_classes_by_score(
    scores: np.ndarray, positive: np.ndarray
) -> dict[str, np.ndarray]:
    """Count the positives and negatives for each distinct score in a batch."""
    distinct_scores, inverse = np.unique(scores, return_inverse=True)
    positives, negatives = (
        np.bincount(inverse[mask], minlength=len(distinct_scores))
        for mask in (positive, ~positive)
    )
    return {"score": distinct_scores, "positives": positives, "negatives": negatives}


def iter_staged_scores(
    base_scores: np.ndarray, outputs: Iterable[np.ndarray]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the 1-based round number and the batch's cumulative scores after each tree."""
    scores = base_scores
    for round_no, output in enumerate(outputs, 1):
        scores = scores + output
        yield round_no, scores
