"""Single-pass Pearson correlations for many columns with missing values.

MLlib's correlation matrix does not support pairwise deletion, and a ``corr`` aggregate for each of over a thousand
pairs is too wide to compile. Instead, each partition is reduced to moments with a few matrix products, and Spark
merges the partial moments.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redeemark.operators.matrix import to_feature_matrix, input_array
from redeemark.schemas import DOUBLE, LONG, TEXT, to_struct_type
from redeemark.sources.literals import create_literal_df

_MOMENTS = (
    "rows",
    "origin_a",
    "origin_b",
    "mean_a",
    "mean_b",
    "aa",
    "bb",
    "ab",
    "min_a",
    "min_b",
    "max_a",
    "max_b",
)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the correlation of each column pair over the rows where both values are present.

    ``feature_a`` precedes ``feature_b`` in ``columns``. The correlation is null if either column has fewer than two
    distinct values in those rows, which are counted in ``pair_rows``.
    """
    num_cols = len(columns)
    arrays_df = df.select(input_array(columns).alias("inputs"))
    schema = to_struct_type({"pair": LONG, **dict.fromkeys(_MOMENTS, DOUBLE)})
    moments = arrays_df.mapInArrow(
        lambda batches: _compute_partition_moments(batches, num_cols), schema
    )
    count = F.col("rows")
    pair_window = Window.partitionBy("pair")

    def compute_offset(side: str) -> Column:
        """Return the difference between a partition's mean and the global mean."""
        return F.col(side) - F.sum(count * F.col(side)).over(pair_window) / F.sum(
            count
        ).over(pair_window)

    def merge_moments(left: str, right: str) -> Column:
        return F.sum(F.col(left + right) + count * F.col(left) * F.col(right))

    has_variance = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    correlation = F.try_divide(
        merge_moments("a", "b"),
        F.sqrt(merge_moments("a", "a") * merge_moments("b", "b")),
    )
    means = {
        side: F.col(f"origin_{side}")
        - F.min(f"origin_{side}").over(pair_window)
        + F.col(f"mean_{side}")
        for side in "ab"
    }
    offsets = (
        moments.filter(count > 0)
        .withColumns(means)
        .withColumns({side: compute_offset(side) for side in "ab"})
    )
    results = offsets.groupBy("pair").agg(
        F.sum(count).cast("bigint").alias("pair_rows"),
        F.when(
            has_variance, F.greatest(F.least(correlation, F.lit(1.0)), F.lit(-1.0))
        ).alias("correlation"),
    )
    indexed_pairs = (
        (index, *names) for index, names in enumerate(combinations(columns, 2))
    )
    pairs = create_literal_df(
        df.sparkSession,
        {"pair": LONG, "feature_a": TEXT, "feature_b": TEXT},
        indexed_pairs,
    )
    return pairs.join(results, "pair", "left").drop("pair").fillna(0, "pair_rows")


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], num_cols: int
) -> Iterator[pa.RecordBatch]:
    """Compute pairwise moments. Matrix cell ``[a, b]`` describes column a over the rows where b is also present."""
    count, total, squares, products = np.zeros((4, num_cols, num_cols))
    min_values, max_values = np.full((2, num_cols, num_cols), np.nan)
    # Shift each column by one of its own values to avoid catastrophic cancellation in large, nearly constant columns.
    origin = np.full(num_cols, np.nan)
    for batch in batches:
        matrix = to_feature_matrix(batch["inputs"], num_cols)
        valid_mask = ~np.isnan(matrix)
        origin = np.where(
            np.isnan(origin), np.fmin.reduce(matrix, initial=np.nan), origin
        )
        shifted = np.where(valid_mask, matrix - origin, 0.0)
        weights = valid_mask.astype(float)
        count += weights.T @ weights
        total += shifted.T @ weights
        squares += (shifted * shifted).T @ weights
        products += shifted.T @ shifted
        for column in range(num_cols):
            valid_rows = matrix[valid_mask[:, column]]
            min_values[:, column] = np.fmin(
                min_values[:, column], np.fmin.reduce(valid_rows, initial=np.nan)
            )
            max_values[:, column] = np.fmax(
                max_values[:, column], np.fmax.reduce(valid_rows, initial=np.nan)
            )

    mean = total / np.maximum(count, 1)
    a, b = np.triu_indices(num_cols, 1)
    moments = {
        "pair": np.arange(len(a)),
        "rows": count[a, b],
        "ab": (products - mean * total.T)[a, b],
    }
    for side, i, j in (("a", a, b), ("b", b, a)):
        moments[f"origin_{side}"], moments[f"mean_{side}"] = origin[i], mean[i, j]
        moments[f"min_{side}"], moments[f"max_{side}"] = (
            min_values[i, j],
            max_values[i, j],
        )
        moments[side + side] = (squares - mean * total)[i, j]
    yield pa.record_batch({name: moments[name] for name in ("pair", *_MOMENTS)})
