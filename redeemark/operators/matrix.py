"""Reshape model feature columns into arrays or long format."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def input_array(input_cols: Sequence[str]) -> Column:
    """Combine the columns into an array of doubles, preserving nulls."""
    return F.expr(
        f"array({', '.join(f'CAST(`{name}` AS DOUBLE)' for name in input_cols)})"
    )


def to_feature_matrix(inputs: pa.Array, num_cols: int) -> np.ndarray:
    """Convert an Arrow column of :func:`input_array` values to a matrix with NaN for nulls. Runs on executors."""
    return inputs.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_cols)


def unpivot_inputs(
    df: DataFrame, input_cols: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot to one row per source row and input column, with the column's index as ``place`` and its ``value``.

    Statistics for all inputs can then be computed in one narrow aggregation, grouped by a small integer.
    """
    return df.select(
        *id_cols, F.posexplode(input_array(input_cols)).alias("place", "value")
    )


def input_name(input_cols: Sequence[str]) -> Column:
    """Return the name of the input column at index ``place``, aliased as ``feature``."""
    return F.get(F.split(F.lit(",".join(input_cols)), ","), F.col("place")).alias(
        "feature"
    )
