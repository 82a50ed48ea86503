"""Small in-memory DataFrames for settings and model parameters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from redeemark.schemas import Columns, to_struct_type


def create_literal_df(
    spark: SparkSession, columns: Columns, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame from local rows. Using Arrow gives a plan of known size that starts no Python worker."""
    schema = to_struct_type(columns)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)
