"""Helpers for reading corpus tables, building document keys and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redeemark.sources.workspace import SHUFFLE_CLEANUP_SETTING, materialize

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

DOCUMENT_KEY = ["id_key", "text_key"]

_MAX_DOC_ID = 2**63 - 1


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which is expected to have at least the columns listed in ``CORPUS_SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> list[Column]:
    """Return a non-null composite key that identifies and orders documents, even with null or duplicate ``doc_id``.

    Rows with the same id and text count as one document. Different texts with the same id are ordered by hash,
    and null ids sort last.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("id_key"),
        F.xxhash64("text").alias("text_key"),
    ]


def carried(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except ``excluded_cols`` into a ``carried`` struct to avoid clashes with temporary columns."""
    escaped_names = [
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in excluded_cols
    ]
    return F.struct(*(f"`{name}`" for name in escaped_names)).alias("carried")


def first_per_key(df: DataFrame, keys: Sequence[str], *order_by: Column) -> DataFrame:
    """Return the first row per key. Spark drops the rest map-side, so a hot key shuffles only one row per map task."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*(order_by or keys))
    )
    return df.withColumn("place", row_number).filter(F.col("place") == 1).drop("place")


def materialize_stage(df: DataFrame, until: ExitStack | None = None) -> DataFrame:
    """Materialize ``df`` with zstd and clean up its shuffle files, so disk usage doesn't accumulate across stages."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, until, compression="zstd")
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
