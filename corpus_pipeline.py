"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
preserves the input columns. Null and empty texts are near duplicates of each other, so one is retained and packed as a
single EOS token. Duplicate rows are removed in the second stage, and empty input produces empty output. Ties are broken
by the smallest ``doc_id``, nulls last. Very long texts are processed in full as a single row. Extra columns pass
through unchanged until packing, regardless of their names.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.llm.contamination import drop_contaminated
from redeemark.llm.jobs import tokenize_documents
from redeemark.llm.packing import pack_chunks
from redeemark.llm.repeats import remove_repeated_spans
from redeemark.llm.simhash import drop_near_duplicates
from redeemark.llm.tables import corpus_table, materialize_stage
from redeemark.llm.toxicity import drop_toxic, fit_toxicity_model
from redeemark.sources.workspace import working_tables


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labels table and drop the documents it flags."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, corpus_table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster (4-word shingles, linked within Hamming distance 4)."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier spans of 100 or more bytes, drop documents this empties and recompute ``n_chars``."""
    return remove_repeated_spans(docs, length=100).withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")
    )


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with any item in the benchmark table."""
    return drop_contaminated(
        docs, corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks, including token IDs, into 2,048-token sequences."""
    return pack_chunks(tokenize_documents(docs))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result as Parquet in the shared directory.

    A stage's input and working tables are deleted once its output is written, so only the final result remains.
    """
    docs = corpus_table(spark, sf_dir, "documents")
    with ExitStack() as deferred_cleanup:
        for stage_number, (_, stage_fn) in enumerate(STAGES, 1):
            with deferred_cleanup.pop_all() as stage_cleanup:
                with working_tables(until=stage_cleanup):
                    result_df = stage_fn(spark, docs, sf_dir)
                docs = materialize_stage(
                    result_df, deferred_cleanup if stage_number < len(STAGES) else None
                )
    return docs
