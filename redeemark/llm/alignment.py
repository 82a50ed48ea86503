"""Align the output of two tokenizers over a corpus, for distillation or vocabulary transfer.

Documents are aligned within their input partition. Only partially aggregated counts of token ID pairs are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from redeemark.llm.batches import broadcast, byte_buffer, bytes_of, changes
from redeemark.llm.tables import carried, materialize_stage
from redeemark.llm.token_windows import TokenAligner
from redeemark.llm.vocabularies import TokenizerFile, Vocabulary

# Maximum number of rows in the broadcast table of frequent token ID pairs.
MAX_BROADCAST_PAIRS = 1_000_000

_ALIGNMENT_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, "
    "links array<struct<a_id: int, b_id: int, times: int>>"
)
_BATCH_BYTES = 1 << 20


def align_tokens(
    docs: DataFrame, a_file: str, b_file: str, window_cache_size: int = 200_000
) -> DataFrame:
    """Replace ``text`` with its token alignment under two tokenizers, each loaded with ``TokenizerFile``.

    The full text is encoded with one leading space into ``n_a`` and ``n_b`` tokens. Shared token boundaries split these
    into ``n_groups`` groups, listed by ID in ``groups``, e.g. ``a1,a2|b1;a3|b2,b3``. A link is a pair of tokens with
    overlapping byte ranges. ``n_links`` counts them, and ``links`` holds each distinct ID pair with its count ``times``.

    Texts that are null, empty or do not round-trip through both tokenizers have no tokens. All rows are preserved,
    including duplicates, and empty input produces empty output. The six output columns overwrite any of the same name.
    A very long text stays in one row and needs about 60 times its size in memory. ``window_cache_size`` does not affect
    the result.
    """
    # A worker keeps the broadcast value for the whole job, so the aligner's cache is reused across tasks.
    worker_state = broadcast(
        docs.sparkSession, {"files": list(map(TokenizerFile.read, (a_file, b_file)))}
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if "aligner" not in worker_state.value:
                worker_state.value["aligner"] = TokenAligner(
                    *map(Vocabulary, worker_state.value["files"]), window_cache_size
                )
            slice_starts = np.flatnonzero(
                changes(byte_buffer(batch["text"])[1][:-1] // _BATCH_BYTES)
            )
            for sub_batch in map(
                batch.slice, slice_starts, np.diff(slice_starts, append=len(batch))
            ):
                alignment = worker_state.value["aligner"].align(
                    sub_batch["text"].to_pylist()
                )
                yield pa.record_batch({"carried": sub_batch["carried"], **alignment})

    alignment_schema = StructType.fromDDL(_ALIGNMENT_SCHEMA)
    texts_df = docs.select(
        carried(docs, "text", *alignment_schema.names), bytes_of("text").alias("text")
    )
    return texts_df.mapInArrow(
        align_partition, StructType([texts_df.schema["carried"], *alignment_schema])
    ).select("carried.*", *alignment_schema.names)


def link_counts(aligned_df: DataFrame) -> DataFrame:
    """Build the vocabulary mapping by counting the ``documents`` that link each ``a_id`` and ``b_id`` pair.

    ``is_best`` flags the most frequent pair for each ``a_id``, including ties. Every row of ``aligned_df`` counts as a
    document, including duplicates.
    """
    counts_df = (
        aligned_df.select(F.inline("links"))
        .groupBy("a_id", "b_id")
        .agg(F.count("*").alias("documents"))
    )
    # Each window partition has at most one row per token in the second vocabulary.
    return counts_df.withColumn(
        "is_best",
        F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def with_link_support(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace ``links`` with frequency statistics computed over all of ``aligned_df`` by :func:`link_counts`.

    ``n_best`` counts a document's links that are the best match for their ``a_id``, and ``count_sum`` sums the counts
    of all its links. Both are 0 for documents without links and overwrite existing columns of the same name.

    Pairs with more than ``1 / max_broadcast_pairs`` of the total count are broadcast, which keeps the broadcast table
    under ``max_broadcast_pairs`` rows. The remaining pairs cannot be hot keys and use a shuffle join.
    """
    passthrough = carried(aligned_df, "links", "n_best", "count_sum")
    indexed_df = materialize_stage(
        aligned_df.select(
            F.monotonically_increasing_id().alias("row_no"), passthrough, "links"
        )
    )
    pair_key = F.shiftleft(F.col("a_id").cast("long"), 32) + F.col("b_id")
    counts_df = materialize_stage(
        link_counts(indexed_df).select(
            pair_key.alias("pair"), "documents", F.col("is_best").cast("long")
        )
    )
    total_count = counts_df.agg(F.sum("documents")).first()[0] or 0
    is_frequent = F.col("documents") > total_count // max_broadcast_pairs

    links_df = indexed_df.select("row_no", F.inline("links")).select(
        "row_no", pair_key.alias("pair"), "times"
    )
    metrics = {
        "n_best": F.col("times") * F.col("is_best"),
        "count_sum": F.col("times") * F.col("documents"),
    }
    # Aggregate each document's frequent links into one row, under a unique negative join key that matches no pair.
    join_key = F.when(F.col("documents").isNull(), F.col("pair")).otherwise(
        -1 - F.col("row_no")
    )
    joined_df = links_df.join(
        F.broadcast(counts_df.filter(is_frequent)), "pair", "left"
    ).withColumn("pair", join_key)
    partial_sums = [F.sum(expr).alias(name) for name, expr in metrics.items()]
    partial_df = joined_df.groupBy("row_no", "pair").agg(
        F.sum("times").alias("times"), *partial_sums
    )
    final_sums = [
        F.sum(F.coalesce(name, expr)).alias(name) for name, expr in metrics.items()
    ]
    totals_df = (
        partial_df.join(counts_df.filter(~is_frequent), "pair", "left")
        .groupBy("row_no")
        .agg(*final_sums)
    )
    return (
        indexed_df.join(totals_df, "row_no", "left")
        .fillna(0, list(metrics))
        .select("carried.*", *metrics)
    )
