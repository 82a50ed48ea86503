"""Pack document chunks into sequences that fill the context window with little padding.

Only the histogram of chunk lengths is collected to the driver. The packing plan built from it allocates slots for each
length, and chunks are assigned to slots by their rank among chunks of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from redeemark.llm.packing_plan import PackingPattern, plan_packing
from redeemark.llm.tables import carried, materialize_stage
from redeemark.llm.tokens import ID_TYPE
from redeemark.operators.ordering import sum_preceding
from redeemark.sources.literals import create_literal_df

_PLACEMENT_COLUMNS = dict.fromkeys(
    ("length", "first_rank", "ranks", "first_sequence", "per_sequence", "first_offset"),
    LongType(),
)


def pack_chunks(chunks: DataFrame, window: int = 2048, depth: int = 3) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` in that sequence, with no gaps between chunks.

    Chunks need ``doc_id``, ``start`` and a ``length`` from 1 to ``window``; any other length raises ``ValueError``.
    Chunks of equal length are placed by ``doc_id`` and ``start``, so the result doesn't depend on partitioning.
    Duplicate rows and rows with null ids each get their own slot. Empty input produces no sequences, and existing
    columns with the output names are overwritten.
    """
    spark = chunks.sparkSession
    materialized = materialize_stage(
        chunks.select(
            carried(chunks, "sequence_id", "offset"), "doc_id", "start", "length"
        )
    )
    histogram = np.zeros(window + 1, np.int64)
    length_or_zero = F.when(
        F.col("length").between(1, window), F.col("length")
    ).otherwise(0)
    for length, count in materialized.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {window}."
        )

    # The plan is safe to broadcast: it has only a few patterns per length, regardless of the number of chunks.
    placements = F.broadcast(
        create_literal_df(
            spark, _PLACEMENT_COLUMNS, _iter_placements(plan_packing(histogram, depth))
        )
    )
    slot_index = F.col("rank") - F.col("first_rank")
    placed = (
        _with_rank_by_length(materialized, histogram)
        .join(placements, "length")
        .filter((slot_index >= 0) & (slot_index < F.col("ranks")))
    )
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_index, F.col("per_sequence")
    )
    offset = F.col("first_offset") + slot_index % F.col("per_sequence") * F.col(
        "length"
    )
    return placed.select(
        "carried.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(packed: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return one row per sequence with ``ids``, ``n_tokens`` before padding, and ``piece_lengths`` for attention masks.

    Sequences are padded to ``window``, except those whose length is a power of two, which can be batched as they are.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("members")
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "members.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded_ids = F.rpad(
        ids, window * ID_TYPE.itemsize, F.lit(np.array([pad_id], ID_TYPE).tobytes())
    )
    output_ids = F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids)
    return sequences.select(
        "sequence_id",
        output_ids.alias("ids"),
        "n_tokens",
        F.col("members.length").alias("piece_lengths"),
    )


def _iter_placements(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one placement row per pattern and chunk length, with the range of ranks assigned to it."""
    next_rank, first_sequence = Counter(), 0
    for length_counts, n_sequences in patterns:
        offset = 0
        for length, count in length_counts.items():
            yield length, next_rank[
                length
            ], count * n_sequences, first_sequence, count, offset
            next_rank[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences


def _with_rank_by_length(chunks: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add each chunk's ``rank`` within its length, salting n same-length chunks into ~sqrt(n) groups to limit skew."""
    schema = {"length": LongType(), "groups": LongType()}
    salt_counts = create_literal_df(
        chunks.sparkSession,
        schema,
        enumerate(np.sqrt(histogram + 1).astype(int).tolist()),
    )
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.col("groups"))
    salted = chunks.join(F.broadcast(salt_counts), "length").withColumn("salt", salt)

    group_sizes = salted.groupBy("length", "salt").count()
    rank_offsets = group_sizes.select(
        "length",
        "salt",
        sum_preceding("count", Window.partitionBy("length").orderBy("salt")).alias(
            "before"
        ),
    )
    numbered = salted.withColumn(
        "number",
        F.row_number().over(
            Window.partitionBy("length", "salt").orderBy("doc_id", "start")
        ),
    )
    return numbered.join(rank_offsets, ["length", "salt"]).withColumn(
        "rank", F.col("before") + F.col("number") - 1
    )
