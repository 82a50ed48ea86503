"""Sample documents that resemble a target corpus (Xie et al., "Data Selection via Importance Resampling", 2023).

Word n-grams are hashed into buckets and counted over the full corpus and target. A document's weight is the mean log
ratio of the two distributions over its features. Adding Gumbel noise and taking the top-k scores gives a weighted
sample without replacement. Weights and scores are integers in thousandths of a nat, so results do not depend on
summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redeemark.llm.batches import bytes_of, text_or_empty, with_arrow_columns
from redeemark.llm.checksums import crc32
from redeemark.llm.tables import carried, materialize_stage
from redeemark.llm.words import LOWER_ALPHANUMERIC, WordBlock, iter_word_blocks
from redeemark.operators.ordering import with_running_totals

UNITS_PER_NAT = 1000

# Caps the size of the counts collected to the driver and of the broadcast log ratios.
MAX_BUCKETS = 1 << 22


@dataclass(frozen=True)
class HashedFeatures:
    """N-gram features of ``shortest`` to ``longest`` words, joined by single spaces and bucketed by CRC-32.

    Words consist of ASCII letters, digits and any non-ASCII characters. Only A to Z are lowercased.
    """

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shortest <= self.longest
            or not 1 <= self.buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"Features need at least one word, and 1 to {MAX_BUCKETS:,} buckets."
            )

    def blocks(self, texts: pa.Array) -> Iterator[WordBlock]:
        """Tokenize texts into word blocks that overlap so that no n-gram is lost at a boundary."""
        return iter_word_blocks(texts, self.longest - 1, LOWER_ALPHANUMERIC)

    def of(self, block: WordBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and buckets of the block's n-grams, hashing each distinct n-gram once."""
        for length in range(self.shortest, self.longest + 1):
            segments, starts = block.windows(length)
            encoded = block.words.runs(starts, length).dictionary_encode()
            buckets = crc32(pc.binary_slice(encoded.dictionary, 0, -1)) % self.buckets
            yield block.rows[segments], buckets[encoded.indices.to_numpy()]


def bucket_counts(
    docs: DataFrame, features: HashedFeatures = HashedFeatures()
) -> np.ndarray:
    """Count features per bucket over the full ``text`` of all rows. Each task emits one partial count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for block in (
            block for batch in batches for block in features.blocks(batch["text"])
        ):
            for _, buckets in features.of(block):
                counts += np.bincount(buckets, minlength=len(counts))
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select(bytes_of("text").alias("text")).mapInArrow(
        count_partition, "bucket long, count long"
    )
    buckets, sums = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    totals = np.zeros(features.buckets, np.int64)
    totals[buckets.to_numpy()] = sums.to_numpy()
    return totals


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's log ratio of target probability to corpus probability, with add-one smoothing."""
    smoothed_corpus = corpus_counts + 1
    smoothed_target = target_counts + 1
    ratios = (
        smoothed_target
        * float(smoothed_corpus.sum())
        / (smoothed_corpus * float(smoothed_target.sum()))
    )
    return np.array([math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios])


def with_importance(
    docs: DataFrame, target: DataFrame, features: HashedFeatures = HashedFeatures()
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the mean log ratio over the full ``text``, rounded down.

    Null and empty texts have no features and weight 0. Duplicate rows are each counted, an empty target is treated as
    a uniform distribution, and empty input gives empty output. A very long text is processed in blocks and needs about
    three times its size in memory. All rows are preserved, and existing output columns are overwritten.
    """
    log_ratios = bucket_log_ratios(
        bucket_counts(docs, features), bucket_counts(target, features)
    )
    broadcast_log_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(texts: pa.Array) -> Iterator[tuple]:
        word_counts, feature_counts, sums = np.zeros((3, len(texts)), np.int64)
        for block in features.blocks(texts):
            np.add.at(word_counts, block.rows, np.diff(block.bounds) - block.shared)
            for rows, buckets in features.of(block):
                np.add.at(feature_counts, rows, 1)
                np.add.at(sums, rows, broadcast_log_ratios.value[buckets])
        return zip(
            word_counts.tolist(),
            feature_counts.tolist(),
            (sums // np.maximum(feature_counts, 1)).tolist(),
        )

    return with_arrow_columns(
        docs,
        "n_words long, n_features long, weight long",
        compute_weights,
        bytes_of("text"),
    )


def with_sample_rank(
    weighted: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Add a ``score`` for every row and a ``rank`` for sampled rows to the output of :func:`with_importance`.

    Samples the top ``percent`` by score, rounded down, of the rows with at least ``least_words`` words. Ties are broken
    by ascending ``doc_id``. Null ids sort last and get the same noise as an empty id, and duplicate rows get separate
    ranks. All rows are preserved, and existing output columns are overwritten. Only rows at or above the cutoff score
    are shuffled, and each task processes only its own partition of them.
    """
    if not 0 <= percent <= 100:
        raise ValueError("The percentage to draw must lie between 0 and 100.")
    scored = materialize_stage(
        weighted.select(
            carried(weighted, "score", "rank"),
            (F.col("weight") + _gumbel_noise(seed)).alias("score"),
            (F.col("n_words") >= least_words).alias("eligible"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    # Log ratios and noise are bounded, so the unpartitioned window handles at most about 100,000 distinct scores.
    score_counts = scored.filter("eligible").groupBy("score").count()
    sample_size = scored.filter("eligible").count() * percent // 100
    cumulative_counts = score_counts.withColumn(
        "rows", F.sum("count").over(Window.orderBy(F.desc("score")))
    )
    cutoff_score = (
        cumulative_counts.filter(F.col("rows") >= sample_size)
        .agg(F.max("score"))
        .first()[0]
        or 0
    )

    is_candidate = F.col("eligible") & (F.col("score") >= cutoff_score)
    doc_id = F.col("carried.doc_id")
    sort_key = F.struct(
        -F.col("score"), doc_id.isNull(), doc_id, "carried.n_words", "row_no"
    )
    ranked = with_running_totals(
        scored.filter(is_candidate).withColumn("rows", F.lit(1)), [], sort_key, ["rows"]
    )
    rank = F.when(F.col("rows_before") < sample_size, F.col("rows_before") + 1)
    unranked = scored.filter(~is_candidate).select(
        "carried.*", "score", F.lit(None).cast("long").alias("rank")
    )
    return ranked.select("carried.*", "score", rank.alias("rank")).union(unranked)


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: HashedFeatures = HashedFeatures(),
    **sample_options: int,
) -> DataFrame:
    """Return the rows sampled by :func:`with_sample_rank` with ``sample_options``, unchanged."""
    weighted = with_importance(
        docs.select("doc_id", "text", carried(docs)), target, features
    ).drop("text")
    return (
        with_sample_rank(weighted, **sample_options)
        .filter(F.col("rank").isNotNull())
        .select("carried.*")
    )


def _gumbel_noise(seed: int) -> Column:
    """Generate Gumbel noise from only the seed and document id, so task retries are deterministic."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), text_or_empty("doc_id")), 256)
    uniform = (F.conv(digest.substr(1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-UNITS_PER_NAT * F.log(-F.log(uniform)))
