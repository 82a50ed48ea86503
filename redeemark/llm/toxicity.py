"""Toxicity scoring with a factorization machine over hashed terms.

In addition to per-term weights, the model learns pairwise interactions, such as between an insult and the name of a
group, neither of which need be toxic alone. Features are binary, so an abusive word has the same weight regardless of
text length. Terms are hashed into a fixed-size feature space, so no vocabulary is selected up front. The model is
trained on a bounded sample of the labels, and scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemark.llm.batches import (
    WORD_SEPARATOR,
    broadcast,
    bytes_of,
    changes,
    with_arrow_columns,
    iter_word_codes,
)
from redeemark.llm.factorization import (
    HASH_BITS,
    FactorizationMachine,
    FactorizationMachineSettings,
    fit_factorization_machine,
)
from redeemark.llm.tables import carried, first_per_key, materialize_stage
from redeemark.operators.joins import lookup, stack

THRESHOLD = 0.5

# Word prefixes of these lengths are used alongside full words, so inflected forms share features.
STEM_LENGTHS = (4, 6)

_LETTERS_MARKS_AND_DIGITS = "LMN"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BATCH_ROWS = 64


@dataclass(frozen=True)
class ToxicitySettings:
    """Training limits for the toxicity model.

    Up to ``rows_per_class`` documents are sampled from each class (toxic and clean) by a hash of their ID. Each one
    collects four bytes per distinct term to the driver.
    """

    rows_per_class: int = 20_000
    machine: FactorizationMachineSettings = FactorizationMachineSettings()


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> FactorizationMachine:
    """Train on the full ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 1 or 0.

    Null IDs and labels are ignored, conflicting labels resolve to toxic, and texts are deduplicated. If either class
    is missing, the model scores every text 0.
    """
    sampled_labels, sampling_rates = _sample_labels(
        docs, labels, settings.rows_per_class
    )
    labelled_df = docs.select("doc_id", bytes_of("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples_df = labelled_df.select("text", "toxic", F.xxhash64("text").alias("hash"))

    def featurize_batch(texts: pa.Array) -> Iterator[tuple]:
        return (
            (row.tobytes(),) for rows in extract_hashed_features(texts) for row in rows
        )

    features_df = with_arrow_columns(
        examples_df, "slots binary", featurize_batch, F.col("text")
    ).drop("text")
    model = _fit_on_sample(
        first_per_key(features_df, ["hash"], F.desc("toxic")).toArrow(),
        settings.machine,
    )
    # Arrow would otherwise retain the memory used by the sample.
    pa.default_memory_pool().release_unused()
    # Correct the bias: sampling the classes at different rates shifts the log odds by exactly this amount.
    return model._replace(
        bias=model.bias
        - np.log(sampling_rates.get(True, 1) / sampling_rates.get(False, 1))
    )


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, and ``predicted`` (1 if score >= 0.5, else 0).

    Null and empty texts score the same as texts with no known terms, and very long texts are processed in chunks. All
    rows are preserved, empty input gives empty output, and existing columns with these two names are overwritten. The
    size of the broadcast model is bounded by the number of hash buckets.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> Iterator[tuple]:
        feature_index = broadcast_model.value.places()
        return (
            (probability,)
            for rows in extract_hashed_features(texts)
            for probability in broadcast_model.value.chances(rows, feature_index)
        )

    scored_df = with_arrow_columns(docs, "score double", score_batch, bytes_of("text"))
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Filter out rows that :func:`score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    scored_df = score_toxicity(docs.select("text", carried(docs)), model)
    return scored_df.filter(F.col("predicted") == 0).select("carried.*")


def extract_hashed_features(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """Yield the distinct hash buckets of each text's words and stems, one batch of texts at a time."""
    for offset in range(0, len(texts), _BATCH_ROWS):
        batch = texts.slice(offset, _BATCH_ROWS)
        pairs = np.sort(
            np.concatenate(
                [rows << HASH_BITS | buckets for rows, buckets in _hash_terms(batch)]
            )
        )
        pairs = pairs[changes(pairs)]
        buckets = (pairs & (1 << HASH_BITS) - 1).astype(np.int32)
        yield np.split(
            buckets, np.searchsorted(pairs, np.arange(1, len(batch)) << HASH_BITS)
        )


def _fit_on_sample(
    sample: pa.Table, settings: FactorizationMachineSettings
) -> FactorizationMachine:
    order = np.argsort(sample["hash"].to_numpy())
    is_toxic = sample["toxic"].to_numpy()[order]
    if is_toxic.all() or not is_toxic.any():
        return FactorizationMachine(
            -np.inf, np.empty(0, np.int32), np.zeros(1), np.zeros((0, 1))
        )
    features = [
        np.frombuffer(buckets.as_buffer(), np.int32) for buckets in sample["slots"]
    ]
    return fit_factorization_machine([features[i] for i in order], is_toxic, settings)


def _sample_labels(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> tuple[DataFrame, dict[bool, float]]:
    """Return up to ``rows_per_class`` labels per class that match a document, and each class's sampling rate."""
    deduplicated_df = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic") == 1).alias("toxic"))
    )
    matched_df = materialize_stage(
        lookup(deduplicated_df, docs.select("doc_id").distinct(), ["doc_id"], "semi")
    )
    class_counts = dict(matched_df.groupBy("toxic").count().collect())
    class_dfs = (
        matched_df.filter(F.col("toxic") == is_toxic) for is_toxic in (True, False)
    )
    sampled_labels = stack(
        df.orderBy(F.xxhash64("doc_id")).limit(rows_per_class) for df in class_dfs
    )
    return sampled_labels, {
        is_toxic: min(rows_per_class / count, 1.0)
        for is_toxic, count in class_counts.items()
    }


def _hash_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and hash of every word and stem. Each hash is a sum of position-dependent character hashes."""
    for rows, chunk_starts, codes in iter_word_codes(texts, _LETTERS_MARKS_AND_DIGITS):
        starts, ends = np.flatnonzero(np.diff(codes != WORD_SEPARATOR)).reshape(-1, 2).T
        positions = np.arange(len(codes))
        positions -= np.maximum.accumulate(positions * (codes == WORD_SEPARATOR))
        mixed = (positions << 21 | codes).view(np.uint64) * _HASH_MULTIPLIER
        prefix_sums = np.cumsum((mixed ^ mixed >> 32) * _HASH_MULTIPLIER)
        word_rows = rows[np.searchsorted(chunk_starts, starts, "right") - 1]
        yield word_rows, (
            (prefix_sums[ends] - prefix_sums[starts]) >> (64 - HASH_BITS)
        ).view(np.int64)
        for length in STEM_LENGTHS:
            has_stem = ends - starts >= length
            stem_hashes = (
                prefix_sums[starts[has_stem] + length] - prefix_sums[starts[has_stem]]
            )
            yield word_rows[has_stem], (stem_hashes >> (64 - HASH_BITS)).view(np.int64)
