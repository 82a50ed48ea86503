"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled documents within each partition and aggregates the counts in one shuffle. The
model is a matrix of log probabilities by language and hash bucket. Its size is checked before it is broadcast.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemark.llm.batches import (
    WORD_SEPARATOR,
    bytes_of,
    changes,
    text_or_empty,
    with_arrow_columns,
    iter_word_codes,
)

UNDETERMINED = "und"

# Maximum size of the model matrix (languages x buckets), at four bytes per cell.
MAX_MODEL_CELLS = 1 << 26

_LETTERS_AND_MARKS = "LM"
_LETTER = r"\p{L}"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Number of model cells gathered per matrix product, chosen to fit in the CPU cache.
_CELLS_PER_PRODUCT = 1 << 15


@dataclass(frozen=True)
class NGrams:
    """N-grams of 1 to ``longest`` characters from a lower-cased word and its boundaries, hashed to ``bits`` bits."""

    longest: int = 4
    bits: int = 18

    @property
    def buckets(self) -> int:
        """The number of hash buckets."""
        return 1 << self.bits

    def hashed(self, codes: np.ndarray) -> np.ndarray:
        """Return the hash bucket for each n-gram length and position, or ``buckets`` where no n-gram starts."""
        bucket_ids = np.empty((self.longest, len(codes)), np.intp)
        padded = np.pad(codes, (0, self.longest), constant_values=WORD_SEPARATOR)
        shifted = [
            padded[offset : offset + len(codes)] for offset in range(self.longest)
        ]
        hashes = np.ones(len(codes), np.uint32)
        inside_word = codes != WORD_SEPARATOR
        for offset, next_codes in enumerate(shifted):
            hashes = (hashes ^ (hashes >> 15) ^ next_codes) * _HASH_MULTIPLIER
            if offset == 1:
                inside_word |= next_codes != WORD_SEPARATOR
            elif offset > 1:
                inside_word &= shifted[offset - 1] != WORD_SEPARATOR
            bucket_ids[offset] = np.where(
                inside_word, hashes >> (32 - self.bits), self.buckets
            )
        return bucket_ids


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and per-bucket log likelihoods for each of the sorted ``languages``."""

    ngrams: NGrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def fit_language_model(
    docs: DataFrame, ngrams: NGrams = NGrams(), smoothing: float = 0.05
) -> LanguageModel:
    """Train on the full ``text`` of rows with a non-null ``lang`` and at least one letter. Rows are not deduplicated.

    If no rows qualify, the model has no languages. Raises ``ValueError`` if it would exceed ``MAX_MODEL_CELLS``.
    """
    is_usable = F.col("lang").isNotNull() & text_or_empty("text").rlike(_LETTER)
    labelled = docs.filter(is_usable).select(
        text_or_empty("lang").alias("lang"), bytes_of("text").alias("text")
    )
    max_languages = MAX_MODEL_CELLS // ngrams.buckets
    docs_per_language = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(docs_per_language) > max_languages:
        raise ValueError(
            f"With {ngrams.bits} bits the model holds at most {max_languages} languages; use fewer bits."
        )
    languages = tuple(docs_per_language)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(ngrams.buckets + 1, np.int64))
        for batch in batches:
            for lang in batch["lang"].unique():
                for chunk in iter_word_codes(
                    batch["text"].filter(pc.equal(batch["lang"], lang)),
                    _LETTERS_AND_MARKS,
                ):
                    np.add.at(
                        counts[languages.index(lang.as_py())],
                        ngrams.hashed(chunk.codes).ravel(),
                        1,
                    )
        for lang_index, bucket_counts in counts.items():
            nonzero_buckets = np.flatnonzero(bucket_counts[:-1])
            yield pa.record_batch(
                {
                    "cell": lang_index * ngrams.buckets + nonzero_buckets,
                    "count": bucket_counts[nonzero_buckets],
                }
            )

    partial_counts = labelled.mapInArrow(count_ngrams, "cell long, count long")
    by_cell = partial_counts.groupBy(F.col("cell").cast("int").alias("cell"))
    cell_counts = by_cell.agg(F.sum("count").cast("float").alias("count")).toArrow()
    counts = np.full((len(languages), ngrams.buckets), smoothing, np.float32)
    counts.ravel()[cell_counts["cell"].to_numpy()] += cell_counts["count"].to_numpy()
    counts /= counts.sum(axis=1, keepdims=True, dtype=np.float64)
    doc_counts = np.array(list(docs_per_language.values()), float)
    return LanguageModel(
        ngrams, languages, np.log(doc_counts / doc_counts.sum()), np.log(counts)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its posterior probability as ``score``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages. Ties go
    to the language that sorts first. All rows are preserved; existing columns with the output names are overwritten.
    """
    ngrams = model.ngrams
    languages = model.languages
    log_priors = model.log_priors
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(model.log_likelihoods.T)
    )

    def predict(texts: pa.Array, has_letter_flags: pa.Array) -> Iterator[tuple]:
        joint_log_probs = log_priors + _log_likelihoods(
            texts, ngrams, broadcast_matrix.value
        )
        for log_probs, has_letter in zip(joint_log_probs, has_letter_flags.to_pylist()):
            if has_letter and languages:
                yield languages[log_probs.argmax()], 1 / np.exp(
                    log_probs - log_probs.max()
                ).sum()
            else:
                yield UNDETERMINED, 0.0

    return with_arrow_columns(
        docs,
        "lang_pred string, score double",
        predict,
        bytes_of("text"),
        text_or_empty("text").rlike(_LETTER),
    )


def _log_likelihoods(texts: pa.Array, ngrams: NGrams, matrix: np.ndarray) -> np.ndarray:
    """Multiply the sparse n-gram counts (texts x buckets) by the log likelihood ``matrix`` (buckets x languages)."""
    totals = np.zeros((len(texts), matrix.shape[1]))
    block_size = 1 + _CELLS_PER_PRODUCT // max(matrix.shape[1], 1)
    for rows, starts, codes in iter_word_codes(texts, _LETTERS_AND_MARKS):
        row_offsets, bucket_ids, counts = _sparse_counts(ngrams, starts, codes)
        for row, row_start, row_end in zip(rows.tolist(), row_offsets, row_offsets[1:]):
            for start in range(row_start, row_end, block_size):
                block = slice(start, min(start + block_size, row_end))
                totals[row] += counts[block] @ matrix.take(
                    bucket_ids[block], axis=0
                ).astype(np.float64)
    return totals


def _sparse_counts(
    ngrams: NGrams, starts: np.ndarray, codes: np.ndarray
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Count n-grams in the segments beginning at ``starts``. Return CSR row offsets, distinct buckets and counts."""
    # Give each segment its own key range, with an extra bit for positions where no n-gram starts.
    key_bounds = np.arange(len(starts) + 1) << (ngrams.bits + 1)
    key_bounds = key_bounds.astype(np.uint32 if key_bounds[-1] < 1 << 32 else np.uint64)
    keys = (
        ngrams.hashed(codes).astype(key_bounds.dtype)
        + key_bounds[:-1].repeat(np.diff(starts, append=len(codes)))
    ).ravel()
    keys.sort()
    run_starts = np.flatnonzero(changes(keys))
    unique_keys = keys[run_starts]
    counts = np.diff(run_starts, append=len(keys))
    is_ngram = (unique_keys & ngrams.buckets) == 0
    unique_keys = unique_keys[is_ngram]
    counts = counts[is_ngram].astype(np.float64)
    return (
        unique_keys.searchsorted(key_bounds).tolist(),
        (unique_keys & (ngrams.buckets - 1)).astype(np.intp),
        counts,
    )
