"""Exact AUC for many score series over the same rows, such as one series per boosting round.

Shuffling one row per score would cost far more than computing the score, so scores are shuffled as sorted runs:

1. Sampled boundaries split each series into slices of similar size. They only affect how work is distributed.
2. Each task sorts its scores by series and class, counts duplicates, and emits one array per slice. Even a score
   shared by a third of all rows therefore takes one entry per run.
3. All runs of a slice are shuffled to one task, which merges the negatives and binary-searches them for each positive.
4. Pairs that span different slices are counted from the slice totals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redeemark.operators.auc import auc_of_slices
from redeemark.operators.ordering import SLICE

# A task holds the negatives of one slice in memory, at up to 50 bytes each.
ROWS_PER_SLICE = 2_000_000

# Limits the slice boundaries that are collected and sent to every task. Slices are enlarged to stay within it.
MAX_CUTS = 1 << 23

_SAMPLES_PER_SLICE = 32
_SCORES_PER_BATCH = 1 << 19
_RUNS_SCHEMA = f"series long, {SLICE} long, positive boolean, scores array<double>, copies array<int>"
_SLICE_TOTALS_SCHEMA = (
    f"series long, {SLICE} long, positives long, negatives long, wins double"
)


class ScoreSeries(NamedTuple):
    """A chunk of scores from series ``number``, with a mask marking the positive rows."""

    number: int
    scores: np.ndarray
    positive: np.ndarray


# Maps a partition's rows to score series. A series may come in any number of chunks; larger ones are more efficient.
Scorer = Callable[[Iterator[pa.RecordBatch]], Iterable[ScoreSeries]]


class _SortedRuns(NamedTuple):
    """The ascending distinct scores of one class in a series, and how many fall in each non-empty slice."""

    series: np.ndarray
    slices: np.ndarray
    positive: np.ndarray
    sizes: np.ndarray
    scores: np.ndarray
    copies: np.ndarray


def auc_by_series(
    rows: DataFrame,
    scorer: Scorer,
    row_count: int,
    series_per_row: int,
    rows_per_slice: int = ROWS_PER_SLICE,
    sample: Callable[[float], DataFrame] | None = None,
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` for each ``series`` with at least one score.

    Ties count as half, NaN ranks above all numbers, and the AUC is null if a class is absent. The three size arguments
    affect the plan but not the result. The input is read twice if it spans more than one slice.

    If each input row packs many scored rows, ``sample`` must return a given fraction of the latter in the same format.
    """
    rows_per_slice = max(
        rows_per_slice, row_count * series_per_row // MAX_CUTS, _SAMPLES_PER_SLICE
    )
    sample = sample or (lambda fraction: rows.sample(fraction, 0))
    cuts = (
        _sampled_cuts(sample(_SAMPLES_PER_SLICE / rows_per_slice), scorer)
        if row_count > rows_per_slice
        else {}
    )
    runs = rows.mapInArrow(partial(_build_sorted_runs, scorer, cuts), _RUNS_SCHEMA)
    partitioned_runs = runs.repartition("series", SLICE).sortWithinPartitions(
        "series", SLICE, "positive"
    )
    return auc_of_slices(
        partitioned_runs.mapInArrow(_compute_slice_totals, _SLICE_TOTALS_SCHEMA),
        ["series"],
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that all but the last have at least ``rows`` rows, letting a scorer emit long runs."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _sampled_cuts(drawn: DataFrame, scorer: Scorer) -> dict[int, np.ndarray]:
    """Estimate the ascending upper bounds of each series' slices from the sampled rows."""

    def flatten_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for series_id, scores, _ in scorer(batches):
            yield pa.record_batch(
                {"series": np.full(len(scores), series_id, np.int64), "score": scores}
            )

    sample = drawn.mapInArrow(flatten_scores, "series long, score double")
    # This window runs only on the sample, a few dozen scores per slice.
    ranked = sample.withColumn(
        "place", F.row_number().over(Window.partitionBy("series").orderBy("score"))
    )
    cuts = (
        ranked.filter(F.col("place") % _SAMPLES_PER_SLICE == 0)
        .select("series", "score")
        .toArrow()
        .sort_by("series")
    )
    series_ids, starts = np.unique(cuts["series"].to_numpy(), return_index=True)
    return dict(
        zip(
            series_ids.tolist(),
            map(np.unique, np.split(cuts["score"].to_numpy(), starts[1:])),
        )
    )


def _build_sorted_runs(
    scorer: Scorer, cuts: Mapping[int, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, score_count = [], 0
    for series_id, scores, positive in scorer(batches):
        for label in (False, True):
            unique_scores, counts = np.unique(
                scores[positive == label], return_counts=True
            )
            slices, sizes = np.unique(
                np.searchsorted(cuts.get(series_id, ()), unique_scores),
                return_counts=True,
            )
            series_ids = np.full(len(slices), series_id, np.int64)
            labels = np.full(len(slices), label)
            buffer.append(
                _SortedRuns(
                    series_ids,
                    slices,
                    labels,
                    sizes,
                    unique_scores,
                    counts.astype(np.int32),
                )
            )
            score_count += len(unique_scores)
        if score_count >= _SCORES_PER_BATCH:
            yield _to_record_batch(buffer)
            buffer, score_count = [], 0
    if buffer:
        yield _to_record_batch(buffer)


def _to_record_batch(runs: Sequence[_SortedRuns]) -> pa.RecordBatch:
    combined = _SortedRuns(*map(np.concatenate, zip(*runs)))
    offsets = np.append(0, np.cumsum(combined.sizes))
    arrays = {
        name: pa.ListArray.from_arrays(offsets, getattr(combined, name))
        for name in ("scores", "copies")
    }
    return pa.record_batch(
        {
            "series": combined.series,
            SLICE: combined.slices,
            "positive": combined.positive,
            **arrays,
        }
    )


def _compute_slice_totals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    by_slice = groupby(_merge_adjacent_runs(batches), lambda chunk: chunk[:2])
    totals = [
        (*key, *_count_classes_and_wins(chunk[2:] for chunk in chunks))
        for key, chunks in by_slice
    ]
    if totals:
        yield pa.record_batch(
            list(map(pa.array, zip(*totals))),
            ["series", SLICE, "positives", "negatives", "wins"],
        )


def _merge_adjacent_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, bool, np.ndarray, np.ndarray]]:
    """Concatenate adjacent runs with the same series, slice and class, yielding those keys, the scores and counts."""
    for batch in batches:
        keys = np.column_stack(
            [np.array(batch[name]) for name in ("series", SLICE, "positive")]
        )
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=~keys[:1]).any(axis=1))
        offsets = np.cumsum(batch["scores"].value_lengths().to_numpy())[starts[1:] - 1]
        scores, counts = (
            np.split(batch[name].flatten().to_numpy(), offsets)
            for name in ("scores", "copies")
        )
        yield from zip(*keys[starts].T.tolist(), scores, counts)


def _count_classes_and_wins(
    chunks: Iterable[tuple[bool, np.ndarray, np.ndarray]],
) -> tuple[int, int, float]:
    """Count one slice's positives, negatives and concordant pairs (ties count as half). Negatives must come first."""
    positives, wins, neg_scores, neg_cumsum = 0, 0.0, np.zeros(0), np.zeros(1, np.int64)
    for is_positive, class_chunks in groupby(chunks, lambda chunk: chunk[0]):
        if is_positive:
            for _, scores, counts in class_chunks:
                below, at_or_below = (
                    neg_cumsum[np.searchsorted(neg_scores, scores, side)]
                    for side in ("left", "right")
                )
                positives += int(counts.sum())
                wins += float(((below + at_or_below) / 2 * counts).sum())
        else:
            scores, counts = map(
                np.concatenate, zip(*(chunk[1:] for chunk in class_chunks))
            )
            order = np.argsort(scores, kind="stable")
            neg_scores, neg_cumsum = scores[order], np.append(
                0, np.cumsum(counts[order], dtype=np.int64)
            )
    return positives, int(neg_cumsum[-1]), wins
