"""Tests for computing the AUC of multiple synthetic score series from sorted runs."""

import numpy as np
import pyarrow as pa
import pytest

from redeemark.operators import score_series
from redeemark.operators.score_series import (
    ScoreSeries,
    auc_by_series,
    coalesce_batches,
)
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.plans import configured, capture_stages

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def columns():
    """Return labels and five score series: distinct, low-cardinality, skewed to one score, constant and extreme."""
    rng = np.random.default_rng(0)
    labels = rng.random(NUM_ROWS) < 0.3
    distinct = rng.normal(size=NUM_ROWS) + labels
    extreme = rng.choice([-np.inf, -0.0, 0.0, 5e-324, np.inf], NUM_ROWS)
    series = (
        distinct,
        distinct.round(),
        np.where(np.arange(NUM_ROWS) % 3, distinct, 0.25),
        np.ones(NUM_ROWS),
        extreme,
    )
    return {
        "label": labels,
        **{str(series_id): scores for series_id, scores in enumerate(series, -1)},
    }


def compute_series_auc(spark, columns, **kwargs):
    def scorer(batches):
        for batch in batches:
            for name in batch.schema.names[1:]:
                yield ScoreSeries(
                    int(name), np.array(batch[name]), np.array(batch["label"])
                )

    df = spark.createDataFrame(pa.table(columns))
    return auc_by_series(df, scorer, len(columns["label"]), len(columns) - 1, **kwargs)


@pytest.mark.parametrize("rows_per_slice", [NUM_ROWS, 500, 1])
def test_auc_matches_brute_force_for_any_slice_size(spark, columns, rows_per_slice):
    labels, *series = columns.values()
    counts = int(labels.sum()), int((~labels).sum())
    expected = [
        (series_id, *counts, brute_force.auc(scores, labels))
        for series_id, scores in enumerate(series, -1)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 97}):
        assert_same_rows(
            compute_series_auc(spark, columns, rows_per_slice=rows_per_slice), expected
        )


def test_scores_are_shuffled_in_runs(spark, columns):
    stages = capture_stages(spark, lambda: compute_series_auc(spark, columns).collect())
    assert sum(stage.shuffleWriteRecords() for stage in stages) < NUM_ROWS / 50


def test_slices_are_balanced_and_slice_count_is_bounded(spark, columns, monkeypatch):
    monkeypatch.setattr(score_series, "auc_of_slices", lambda slices, _: slices)
    monkeypatch.setattr(score_series, "MAX_CUTS", 10)
    slices = compute_series_auc(
        spark, {name: columns[name] for name in ("label", "-1")}, rows_per_slice=1
    ).collect()
    assert (
        7 <= len(slices) <= 13
        and max(row.positives + row.negatives for row in slices) < NUM_ROWS / 5
    )


def test_auc_ranks_nan_highest_and_handles_single_class_and_empty_input(spark):
    scores = np.array([np.nan, np.nan, np.inf])
    labels = np.array([True, False, False])
    assert compute_series_auc(spark, {"label": labels, "0": scores}).collect() == [
        (0, 1, 2, 0.75)
    ]
    assert compute_series_auc(
        spark, {"label": labels[:1], "0": scores[:1]}
    ).collect() == [(0, 1, 0, None)]
    assert (
        compute_series_auc(spark, {"label": labels[:0], "0": scores[:0]}).collect()
        == []
    )


def test_coalesce_batches_preserves_all_rows():
    batches = [pa.record_batch({"n": [2 * index, 2 * index + 1]}) for index in range(5)]
    assert [chunk["n"].to_pylist() for chunk in coalesce_batches(batches, 3)] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8, 9],
    ]
