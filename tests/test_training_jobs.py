"""Tests for the training jobs, checked against holdout metrics or an exact reference result."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from redeemark.models.settings import QUICK_RANKER
from redeemark.models.store import ModelStore
from redeemark.plans.ranking import calibration
from redeemark.plans.ranking.calibration import calibrate_scores
from redeemark.plans.ranking.predictions import (
    rank_redemptions,
    predict_with_stored_model,
)
from redeemark.plans.steps.modelling import (
    fit_redemption_model,
    sort_feature_scores,
    train_pairwise_ranker,
)
from redeemark.plans.training import classifiers
from redeemark.plans.training.baseline import logistic_baseline
from tests import brute_force
from tests.comparison import query_statement


def reference_auc(rows, score_col):
    return brute_force.auc(
        [row[score_col] for row in rows], [row.label for row in rows]
    )


def read_validation_auc(spark, out_dir):
    rows_by_trial = defaultdict(list)
    for row in spark.read.parquet(f"{out_dir}/validation_scores").collect():
        rows_by_trial[row.trial].append(row)
    return {
        trial: reference_auc(rows, "score") for trial, rows in rows_by_trial.items()
    }


def test_feature_scores_are_sorted_by_split_count_descending(spark, odd_dir):
    expected = query_statement(
        "feature_split_counts",
        "feature, score",
        odd_dir,
        "true ORDER BY score DESC, feature",
    )
    assert sort_feature_scores(spark, odd_dir).collect() == expected


def test_calibration_rejects_too_many_knots(spark, monkeypatch):
    monkeypatch.setattr(calibration, "MAX_KNOTS", 1)
    with pytest.raises(ValueError, match="too many"):
        calibration.fit_calibration(
            spark.range(2).selectExpr("CAST(id AS DOUBLE) AS raw_score", "id AS label")
        )


def test_tuning_saves_best_hyperparameters(spark, medium_dir, out_dir):
    report = classifiers.tune_boosted_model(spark, medium_dir, out_dir).collect()
    assert {
        row.setting: (row.max_depth, row.learning_rate) for row in report
    } == classifiers.TUNING_GRID
    assert read_validation_auc(spark, out_dir) == pytest.approx(
        {row.setting: row.valid_auc for row in report}
    )
    (best,) = (row for row in report if row.is_best)
    assert best.valid_auc == max(row.valid_auc for row in report) >= 0.72
    assert ModelStore(spark, out_dir).versions.about(1)["setting"] == best.setting


def test_ablation_compares_six_feature_sets(spark, medium_dir, out_dir):
    report = classifiers.run_feature_group_ablation(
        spark, medium_dir, out_dir
    ).collect()
    feature_counts = {
        "all": 52,
        "with_gaps": 54,
        "no_merchant": 43,
        "no_user": 39,
        "no_pair": 43,
        "no_context": 46,
    }
    assert {row.variant: row.input_count for row in report} == feature_counts
    assert read_validation_auc(spark, out_dir) == pytest.approx(
        {row.variant: row.valid_auc for row in report}
    )
    assert min(row.valid_auc for row in report) >= 0.68


def test_standalone_training_steps_meet_auc_thresholds(spark, medium_dir):
    settings = replace(QUICK_RANKER, rounds=4)
    assert (
        reference_auc(
            train_pairwise_ranker(spark, medium_dir, settings).collect(), "score"
        )
        >= 0.64
    )
    auc_curve = [
        row.train_auc
        for row in sorted(
            fit_redemption_model(spark, medium_dir, settings=settings).collect()
        )
    ]
    assert len(auc_curve) == 4 and auc_curve[-1] > auc_curve[0] > 0.5
