"""On-disk output and resume behavior of the staged build and maintenance jobs."""

import re
from dataclasses import replace

import pytest
from redeemark.plans.features.stages import SCORING_SET, TRAINING_SET, StageFolder
from redeemark.plans.ranking.predictions import rank_redemptions
from redeemark.plans.upkeep.serving import refresh_user_profiles
from redeemark.schemas import OFFLINE_LOG
from redeemark.sources.logs import offline_log
from redeemark.statements import statement
from tests.comparison import run_sql
from tests.tables import read_csv_lines


def test_exported_ranking_and_split_counts_are_sorted(spark, small_dir, out_dir):
    row_count = rank_redemptions(spark, small_dir, out_dir).count()
    predictions = [line.split(",") for line in read_csv_lines(f"{out_dir}/predictions")]
    sort_keys = [(int(coupon), float(label)) for _, coupon, _, label in predictions]
    assert len(sort_keys) == row_count and sort_keys == sorted(sort_keys)
    assert all(re.fullmatch(r"2016\d{4}", day) for _, _, day, _ in predictions)

    _, counts = run_sql(
        statement("feature_split_counts") + " ORDER BY rank_no", small_dir
    )
    expected_lines = [f"{name},{score}" for name, score, _ in counts]
    assert read_csv_lines(f"{out_dir}/feature_scores") == [
        "feature,score",
        *expected_lines,
    ]
    assert len(read_csv_lines(f"{out_dir}/prediction_summary")) == 5
