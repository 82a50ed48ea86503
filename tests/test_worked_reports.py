"""Tests for reports, the feed merge and point-in-time features, using synthetic rows and hand-computed results."""

import math
from datetime import date

import pytest

from redeemark.catalog import jobs
from tests.comparison import assert_same_rows
from tests.tables import write_tables

JOBS = jobs()

HISTORY = [
    (1, 10, 100, "20:5", "2", "20160318", "20160319"),
    (1, 10, 100, "20:5", "5", "20160319", "20160501"),
    (1, 20, None, None, "1", None, "20160630"),
    (1, 10, None, None, "1", None, "20160701"),
    (2, 10, None, None, "9", None, "20160318"),
]
JULY_RECEIPT = [(1, 10, 100, "20:5", "2", "20160701")]


def test_user_history_uses_104_day_lookback_window(spark, tmp_path):
    data_dir = write_tables(tmp_path, offline_log=HISTORY, scoring_log=JULY_RECEIPT)
    expected = [
        (1, 10, date(2016, 3, 18), 0, 0, 0, 0, None),
        (1, 10, date(2016, 3, 19), 1, 0, 0, 0, None),
        (1, 10, date(2016, 7, 1), 1, 3, 2, 2, 1),
    ]
    assert_same_rows(JOBS["point_in_time_user_features"](spark, data_dir), expected)


def test_merchant_history_counts_only_matured_receipts_and_earlier_buyers(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, offline_log=HISTORY, scoring_log=JULY_RECEIPT)
    expected = [
        (10, date(2016, 3, 18), 0, 0, None, 0, None),
        (10, date(2016, 3, 19), 0, 0, None, 1, None),
        (10, date(2016, 7, 1), 2, 1, 0.5, 1, 3.5),
    ]
    assert_same_rows(JOBS["point_in_time_merchant_features"](spark, data_dir), expected)


def test_unredeemed_coupons_are_censored_at_end_of_observation(spark, tmp_path):
    date_pairs = [
        ("20160601", "20160603"),
        ("20160601", "20160611"),
        ("20160601", None),
        ("20160625", "20160702"),
    ]
    data_dir = write_tables(
        tmp_path, offline_log=[(1, 10, 100, "20:5", "0", *pair) for pair in date_pairs]
    )
    expected = [("threshold", 2, 4, 1, 0.25), ("threshold", 10, 2, 1, 0.625)]
    assert_same_rows(JOBS["redemption_delay_curve"](spark, data_dir), expected)


def test_tied_scores_share_gains_table_bucket(spark, tmp_path):
    outcomes = [
        ("0", "20160421"),
        ("0", None),
        ("3", "20160421"),
        ("3", None),
        ("3", None),
    ]
    log_rows = [
        (user_id, 10, 100, "20:5", distance, "20160420", day)
        for user_id, (distance, day) in enumerate(outcomes)
    ]
    stump = "0:[distance<1] yes=1,no=2,missing=2\n\t1:leaf=1\n\t2:leaf=0"
    lift_df = JOBS["score_lift"](
        spark, write_tables(tmp_path, offline_log=log_rows, model_trees=[(0, stump)])
    )
    assert_same_rows(
        lift_df, [(1, 1, 2, 1, 0.5, 1.25, 0.5), (1, 5, 3, 1, 1 / 3, 5 / 6, 1.0)]
    )


def test_feature_drift_detects_distance_distribution_shift(spark, tmp_path):
    log_rows = [
        (user_id, 10, 100, "20:5", distance, "20160420", None)
        for user_id, distance in enumerate("1122")
    ]
    scoring_rows = [
        (user_id, 10, 100, "20:5", distance, "20160706")
        for user_id, distance in enumerate("0112")
    ]
    report_df = JOBS["feature_drift"](
        spark, write_tables(tmp_path, offline_log=log_rows, scoring_log=scoring_rows)
    )
    drift = {row.feature: row[1:] for row in report_df.collect()}
    assert drift["distance"] == pytest.approx(
        (0.25 * math.log(1.5) - 0.25 * math.log(0.5), 0.25)
    )
    assert drift["discount_rate"] == (0.0, 0.0)
