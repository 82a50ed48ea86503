"""Tests for first-fold features, checked against hand-computed values for a 16-row log."""

from datetime import date

import pytest

from redeemark.operators.assembly import model_rows, training_rows
from redeemark.operators.context import receipt_context, list_receipt_dates
from redeemark.operators.coupons import coupon_table
from redeemark.operators.folds import FIRST_FOLD
from redeemark.operators.profiles import build_history_profiles
from redeemark.plans.features.inputs import (
    candidates,
    build_candidate_features,
    history,
)
from redeemark.schemas import (
    MERCHANT_FEATURES,
    MODEL_INPUTS,
    PAIR_FEATURES,
    SCORING_SET,
    TRAINING_SET,
    USER_FEATURES,
)
from tests.comparison import assert_same_rows

LOG = """\
User_id,Merchant_id,Coupon_id,Discount_rate,Distance,Date_received,Date
1,10,100,20:5,0,20160105,20160110
1,10,100,20:5,3,20160201,20160221
1,10,null,null,1,null,20160301
1,20,200,0.9,null,20160310,null
2,10,101,100:10,null,20151230,20160101
2,20,200,0.9,2,20160410,20160420
3,30,null,null,5,null,20160413
5,20,200,0.9,4,20160413,null
1,10,100,20:5,0,20160414,20160429
1,10,100,20:5,0,20160417,20160503
1,10,100,20:5,0,20160417,null
1,10,100,20:5,0,20160501,null
1,20,200,0.9,null,20160417,null
3,30,300,50:10,5,20160514,null
3,30,300,50:10,5,20160514,null
4,40,400,0.95,10,20160502,20160502
"""


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    (input_dir / "offline_log.csv").write_text(LOG)
    return str(input_dir)


@pytest.fixture(scope="module")
def profiles(spark, data_dir):
    return build_history_profiles(history(spark, data_dir, [FIRST_FOLD]).drop("fold"))


@pytest.fixture(scope="module")
def receipts(spark, data_dir):
    return candidates(spark, data_dir, [FIRST_FOLD]).drop("fold")


def test_merchant_profiles(profiles):
    expected = [
        (10, 4, 3, 3, 0, 3, 1.5, 1.5, 1.0, 0.75),
        (20, None, 0, 2, None, None, None, None, 0.0, None),
        (30, 1, 0, 0, None, None, None, None, None, 0.0),
    ]
    assert_same_rows(profiles.merchants, expected)


def test_user_profiles(profiles):
    expected = [
        (1, 1, 0, 3, 1.5, 1.5, 2, 3, 3, 12.5, 5, 20, 2 / 3, 2 / 3),
        (2, 1, None, None, None, None, 1, 1, 1, 2.0, 2, 2, 1.0, 1.0),
        (3, 1, None, None, None, None, 0, 1, 0, None, None, None, 0.0, None),
        (5, 0, None, None, None, None, 0, 0, 1, None, None, None, None, 0.0),
    ]
    assert_same_rows(profiles.users, expected)


def test_pair_profiles(profiles):
    expected = [
        (1, 10, 3, 2, 2, 3, 1, 1.0, 2 / 3, 1.0, 1 / 3),
        (1, 20, None, 1, 0, 1, 0, 0.0, None, None, None),
        (2, 10, 1, 1, 1, 1, 0, 1.0, 1.0, 1.0, 0.0),
        (3, 30, 1, None, 0, 1, 1, None, 0.0, 1.0, 1.0),
        (5, 20, None, 1, 0, 1, 0, 0.0, None, None, None),
    ]
    assert_same_rows(profiles.pairs, expected)


def test_receipt_context_gaps_ignore_same_day_receipts(receipts):
    expected = [
        (1, 100, date(2016, 4, 14), 4, 5, 0, 1, 1, 1, -1, 3),
        (1, 100, date(2016, 4, 17), 4, 5, 0, 0, 3, 2, 3, 14),
        (1, 100, date(2016, 5, 1), 4, 5, 1, 0, 1, 1, 14, -1),
        (1, 200, date(2016, 4, 17), 1, 5, -1, -1, 3, 1, -1, -1),
        (3, 300, date(2016, 5, 14), 2, 2, 1, 1, 2, 2, -1, -1),
        (4, 400, date(2016, 5, 2), 1, 1, -1, -1, 1, 1, -1, -1),
    ]
    assert_same_rows(receipt_context(receipts), expected)


def test_receipt_date_lists_preserve_duplicates(receipts):
    expected = [
        (1, 100, "20160414:20160417:20160417:20160501", 4),
        (1, 200, "20160417", 1),
        (3, 300, "20160514:20160514", 2),
        (4, 400, "20160502", 1),
    ]
    assert_same_rows(list_receipt_dates(receipts), expected)


def test_coupon_features(receipts):
    features_df = coupon_table(receipts).drop(
        "user_id", "merchant_id", "coupon_id", "distance", "date_received", "date"
    )
    expected = [
        (0.75, 4, 14, -77, 20, 5, 1, 4),
        (0.75, 7, 17, -74, 20, 5, 1, 4),
        (0.75, 7, 17, -74, 20, 5, 1, 4),
        (0.75, 7, 1, -60, 20, 5, 1, 4),
        (0.9, 7, 17, -74, None, None, 0, 1),
        (0.8, 6, 14, -47, 50, 10, 1, 2),
        (0.8, 6, 14, -47, 50, 10, 1, 2),
        (0.95, 1, 2, -59, None, None, 0, 1),
    ]
    assert_same_rows(features_df, expected)


def test_deduplicates_identical_receipts_then_relabelled_late_redemptions(
    spark, data_dir
):
    training_df = training_rows(build_candidate_features(spark, data_dir, [FIRST_FOLD]))
    rows = training_df.collect()
    expected_labels = [
        (1, 14, 1),
        (1, 17, -1),
        (1, 17, 0),
        (1, 1, 0),
        (1, 17, 0),
        (3, 14, 0),
        (4, 2, 1),
    ]
    assert_same_rows(
        [(row.user_id, row.day_of_month, row.label) for row in rows], expected_labels
    )
    assert model_rows(training_df).count() == 6

    (cold_start_row,) = (row for row in rows if row.user_id == 4)
    profile_features = {
        name: cold_start_row[name]
        for name in (*MERCHANT_FEATURES, *USER_FEATURES, *PAIR_FEATURES)
    }
    non_null_features = {
        name: value for name, value in profile_features.items() if value is not None
    }
    assert non_null_features == {
        "user_merchant_buy_total": 0,
        "user_merchant_received": 0,
        "user_merchant_any": 0,
    }


def test_training_and_scoring_schemas_share_model_inputs():
    assert (len(TRAINING_SET), len(SCORING_SET), len(MODEL_INPUTS)) == (56, 57, 52)
    assert tuple(name for name in SCORING_SET if name in MODEL_INPUTS) == MODEL_INPUTS
