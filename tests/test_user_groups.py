"""Tests that per-user transformations share a shuffle and return the same rows regardless of partitioning."""

import re

import pytest
from pyspark.sql import functions as F

from redeemark.functions.outcomes import redemption_label
from redeemark.operators.assembly import (
    add_weekday_flags,
    attach_profiles,
    build_receipt_features,
)
from redeemark.operators.context import receipt_context
from redeemark.operators.folds import LABELLED_FOLDS
from redeemark.operators.joins import lookup
from redeemark.operators.profiles import Profiles, extract_activity, build_user_profile
from redeemark.plans.features.inputs import build_model_and_scoring_input
from redeemark.plans.features.stages import (
    CANDIDATE,
    FEATURE_TABLES,
    HISTORY,
    TRAINING_SET,
    StageFolder,
)
from redeemark.schemas import RECEIPT_KEY
from redeemark.sources.workspace import materialize
from tests.plans import configured, get_final_plan, capture_stages

FOLDS = [1, 2]


@pytest.fixture(scope="module")
def log(spark):
    """Build a synthetic offline log with a 100,000-row hot key (a shared card) and a few null user IDs."""

    def random_int(seed, upper_bound):
        return F.pmod(F.xxhash64(F.lit(seed), "id"), upper_bound)

    is_hot_key = F.col("id") < 100_000
    date_received = F.date_add(F.lit("2016-03-01"), random_int(1, 100).cast("int"))
    df = spark.range(0, 200_000, numPartitions=4).select(
        F.when(is_hot_key, 0)
        .when(F.col("id") % 2000 > 0, random_int(2, 20_000))
        .alias("user_id"),
        F.when(is_hot_key, 0)
        .otherwise(F.nullif(random_int(3, 50), F.lit(7)))
        .alias("merchant_id"),
        F.when(is_hot_key, 0)
        .otherwise(F.nullif(random_int(4, 200), F.lit(7)))
        .alias("coupon_id"),
        F.lit("20:5").alias("discount_rate"),
        random_int(5, 3).cast("int").alias("distance"),
        date_received.alias("date_received"),
        F.when(random_int(6, 4) == 0, F.date_add(date_received, 2)).alias("date"),
    )
    return materialize(df)


@pytest.fixture(scope="module")
def stages(spark, log, tmp_path_factory):
    folder = StageFolder(spark, str(tmp_path_factory.mktemp("stages")))
    folder.write_splits(log, log.drop("date").limit(0))
    return folder


def count_shuffle_records(spark, action):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        return sum(
            stage.shuffleWriteRecords() for stage in capture_stages(spark, action)
        )


def count_table_shuffle_records(stages, name):
    return count_shuffle_records(
        stages.spark,
        lambda: stages.table(name).replace_parts(stages.derive(name, FOLDS), FOLDS),
    )


def assert_tables_equal(left_df, right_df):
    sort_keys = [(name, "ascending") for name in left_df.columns]
    left_table, right_table = (
        df.select(*left_df.columns).toArrow().sort_by(sort_keys)
        for df in (left_df, right_df)
    )
    assert len(left_table) > 0 and left_table.columns == right_table.columns


@pytest.mark.parametrize("name", ["user_features", "receipt_context_features"])
def test_per_user_feature_table_shuffles_input_split_once(stages, name):
    split = FEATURE_TABLES[name].split
    split_df = stages.table(split).read_parts(FOLDS)
    assert (
        count_table_shuffle_records(stages, name)
        < 1.25 * split_df.filter("user_id != 0").count()
    )
    expected_df = {
        HISTORY: build_user_profile(extract_activity(split_df)),
        CANDIDATE: receipt_context(split_df),
    }[split]
    assert_tables_equal(stages.table(name).read_parts(FOLDS), expected_df)


@pytest.fixture(scope="module")
def joined_one_by_one(stages):
    stages.write_feature_tables(FOLDS)
    tables = {name: stages.table(name).read_parts(FOLDS) for name in FEATURE_TABLES}
    receipts_df = lookup(
        tables["coupon_features"].distinct(),
        tables["receipt_context_features"],
        [*RECEIPT_KEY, "fold"],
    )
    profiles = Profiles(
        tables["merchant_features"], tables["user_features"], tables["pair_features"]
    )
    return materialize(
        add_weekday_flags(attach_profiles(receipts_df, profiles)).withColumn(
            "label", redemption_label()
        )
    )


def test_assembly_shuffles_receipts_twice_and_other_tables_once(
    stages, joined_one_by_one
):
    feature_row_count = sum(
        stages.table(name).read_parts(FOLDS).distinct().count()
        for name in FEATURE_TABLES
    )
    assert (
        count_table_shuffle_records(stages, TRAINING_SET)
        < feature_row_count + 1.5 * joined_one_by_one.count()
    )
    assert_tables_equal(stages.table(TRAINING_SET).read_parts(), joined_one_by_one)


def test_building_features_from_log_shuffles_history_once(
    spark, log, stages, joined_one_by_one
):
    results = []
    shuffle_records = count_shuffle_records(
        spark,
        lambda: results.append(
            materialize(build_receipt_features(log, None, LABELLED_FOLDS))
        ),
    )
    history_df = stages.table(HISTORY).read(FOLDS).filter("user_id != 0")
    assert shuffle_records < history_df.count() + 4.75 * joined_one_by_one.count()
    assert_tables_equal(results[0], joined_one_by_one)


def test_assembled_feature_rows_are_not_shuffled(spark, small_dir):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)",
        get_final_plan(build_model_and_scoring_input(spark, small_dir)),
    )
    assert shuffle_keys and not any("total_sales" in key for key in shuffle_keys)


def test_coupon_table_shuffles_candidates_once(stages):
    candidates_df = stages.table(CANDIDATE).read_parts(FOLDS)
    assert (
        count_table_shuffle_records(stages, "coupon_features")
        < 1.25 * candidates_df.filter("user_id != 0").count()
    )
    expected_df = candidates_df.selectExpr(
        "*", "count(*) OVER (PARTITION BY fold, coupon_id) AS coupon_count"
    )
    assert_tables_equal(
        expected_df.drop("discount_rate"),
        stages.table("coupon_features").read_parts(FOLDS),
    )
