"""Tests for the query plan properties needed to scale to a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from redeemark.catalog import jobs
from redeemark.operators.assembly import build_receipt_features
from redeemark.operators.folds import LABELLED_FOLDS
from redeemark.operators.neighbours import closest_merchants
from redeemark.operators.ordering import top_n_per_group
from redeemark.plans.campaigns.suggestions import suggest_merchants
from redeemark.plans.estimates.sketches import build_user_sketches
from redeemark.plans.features.inputs import candidates, build_model_input
from redeemark.plans.steps.groups import merchant_counts
from redeemark.sources.workspace import materialize
from tests.plans import configured, get_final_plan, capture_stages

# Make Spark plan queries on small tables as it would on very large ones.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}


def test_date_filters_are_pushed_down_to_scan(spark, small_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 500}):
        plan = get_final_plan(candidates(spark, small_dir, LABELLED_FOLDS))
    assert (
        "GreaterThanOrEqual(date_received,20160414), LessThanOrEqual(date_received,20160615)"
        in plan
    )


def test_unused_columns_are_pruned(spark, small_dir):
    (columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", get_final_plan(merchant_counts(spark, small_dir))
    )
    assert "user_id" not in columns and "discount_rate" not in columns


def test_model_input_uses_two_scans_and_no_python_udf_or_broadcast(spark, small_dir):
    with configured(spark, LARGE_SCALE_SETTINGS):
        plan = get_final_plan(build_model_input(spark, small_dir))
    assert plan.count("FileScan") == 2
    assert "Python" not in plan and "Broadcast" not in plan


def test_hot_user_and_merchant_keys_trigger_skew_joins(spark):
    def hash_bucket(seed, num_buckets):
        return F.pmod(F.xxhash64(F.lit(seed), "id"), num_buckets)

    is_hot = F.col("id") % 3 == 0
    day = F.date_add(F.lit("2016-03-01"), hash_bucket(1, 100).cast("int"))
    log_df = spark.range(120_000).select(
        F.when(is_hot, 0).otherwise(hash_bucket(2, 20_000)).alias("user_id"),
        F.when(is_hot, 0).otherwise(hash_bucket(3, 2_000)).alias("merchant_id"),
        F.col("id").alias("coupon_id"),
        F.lit("20:5").alias("discount_rate"),
        hash_bucket(4, 11).cast("int").alias("distance"),
        F.when(is_hot, F.lit("2016-05-01").cast("date"))
        .otherwise(day)
        .alias("date_received"),
        F.when(hash_bucket(5, 4) == 0, day).alias("date"),
    )
    with configured(spark, LARGE_SCALE_SETTINGS):
        plan = get_final_plan(
            build_receipt_features(materialize(log_df), None, LABELLED_FOLDS)
        )
    # The joins on (user, day), (user, merchant), user and merchant are skewed. The receipt join has no hot key.
    assert plan.count("Join(skew=true)") == 4


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    plan = get_final_plan(top_n_per_group(df, ["group"], [F.asc("id")], 3))
    assert re.search(r"Exchange[\s\S]*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    ("search", "cards", "percent"),
    [(closest_merchants, 24, 50), (suggest_merchants, 2, 97)],
)
def test_shuffle_and_output_rows_grow_subquadratically_with_merchants_per_user(
    spark, search, cards, percent
):
    def measure_max_stage_records(num_merchants):
        all_visits_df = spark.range(cards * num_merchants).selectExpr(
            f"id % {cards} AS user_id", f"id DIV {cards} AS merchant_id"
        )
        visits_df = all_visits_df.filter(F.pmod(F.xxhash64("*"), 100) < percent)
        stages = capture_stages(spark, lambda: search(visits_df, 5).collect())
        return max(
            max(stage.shuffleWriteRecords(), stage.outputRecords()) for stage in stages
        )

    assert measure_max_stage_records(600) < 2.5 * measure_max_stage_records(300)


def test_sketches_preserve_scan_parallelism(spark):
    users_df = spark.range(0, 6000, numPartitions=600).selectExpr(
        "id % 5000 AS user_id"
    )
    estimate_df = build_user_sketches(users_df).select(
        "rows", F.theta_sketch_estimate("users")
    )
    assert (
        max(stage.numTasks() for stage in capture_stages(spark, estimate_df.collect))
        == 600
    )
    assert estimate_df.collect() == [(6000, 5000)]


@pytest.mark.parametrize(
    "name",
    [
        *(
            "point_in_time_user_features",
            "point_in_time_merchant_features",
            "online_activity_before_receipt",
        ),
        *(
            "merchant_daily_activity",
            "rolling_backtest",
            "cold_start_coverage",
            "similar_merchants",
            "score_lift",
        ),
    ],
)
def test_job_requires_no_cross_join_broadcast_or_single_partition(
    spark, small_dir, name
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_final_plan(jobs()[name](spark, small_dir))
    assert not re.search("Cartesian|Broadcast|SinglePartition", plan)
