"""Approximate distinct counts, quantiles and heavy hitters, computed from per-task sketches."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redeemark.functions.days import format_month
from redeemark.functions.outcomes import is_dated_receipt
from redeemark.operators.joins import stack
from redeemark.operators.matrix import input_name, unpivot_inputs
from redeemark.operators.ordering import top_n_per_group
from redeemark.plans.features.inputs import build_model_input
from redeemark.schemas import MODEL_INPUTS
from redeemark.sources.logs import LOG_NAMES, offline_log, read_raw_table
from redeemark.sources.tables import publish_version
from redeemark.sources.workspace import new_temp_path

# A theta sketch keeps the 2^14 smallest hashes. It is exact up to that many users, and then has a 0.8% standard error.
SKETCH_BITS = 14

# Merge sketches in groups of this many tasks first, so that no reducer receives a sketch from every scan task.
TASKS_PER_MERGE = 512

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

KEY_COLUMNS = {"user": "user_id", "merchant": "merchant_id", "coupon": "coupon_id"}


def approx_merchant_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each merchant's distinct coupon recipients, per month and overall, from stored monthly sketches."""
    receipts = offline_log(spark, data_dir).filter(is_dated_receipt())
    with_month = receipts.withColumn("period", format_month(F.col("date_received")))
    monthly = build_user_sketches(
        with_month, "merchant_id", "period"
    ).withColumnRenamed("rows", "receipts")
    published = publish_version(
        monthly,
        f"{out_dir or new_temp_path(spark, 'estimates')}/merchant_reach_sketches",
    )
    periods = published.withColumn("period", F.explode(F.array("period", F.lit("all"))))
    return periods.groupBy("merchant_id", "period").agg(
        F.sum("receipts").alias("receipts"),
        F.theta_sketch_estimate(F.theta_union_agg("users", SKETCH_BITS)).alias(
            "approx_users"
        ),
    )


def approx_log_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap of each pair of logs without shuffling user IDs, to check if a join is worthwhile."""
    sketches = stack(
        build_user_sketches(read_raw_table(spark, data_dir, name)).withColumnRenamed(
            "users", name
        )
        for name in LOG_NAMES
    )

    def estimate_overlap(left: str, right: str) -> Column:
        users_a = F.theta_sketch_estimate(left)
        users_b = F.theta_sketch_estimate(right)
        return F.struct(
            F.lit(left).alias("table_a"),
            F.lit(right).alias("table_b"),
            users_a.alias("users_a"),
            users_b.alias("users_b"),
            F.theta_sketch_estimate(F.theta_union(left, right, SKETCH_BITS)).alias(
                "users_either"
            ),
            F.least(
                F.theta_sketch_estimate(F.theta_intersection(left, right)),
                users_a,
                users_b,
            ).alias("users_both"),
        )

    pivoted = sketches.agg(*(F.max(name).alias(name) for name in LOG_NAMES))
    return pivoted.select(
        F.inline(
            F.array(
                *(
                    estimate_overlap(*pair)
                    for pair in combinations(sorted(LOG_NAMES), 2)
                )
            )
        )
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, bins: int = 32
) -> DataFrame:
    """Estimate the cut points that divide each model input into equal-frequency bins."""
    values = unpivot_inputs(build_model_input(spark, data_dir), MODEL_INPUTS).filter(
        F.col("value").isNotNull()
    )
    quantiles = values.groupBy("place").agg(
        F.count("*").alias("value_count"),
        F.percentile_approx(
            "value", [cut / bins for cut in range(1, bins)], QUANTILE_ACCURACY
        ).alias("cuts"),
    )
    cuts = quantiles.select("*", F.posexplode("cuts").alias("index", "cut_value"))
    return cuts.select(
        input_name(MODEL_INPUTS),
        (F.col("index") + 1).alias("cut_no"),
        "value_count",
        "cut_value",
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the users, merchants and coupons with at least ``share`` of the offline log's rows, such as shared cards."""
    return find_heavy_hitters(read_raw_table(spark, data_dir, "offline_log"), share)


def find_heavy_hitters(log: DataFrame, share: float) -> DataFrame:
    """Find the keys that account for at least ``share`` of the rows, in two scans and without shuffling the log.

    The first scan selects at most ``2 / share`` candidates per key type, and the second counts them. Each batch emits
    the keys that make up at least ``share / 2`` of it. A heavy hitter has over half of its rows in such batches.
    """

    def find_frequent_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, column in KEY_COLUMNS.items():
                keys, counts = batch[column].drop_null().value_counts().flatten()
                key_counts = pa.record_batch(
                    {"kind": pa.repeat(kind, len(keys)), "key": keys, "rows": counts}
                )
                yield key_counts.filter(counts.to_numpy() >= share / 2 * len(batch))

    batch_counts = log.select(*KEY_COLUMNS.values()).mapInArrow(
        find_frequent_keys, "kind string, key long, rows long"
    )
    merged_counts = batch_counts.groupBy("kind", "key").agg(F.sum("rows").alias("rows"))
    candidate_keys = top_n_per_group(
        merged_counts, ["kind"], [F.desc("rows")], math.ceil(2 / share)
    ).collect()
    candidate_cols = (
        F.when(
            F.col(column).isin([row.key for row in candidate_keys if row.kind == kind]),
            F.col(column),
        )
        for kind, column in KEY_COLUMNS.items()
    )
    keys = (
        log.select(*candidate_cols)
        .toDF(*KEY_COLUMNS)
        .unpivot([], list(KEY_COLUMNS), "key_kind", "key_id")
    )
    counts = keys.groupBy("key_kind", "key_id").agg(F.count("*").alias("approx_rows"))
    counts = counts.withColumn(
        "total_rows", F.sum("approx_rows").over(Window.partitionBy("key_kind"))
    )
    return counts.filter(
        F.col("key_id").isNotNull()
        & (F.col("approx_rows") / F.col("total_rows") >= share)
    )


def build_user_sketches(log: DataFrame, *keys: str) -> DataFrame:
    """Count each group's ``rows`` and sketch its ``users``, using a fully parallel scan and a two-level merge."""
    grouped = log.withColumn(
        "bundle", F.floor(F.spark_partition_id() / TASKS_PER_MERGE)
    ).groupBy(*keys, "bundle")
    partials = grouped.agg(
        F.count("*").alias("rows"),
        F.theta_sketch_agg("user_id", SKETCH_BITS).alias("users"),
    )
    return partials.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.theta_union_agg("users", SKETCH_BITS).alias("users"),
    )
