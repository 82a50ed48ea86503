"""Audits of how fold splitting and deduplication affect the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.functions.outcomes import binary_label, has_coupon
from redeemark.operators.assembly import training_rows
from redeemark.operators.folds import (
    FOLDS,
    LABELLED_FOLDS,
    Fold,
    get_fold_numbers,
    get_receipts_in_windows,
)
from redeemark.operators.joins import fill_missing_keys, lookup
from redeemark.operators.tallies import COPIES, count_where, count_copies
from redeemark.plans.features.inputs import (
    candidates,
    build_candidate_features,
    history,
)
from redeemark.schemas import MODEL_INPUTS, RECEIPT_KEY
from redeemark.sources.logs import read_raw_table

_HISTORY_KEYS = {
    "user": ["user_id"],
    "merchant": ["merchant_id"],
    "pair": ["user_id", "merchant_id"],
    "coupon": ["coupon_id"],
}


def history_leak_audit(
    spark: SparkSession, data_dir: str, folds: Sequence[Fold] = FOLDS
) -> DataFrame:
    """Report per merchant how excluding coupons redeemed after the history window inflates redemption rates."""
    coupon_log = read_raw_table(spark, data_dir, "offline_log").filter(has_coupon())
    receipts = get_receipts_in_windows(
        coupon_log, {fold.number: fold.history for fold in folds}
    )
    history_end = F.coalesce(
        *(F.when(F.col("fold") == fold.number, fold.history.last) for fold in folds)
    )
    counts = receipts.groupBy("fold", "merchant_id").agg(
        F.count("*").alias("received"),
        F.count_if(F.col("date") <= history_end).alias("redeemed"),
        F.count_if(F.col("date") > history_end).alias("left_out"),
    )
    return counts.withColumns(
        {
            "known_rate": F.col("redeemed") / F.col("received"),
            "leaky_rate": F.try_divide(
                "redeemed", F.col("received") - F.col("left_out")
            ),
        }
    )


def cold_start_coverage(
    spark: SparkSession, data_dir: str, folds: Sequence[Fold] = FOLDS
) -> DataFrame:
    """Count the candidates that lack a profile because their user, merchant, pair or coupon has no history."""
    id_cols = ["user_id", "merchant_id", "coupon_id", "fold"]
    history_ids = history(spark, data_dir, folds).select(*id_cols).distinct()
    candidate_counts = count_copies(candidates(spark, data_dir, folds), id_cols)
    for entity, keys in _HISTORY_KEYS.items():
        history_counts = history_ids.groupBy(*keys, "fold").agg(
            F.count("*").alias(f"{entity}_history")
        )
        candidate_counts = lookup(candidate_counts, history_counts, [*keys, "fold"])

    is_unseen = {
        entity: F.col(f"{entity}_history").isNull() for entity in _HISTORY_KEYS
    }
    is_unseen |= {
        "coupon": is_unseen["coupon"] & has_coupon(),
        "both": is_unseen["user"] & is_unseen["merchant"],
    }
    unseen_counts = (
        count_where(condition).alias(f"unseen_{entity}")
        for entity, condition in is_unseen.items()
    )
    report = candidate_counts.groupBy("fold").agg(
        F.sum(COPIES).alias("candidates"), *unseen_counts
    )
    return fill_missing_keys(report, "fold", get_fold_numbers(folds)).fillna(0)


def duplicate_audit(
    spark: SparkSession, data_dir: str, folds: Sequence[Fold] = LABELLED_FOLDS
) -> DataFrame:
    """Report how many receipts each deduplication step removes, and how often identical inputs have conflicting labels."""
    key_counts = count_copies(
        candidates(spark, data_dir, folds), ["fold", *RECEIPT_KEY]
    )
    candidate_stats = key_counts.groupBy("fold").agg(
        F.sum(COPIES).alias("candidate_rows"), F.count("*").alias("receipt_keys")
    )

    training_df = training_rows(build_candidate_features(spark, data_dir, folds))
    input_counts = (
        count_copies(training_df.withColumn("label", binary_label(F.col("label"))))
        .groupBy("fold", *MODEL_INPUTS)
        .agg(
            F.sum(COPIES).alias("training_rows"),
            F.count("*").alias("model_rows"),
            (F.min("label") < F.max("label")).alias("conflicting"),
        )
    )
    training_stats = input_counts.groupBy("fold").agg(
        F.sum("training_rows").alias("training_rows"),
        F.sum("model_rows").alias("model_rows"),
        F.count("*").alias("distinct_inputs"),
        F.count_if("conflicting").alias("conflicting_inputs"),
    )
    return fill_missing_keys(
        candidate_stats.join(training_stats, "fold"), "fold", get_fold_numbers(folds)
    ).fillna(0)
