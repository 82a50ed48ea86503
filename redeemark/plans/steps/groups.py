"""Compute individual groups of history and context features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redeemark.operators.context import receipt_context
from redeemark.operators.coupons import add_coupon_count
from redeemark.operators.profiles import (
    extract_activity,
    build_merchant_profile,
    build_pair_profile,
    build_user_profile,
)
from redeemark.plans.features.inputs import candidates, history
from redeemark.schemas import (
    CONTEXT_FEATURES,
    MERCHANT_FEATURES,
    PAIR_FEATURES,
    RECEIPT_KEY,
    USER_FEATURES,
    Columns,
)

_USER_COUNTS = ("buy_use_coupon", "buy_total", "coupon_received")


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user-merchant pairs in each fold's history. Every pair gets a profile."""
    return history(spark, data_dir).select("fold", "user_id", "merchant_id").distinct()


def merchant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales, coupon sales and issued coupons per merchant."""
    return _select_merchant_features(
        spark, data_dir, "total_sales", "sales_use_coupon", "total_coupon"
    )


def merchant_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return redeemer distance statistics per merchant."""
    return _select_merchant_features(
        spark, data_dir, *_filter_by_suffix("_distance", MERCHANT_FEATURES)
    )


def merchant_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's ratios of redemptions to issued coupons and to sales."""
    return _select_merchant_features(
        spark, data_dir, *_filter_by_suffix("_rate", MERCHANT_FEATURES)
    )


def user_distinct_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct merchants each user purchased from."""
    return _select_user_features(spark, data_dir, "count_merchant")


def user_distance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distance statistics for each user's redemptions."""
    return _select_user_features(
        spark, data_dir, *_filter_by_suffix("_distance", USER_FEATURES)
    )


def user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redemptions, purchases and receipts per user."""
    return _select_user_features(spark, data_dir, *_USER_COUNTS)


def user_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipt-to-purchase delay statistics per user."""
    return _select_user_features(
        spark, data_dir, *_filter_by_suffix("_gap", USER_FEATURES)
    )


def user_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ratios of redemptions to purchases and to receipts."""
    return _select_user_features(
        spark, data_dir, *_filter_by_suffix("_rate", USER_FEATURES)
    )


def join_profile_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and distance statistics per user. Distances are null for users with no redemptions."""
    return _select_user_features(
        spark, data_dir, *_USER_COUNTS, *_filter_by_suffix("_distance", USER_FEATURES)
    )


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five interaction counts for each user-merchant pair."""
    return build_pair_profile(extract_activity(history(spark, data_dir))).drop(
        *_filter_by_suffix("_rate", PAIR_FEATURES)
    )


def pair_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four interaction rates for each user-merchant pair."""
    pair_profile_df = build_pair_profile(extract_activity(history(spark, data_dir)))
    return pair_profile_df.select(
        "fold", "user_id", "merchant_id", *_filter_by_suffix("_rate", PAIR_FEATURES)
    )


def user_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each receipt, count the user's receipts in the candidate window."""
    return _select_context_features(
        spark, data_dir, "this_month_user_receive_all_coupon_count"
    )


def user_coupon_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each receipt, count the user's receipts of the same coupon in the candidate window."""
    return _select_context_features(
        spark, data_dir, "this_month_user_receive_same_coupon_count"
    )


def user_day_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each receipt, count the user's receipts on the same date."""
    return _select_context_features(
        spark, data_dir, "this_day_user_receive_all_coupon_count"
    )


def user_coupon_day_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each receipt, count the user's receipts of the same coupon on the same date."""
    return _select_context_features(
        spark, data_dir, "this_day_user_receive_same_coupon_count"
    )


def join_context_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt's context counts at all four aggregation levels."""
    return _select_context_features(
        spark, data_dir, *_filter_by_suffix("_count", CONTEXT_FEATURES)
    )


def first_receipt_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each receipt is the user's first of that coupon; -1 if it is the only one."""
    return _select_context_features(
        spark, data_dir, "this_month_user_receive_same_coupon_firstone"
    )


def last_receipt_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each receipt is the user's last of that coupon; -1 if it is the only one."""
    return _select_context_features(
        spark, data_dir, "this_month_user_receive_same_coupon_lastone"
    )


def day_gap_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each receipt, return the days since the user's previous distinct receipt date for that coupon; -1 if none."""
    return _select_context_features(spark, data_dir, "day_gap_before")


def day_gap_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each receipt, return the days until the user's next distinct receipt date for that coupon; -1 if none."""
    return _select_context_features(spark, data_dir, "day_gap_after")


def coupon_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each candidate, count how many times its coupon was issued across all users."""
    return add_coupon_count(candidates(spark, data_dir)).select(
        "fold", *RECEIPT_KEY, "coupon_count"
    )


def _filter_by_suffix(suffix: str, columns: Columns) -> list[str]:
    return [name for name in columns if name.endswith(suffix)]


def _select_merchant_features(
    spark: SparkSession, data_dir: str, *features: str
) -> DataFrame:
    return build_merchant_profile(extract_activity(history(spark, data_dir))).select(
        "fold", "merchant_id", *features
    )


def _select_user_features(
    spark: SparkSession, data_dir: str, *features: str
) -> DataFrame:
    return build_user_profile(extract_activity(history(spark, data_dir))).select(
        "fold", "user_id", *features
    )


def _select_context_features(
    spark: SparkSession, data_dir: str, *features: str
) -> DataFrame:
    return receipt_context(candidates(spark, data_dir)).select(
        "fold", *RECEIPT_KEY, *features
    )
