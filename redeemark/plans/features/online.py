"""Features from the online log, whose users overlap with those of the offline log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.functions.outcomes import has_coupon, is_click, is_online_purchase
from redeemark.operators.folds import get_history_rows
from redeemark.operators.joins import stack
from redeemark.operators.timelines import (
    lagged_window,
    aggregate_daily_totals,
    trailing_sum,
)
from redeemark.plans.features.inputs import candidates
from redeemark.sources.logs import online_log, read_raw_table


def online_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each user's online activity in each fold's history window."""
    return build_online_profile(
        get_history_rows(read_raw_table(spark, data_dir, "online_log"))
    )


def online_activity_before_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each candidate user's recent online activity before the receipt date."""
    return compute_recent_online_activity(
        candidates(spark, data_dir), online_log(spark, data_dir)
    )


def build_online_profile(history: DataFrame) -> DataFrame:
    """Aggregate online clicks, purchases, coupons and distinct merchants per fold and user."""
    totals = history.groupBy("fold", "user_id").agg(
        F.count("*").alias("online_rows"),
        F.count_if(is_click()).alias("online_clicks"),
        F.count_if(is_online_purchase()).alias("online_purchases"),
        F.count_if(has_coupon()).alias("online_coupons"),
        F.count_if(is_online_purchase() & has_coupon()).alias(
            "online_coupon_purchases"
        ),
        F.count_distinct(F.when(is_online_purchase(), F.col("merchant_id"))).alias(
            "online_merchants"
        ),
    )
    return totals.withColumns(
        {
            "online_coupon_buy_rate": F.try_divide(
                "online_coupon_purchases", "online_purchases"
            ),
            "online_transfer_rate": F.try_divide(
                "online_coupon_purchases", "online_coupons"
            ),
        }
    )


def compute_recent_online_activity(
    receipts: DataFrame, online_events: DataFrame
) -> DataFrame:
    """Compute the clicks, purchases and last visit strictly before each receipt date, per fold and user."""
    user_keys = ["user_id"]
    visits = online_events.filter(
        (is_click() | is_online_purchase()) & F.col("date").isNotNull()
    ).withColumns(
        {
            "day": F.col("date"),
            "clicks": is_click().cast("int"),
            "purchases": is_online_purchase().cast("int"),
        }
    )
    # Visits have a null fold, so they stay separate from each fold's receipt rows in the same time series.
    events = stack(
        [
            visits,
            receipts.select("fold", *user_keys, F.col("date_received").alias("day")),
        ]
    )
    daily = aggregate_daily_totals(
        events,
        [*user_keys, "fold"],
        ["clicks", "purchases"],
        F.min("merchant_id").alias("merchant_id"),
    )
    visit = F.when(F.col("fold").isNull(), F.struct("day", "merchant_id"))
    features = daily.withColumns(
        {
            "clicks_7d": trailing_sum("clicks", user_keys, 1, 7),
            "purchases_30d": trailing_sum("purchases", user_keys, 1, 30),
            "last_visit": F.max(visit).over(lagged_window(user_keys, 1)),
        }
    )
    return features.filter(F.col("fold").isNotNull()).select(
        "fold",
        *user_keys,
        F.col("day").alias("date_received"),
        "clicks_7d",
        "purchases_30d",
        F.datediff("day", "last_visit.day").alias("days_since_online"),
        F.col("last_visit.merchant_id").alias("last_online_merchant_id"),
    )
