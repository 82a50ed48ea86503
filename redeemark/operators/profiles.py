"""History profiles of merchants, users and user-merchant pairs.

All three are aggregated from :func:`extract_activity`. Every key in the input gets a row, even if it has no purchases
or coupon receipts. Some counts are null instead of 0, because stored models were trained that way and route nulls
down a separate branch.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemark.functions.outcomes import (
    has_coupon,
    is_purchase,
    is_redemption,
    redemption_delay,
)
from redeemark.operators.folds import fold_key
from redeemark.operators.tallies import (
    COPIES,
    count_where,
    filter_without_pushdown,
    mean_of,
    median_of,
    count_copies,
)
from redeemark.schemas import MERCHANT_TABLE, PAIR_TABLE, USER_TABLE

# Sentinel value that point-of-sale systems record when the distance is unknown.
UNKNOWN_DISTANCE = -1


class Profiles(NamedTuple):
    """The merchant, user and user-merchant profile tables."""

    merchants: DataFrame
    users: DataFrame
    pairs: DataFrame

    @classmethod
    def of(cls, activity: DataFrame) -> Profiles:
        """Build all three profiles from :func:`extract_activity` rows."""
        return cls(
            build_merchant_profile(activity),
            build_user_profile(activity),
            build_pair_profile(activity),
        )


def known_distance() -> Column:
    """Return the row's distance, or null if it is unknown."""
    return F.nullif(F.col("distance"), F.lit(UNKNOWN_DISTANCE))


def extract_activity(history: DataFrame) -> DataFrame:
    """Derive the profile input columns and ``copies`` from typed log rows, which may be pre-aggregated."""
    return history.select(
        "user_id",
        "merchant_id",
        *fold_key(history),
        is_purchase().alias("bought"),
        has_coupon().alias("with_coupon"),
        F.when(is_redemption(), known_distance()).alias("redeemed_distance"),
        redemption_delay().alias("delay"),
        COPIES if COPIES in history.columns else F.lit(1).cast("bigint").alias(COPIES),
    )


def build_history_profiles(history: DataFrame) -> Profiles:
    """Build all three profiles. Within one query plan, they share the scan and first shuffle of ``history``."""
    return Profiles.of(count_copies(extract_activity(history)))


def build_merchant_profile(activity: DataFrame) -> DataFrame:
    """Aggregate each merchant's sales, coupons issued and redeemed, and redemption distances."""
    fold_cols = fold_key(activity)
    bought = F.col("bought")
    with_coupon = F.col("with_coupon")
    counts = {
        "total_sales": _count_or_null(bought),
        "sales_use_coupon": count_where(bought & with_coupon),
        "total_coupon": count_where(with_coupon),
    }
    sums = [count.alias(name) for name, count in counts.items()]
    if not activity.isStreaming:
        # An aggregation with a median sorts its input, so pre-aggregate to one row per distance.
        # Streaming queries skip this step because they allow only one aggregation.
        activity = activity.groupBy("merchant_id", *fold_cols, "redeemed_distance").agg(
            F.sum(COPIES).alias(COPIES), *sums
        )
        sums = [F.sum(name).alias(name) for name in counts]
    totals = activity.groupBy("merchant_id", *fold_cols).agg(
        *sums, *_distance_statistics("merchant")
    )
    rates = {
        "merchant_coupon_transfer_rate": F.try_divide(
            "sales_use_coupon", "total_coupon"
        ),
        "coupon_rate": F.try_divide("sales_use_coupon", "total_sales"),
    }
    return totals.withColumns(rates).select(*fold_cols, *MERCHANT_TABLE)


def build_user_profile(activity: DataFrame, partitioned: bool = False) -> DataFrame:
    """Aggregate each user's purchases, coupon use, travel distance and delay from receipt to redemption.

    Set ``partitioned`` if the input is already partitioned by a non-null ``user_id``, to preserve that partitioning.
    """
    fold_cols = fold_key(activity)
    keys = ["user_id", *fold_cols]
    bought = F.col("bought")
    with_coupon = F.col("with_coupon")
    delay = F.col("delay")
    totals = activity.groupBy(*keys).agg(
        F.count_distinct(F.when(bought, F.col("merchant_id"))).alias("count_merchant"),
        count_where(bought & with_coupon).alias("buy_use_coupon"),
        count_where(bought).alias("buy_total"),
        count_where(with_coupon).alias("coupon_received"),
        mean_of(delay).alias("avg_user_date_datereceived_gap"),
        F.min(delay).alias("min_user_date_datereceived_gap"),
        F.max(delay).alias("max_user_date_datereceived_gap"),
    )
    # Run the more expensive median aggregation on redemptions only. Both sides of the join end up co-partitioned.
    redemptions = filter_without_pushdown(
        activity, F.col("redeemed_distance").isNotNull()
    )
    distances = redemptions.groupBy(*keys).agg(*_distance_statistics("user"))
    rates = {
        "buy_use_coupon_rate": F.try_divide("buy_use_coupon", "buy_total"),
        "user_coupon_transfer_rate": F.try_divide("buy_use_coupon", "coupon_received"),
    }
    # Every user in ``distances`` is also in ``totals``, so both join types give the same rows. A left join would add
    # a null filter to one side and prevent shuffle reuse. Partitioned input already has that filter, and a full join
    # would discard its output partitioning.
    return (
        totals.join(distances, keys, "left" if partitioned else "full")
        .withColumns(rates)
        .select(*fold_cols, *USER_TABLE)
    )


def build_pair_profile(activity: DataFrame) -> DataFrame:
    """Aggregate activity per user-merchant pair. Here, any purchase with a coupon receipt date is a redemption."""
    fold_cols = fold_key(activity)
    bought = F.col("bought")
    with_coupon = F.col("with_coupon")
    purchases = _count_or_null(bought)
    receipts = _count_or_null(with_coupon)
    interactions = F.sum(COPIES)
    redemptions = count_where(F.col("delay").isNotNull())
    non_coupon_purchases = count_where(bought & ~with_coupon)
    totals = activity.groupBy("user_id", "merchant_id", *fold_cols).agg(
        purchases.alias("user_merchant_buy_total"),
        receipts.alias("user_merchant_received"),
        redemptions.alias("user_merchant_buy_use_coupon"),
        interactions.alias("user_merchant_any"),
        non_coupon_purchases.alias("user_merchant_buy_common"),
        (redemptions / receipts).alias("user_merchant_coupon_transfer_rate"),
        (redemptions / purchases).alias("user_merchant_coupon_buy_rate"),
        (purchases / interactions).alias("user_merchant_rate"),
        (non_coupon_purchases / purchases).alias("user_merchant_common_buy_rate"),
    )
    return totals.select(*fold_cols, *PAIR_TABLE)


def _count_or_null(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col(COPIES)))


def _distance_statistics(prefix: str) -> list[Column]:
    distance = F.col("redeemed_distance")
    agg_funcs = {"min": F.min, "max": F.max, "mean": mean_of, "median": median_of}
    return [
        agg_func(distance).alias(f"{prefix}_{name}_distance")
        for name, agg_func in agg_funcs.items()
    ]
