"""Point-in-time history features as of each receipt date, avoiding the look-ahead leakage of the fixed folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redeemark.functions.outcomes import (
    HORIZON_DAYS,
    is_dated_receipt,
    is_purchase,
    redeemed_in_time,
)
from redeemark.operators.joins import lookup, stack
from redeemark.operators.profiles import known_distance
from redeemark.operators.tallies import COPIES, median_of
from redeemark.operators.timelines import (
    lagged_window,
    daily_window,
    aggregate_daily_totals,
    extract_shop_events,
    trailing_sum,
)
from redeemark.sources.logs import offline_log, scoring_log

# Matches the length of a training fold's history window.
LOOKBACK_DAYS = 104

_USER = ["user_id"]
_MERCHANT = ["merchant_id"]
_PAIR = ["user_id", "merchant_id"]


def point_in_time_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user and user-merchant history features from the days before each receipt."""
    return user_history_as_of(
        offline_log(spark, data_dir), scoring_log(spark, data_dir)
    )


def point_in_time_merchant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's rolling profile for every day it issues coupons, using only outcomes known by then."""
    return merchant_history_as_of(
        offline_log(spark, data_dir), scoring_log(spark, data_dir)
    )


def user_history_as_of(
    log: DataFrame, scoring: DataFrame, lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count activity over the previous ``lookback`` days for each user, merchant and receipt date in either log."""
    count_cols = ["receipts", "purchases", "redemptions"]
    events = _build_events_with_receipt_flags(log, scoring)

    last_purchase = F.max(F.when(F.col("purchases") > 0, F.col("day"))).over(
        lagged_window(_USER, 1)
    )
    users = aggregate_daily_totals(events, _USER, [*count_cols, "asked"]).select(
        *_USER,
        "day",
        "asked",
        *(
            trailing_sum(name, _USER, 1, lookback).alias(f"user_{name}")
            for name in count_cols
        ),
        F.datediff("day", last_purchase).alias("days_since_purchase"),
    )
    pairs = aggregate_daily_totals(events, _PAIR, ["purchases", "asked"])
    pairs = pairs.withColumn(
        "pair_purchases", trailing_sum("purchases", _PAIR, 1, lookback)
    )

    return lookup(
        _filter_receipt_days(pairs), _filter_receipt_days(users), [*_USER, "day"]
    ).select(
        *_PAIR,
        F.col("day").alias("date_received"),
        *(f"user_{name}" for name in count_cols),
        "pair_purchases",
        "days_since_purchase",
    )


def merchant_history_as_of(
    log: DataFrame, scoring: DataFrame, lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute matured redemption rate, buyer count and median distance per merchant and receipt date in either log."""
    events = _build_events_with_receipt_flags(log, scoring).withColumns(
        {
            "in_time": F.col("receipts") * redeemed_in_time().cast("int"),
            "distance": F.when(F.col("redemptions") > 0, known_distance()),
        }
    )
    measures = ["asked", "receipts", "in_time", "buyers_change"]
    by_distance = aggregate_daily_totals(
        stack([events, _compute_buyer_deltas(log, lookback)]),
        [*_MERCHANT, "distance"],
        [*measures, "redemptions"],
    )
    distance_count = F.when(
        F.col("distance").isNotNull(),
        F.struct("distance", F.col("redemptions").alias(COPIES)),
    )
    daily = aggregate_daily_totals(
        by_distance,
        _MERCHANT,
        measures,
        F.collect_list(distance_count).alias("distances"),
    )

    matured_bounds = (HORIZON_DAYS + 1, HORIZON_DAYS + lookback)
    profiles = daily.select(
        *_MERCHANT,
        F.col("day").alias("as_of"),
        "asked",
        trailing_sum("receipts", _MERCHANT, *matured_bounds).alias("matured_receipts"),
        trailing_sum("in_time", _MERCHANT, *matured_bounds).alias(
            "matured_redemptions"
        ),
        F.sum("buyers_change").over(lagged_window(_MERCHANT, 0)).alias("buyers"),
        F.flatten(
            F.collect_list("distances").over(
                daily_window(_MERCHANT).rangeBetween(-lookback, -1)
            )
        ).alias("distances"),
    )
    rate = F.try_divide("matured_redemptions", "matured_receipts").alias("matured_rate")
    profile_cols = [
        *_MERCHANT,
        "as_of",
        "matured_receipts",
        "matured_redemptions",
        rate,
        "buyers",
    ]
    distances = _filter_receipt_days(profiles).select("*", F.inline_outer("distances"))
    return distances.groupBy(*profile_cols).agg(
        median_of(F.col("distance")).alias("median_distance")
    )


def _build_events_with_receipt_flags(log: DataFrame, scoring: DataFrame) -> DataFrame:
    """Return the offline events with receipts from both logs flagged as ``asked``. Scoring rows add no event counts."""
    new_receipts = scoring.filter(is_dated_receipt())
    receipt_flags = new_receipts.select(
        *_PAIR, F.col("date_received").alias("day"), F.lit(1).alias("asked")
    )
    return stack(
        [extract_shop_events(log).withColumn("asked", F.col("receipts")), receipt_flags]
    )


def _filter_receipt_days(daily: DataFrame) -> DataFrame:
    return daily.filter(F.col("asked") > 0).drop("asked")


def _compute_buyer_deltas(log: DataFrame, lookback: int) -> DataFrame:
    """Return +1/-1 deltas whose running sum is a merchant's exact distinct buyer count over the lookback window.

    A purchase counts its user from the next day until it leaves the window or the user's next purchase supersedes it.
    """
    purchases = log.filter(is_purchase()).select(*_PAIR, "date").distinct()
    next_purchase = F.lead("date").over(Window.partitionBy(*_PAIR).orderBy("date"))
    intervals = purchases.withColumn(
        "until", F.least(next_purchase, F.date_add("date", lookback))
    )
    deltas = F.stack(
        F.lit(2), F.date_add("date", 1), F.lit(1), F.date_add("until", 1), F.lit(-1)
    )
    return intervals.select(*_MERCHANT, deltas.alias("day", "buyers_change"))
