"""Features derived from the coupon and its receipt date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemark.functions import discounts
from redeemark.functions.days import LOG_END, day_of_week, days_since
from redeemark.operators.folds import fold_key
from redeemark.operators.joins import lookup, stack
from redeemark.operators.tallies import COPIES, count_copies, expand_copies
from redeemark.operators.users import UserGroup, split_users_by_skew
from redeemark.schemas import COUPON_TABLE


def decode_discounts(candidates: DataFrame) -> DataFrame:
    """Replace the discount string with the fraction of the price paid, and add the threshold discount fields."""
    raw_discount = F.col("discount_rate")
    return candidates.withColumns(
        {
            "discount_man": discounts.minimum_spend(raw_discount),
            "discount_jian": discounts.saving(raw_discount),
            "is_man_jian": discounts.threshold_flag(raw_discount),
            "discount_rate": discounts.price_share(raw_discount),
        }
    )


def add_calendar_fields(candidates: DataFrame, anchor: date = LOG_END) -> DataFrame:
    """Add the receipt's day of week, day of month and signed offset in days from ``anchor``."""
    day = F.col("date_received")
    return candidates.withColumns(
        {
            "day_of_week": day_of_week(day),
            "day_of_month": F.dayofmonth(day),
            "days_distance": days_since(day, anchor),
        }
    )


def add_coupon_count(candidates: DataFrame) -> DataFrame:
    """Add the number of times each coupon was issued. A window function would send a hot coupon to a single task."""
    keys = ["coupon_id", *fold_key(candidates)]
    counts = count_copies(candidates, keys).withColumnRenamed(COPIES, "coupon_count")

    def join_counts(group: UserGroup) -> DataFrame:
        df = candidates.filter(group.members)
        # Only skewed users can have enough duplicate rows to mask join skew, so only their rows are pre-aggregated.
        return (
            lookup(df, counts, keys)
            if group.is_gathered
            else expand_copies(lookup(count_copies(df), counts, keys))
        )

    return stack(map(join_counts, split_users_by_skew(candidates)))


def coupon_table(candidates: DataFrame, anchor: date = LOG_END) -> DataFrame:
    """Return the decoded discount, calendar fields and coupon count for each candidate, keeping duplicates."""
    features = add_calendar_fields(
        decode_discounts(add_coupon_count(candidates)), anchor
    )
    return features.select(*fold_key(candidates), *COUPON_TABLE)
