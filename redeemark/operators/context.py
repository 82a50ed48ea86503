"""Context features derived from the same user's other receipts in the candidate window.

Receipts are pre-aggregated by day, so every window partition and collected list holds at most one row per calendar
day, even for a shared card with a very large number of receipts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redeemark.functions.fields import date_to_int
from redeemark.operators.folds import fold_key
from redeemark.operators.joins import lookup
from redeemark.operators.tallies import COPIES, count_copies
from redeemark.schemas import CONTEXT_FEATURES, CONTEXT_TABLE, RECEIPT_KEY

# Sentinel for a flag or gap when the user has no other receipt of the coupon to compare with.
NO_OTHER_RECEIPT = -1


def receipt_context(candidates: DataFrame, join: Callable = lookup) -> DataFrame:
    """Compute receipt counts, first/last flags and gaps to adjacent receipt dates per user, coupon and day.

    ``candidates`` may be pre-aggregated counts. The features look ahead within the window, so a later receipt changes
    earlier rows.
    """
    fold_cols = fold_key(candidates)
    receipts = count_copies(candidates, [*RECEIPT_KEY, *fold_cols])
    user_day_keys = ["user_id", "date_received", *fold_cols]
    user_day_counts = count_copies(receipts, user_day_keys).select(
        *user_day_keys,
        F.col(COPIES).alias("this_day_user_receive_all_coupon_count"),
        F.sum(COPIES)
        .over(Window.partitionBy("user_id", *fold_cols))
        .alias("this_month_user_receive_all_coupon_count"),
    )
    return join(
        _build_same_coupon_context(receipts), user_day_counts, user_day_keys
    ).select(*fold_cols, *CONTEXT_TABLE)


def add_single_receipt_context(receipts: DataFrame) -> DataFrame:
    """Add default context features that treat each row as its user's only receipt."""
    defaults = {
        name: F.lit(1 if name.endswith("_count") else NO_OTHER_RECEIPT)
        for name in CONTEXT_FEATURES
    }
    return receipts.withColumns(
        {name: value.cast(CONTEXT_FEATURES[name]) for name, value in defaults.items()}
    )


def _build_same_coupon_context(receipts: DataFrame) -> DataFrame:
    date_window = Window.partitionBy(
        "user_id", "coupon_id", *fold_key(receipts)
    ).orderBy("date_received")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_gaps = receipts.withColumns(
        {
            "total": F.sum(COPIES).over(unbounded_window),
            "before": F.datediff(
                "date_received", F.lag("date_received").over(date_window)
            ),
            "after": F.datediff(
                F.lead("date_received").over(date_window), "date_received"
            ),
        }
    )

    def build_boundary_flag(gap_col: str) -> Column:
        return F.when(F.col("total") == 1, NO_OTHER_RECEIPT).otherwise(
            F.col(gap_col).isNull().cast("int")
        )

    return with_gaps.withColumns(
        {
            "this_month_user_receive_same_coupon_count": F.col("total"),
            "this_month_user_receive_same_coupon_firstone": build_boundary_flag(
                "before"
            ),
            "this_month_user_receive_same_coupon_lastone": build_boundary_flag("after"),
            "this_day_user_receive_same_coupon_count": F.col(COPIES),
            "day_gap_before": F.coalesce("before", F.lit(NO_OTHER_RECEIPT)),
            "day_gap_after": F.coalesce("after", F.lit(NO_OTHER_RECEIPT)),
        }
    )


def list_receipt_dates(candidates: DataFrame) -> DataFrame:
    """List receipt dates per user and coupon as ascending, colon-separated ``yyyyMMdd`` values, keeping duplicates."""
    keys = [*fold_key(candidates), "user_id", "coupon_id"]

    def repeat_date(entry: Column) -> Column:
        return F.repeat(
            F.concat(date_to_int(entry["date_received"]).cast("string"), F.lit(":")),
            entry[COPIES],
        )

    sorted_entries = F.sort_array(F.collect_list(F.struct("date_received", COPIES)))
    dates = F.rtrim(
        F.array_join(F.transform(sorted_entries, repeat_date), ""), F.lit(":")
    )
    daily_counts = count_copies(candidates, [*keys, "date_received"])
    return daily_counts.groupBy(*keys).agg(
        dates.alias("dates"), F.sum(COPIES).alias("receive_number")
    )


def find_repeated_receipts(candidates: DataFrame) -> DataFrame:
    """Return the first and last receipt date for each user and coupon with more than one receipt."""
    date_ranges = candidates.groupBy(*fold_key(candidates), "user_id", "coupon_id").agg(
        F.count("*").alias("receive_number"),
        F.min("date_received").alias("min_date_received"),
        F.max("date_received").alias("max_date_received"),
    )
    return date_ranges.filter(F.col("receive_number") > 1)
