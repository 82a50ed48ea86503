"""Backtest historical redemption rates as ranking baselines that any model should outperform."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.functions.days import DateRange
from redeemark.functions.outcomes import has_coupon, is_purchase, redeemed_in_time
from redeemark.operators.auc import exact_auc
from redeemark.operators.folds import FIRST_FOLD, Fold, candidate_rows, get_history_rows
from redeemark.operators.joins import lookup
from redeemark.operators.tallies import COPIES, count_where, count_copies
from redeemark.schemas import DAY, INT, TEXT
from redeemark.sources.literals import create_literal_df
from redeemark.sources.logs import read_raw_table

WEEKLY_CUTOFFS = tuple(
    FIRST_FOLD.candidates.first + timedelta(weeks=week) for week in range(5)
)
HISTORY_DAYS, FOLLOWING_DAYS = 104, 30

# Each baseline scores a receipt by the historical redemption rate of its key, or -1 if the key has no history.
BASELINES = {
    "merchant": ["merchant_id"],
    "user": ["user_id"],
    "pair": ["user_id", "merchant_id"],
}
NO_HISTORY = -1.0


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well historical redemption rates rank the next month's receipts at each weekly cutoff."""
    return run_backtest(read_raw_table(spark, data_dir, "offline_log"))


def run_backtest(log: DataFrame, cutoffs: Sequence[date] = WEEKLY_CUTOFFS) -> DataFrame:
    """Compute coverage and exact AUC per baseline and cutoff, with one scan for history and one for receipts."""
    folds = [
        _make_fold_at_cutoff(number, cutoff) for number, cutoff in enumerate(cutoffs)
    ]
    receipts = log.filter(has_coupon())
    pair_keys = ["user_id", "merchant_id", "fold"]
    history = count_copies(
        get_history_rows(receipts, folds).select(
            *pair_keys, is_purchase().alias("redeemed")
        )
    )
    scored = (
        candidate_rows(receipts, None, folds)
        .groupBy(*pair_keys)
        .agg(
            F.count_if(redeemed_in_time()).alias("positives"),
            F.count_if(~redeemed_in_time()).alias("negatives"),
        )
    )
    for name, keys in BASELINES.items():
        rates = history.groupBy(*keys, "fold").agg(
            (count_where(F.col("redeemed")) / F.sum(COPIES)).alias(name)
        )
        scored = lookup(scored, rates, [*keys, "fold"])

    row_count = F.col("positives") + F.col("negatives")
    scores = scored.unpivot(
        ["fold", "positives", "negatives"], list(BASELINES), "baseline", "rate"
    ).withColumns(
        {
            "score": F.coalesce("rate", F.lit(NO_HISTORY)),
            "covered": F.when(F.col("rate").isNotNull(), row_count),
        }
    )
    results = exact_auc(scores, ["fold", "baseline"], also_sum=["covered"])
    report_keys = [
        (number, cutoff, name)
        for number, cutoff in enumerate(cutoffs)
        for name in BASELINES
    ]
    report = create_literal_df(
        log.sparkSession, {"fold": INT, "cutoff": DAY, "baseline": TEXT}, report_keys
    )
    report = report.join(results, ["fold", "baseline"], "left").withColumn(
        "candidates", row_count
    )
    count_cols = ["candidates", "positives", "covered"]
    return report.select("cutoff", "baseline", *count_cols, "auc").fillna(0, count_cols)


def _make_fold_at_cutoff(number: int, cutoff: date) -> Fold:
    history = DateRange(
        cutoff - timedelta(days=HISTORY_DAYS), cutoff - timedelta(days=1)
    )
    return Fold(
        number, history, DateRange(cutoff, cutoff + timedelta(days=FOLLOWING_DAYS))
    )
