"""Row-level steps: type casting, date window filters, discounts, calendar features and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.functions import days, discounts, outcomes
from redeemark.functions.fields import read_day
from redeemark.operators.folds import FIRST_FOLD, LABELLED_FOLDS, Fold
from redeemark.plans.features.inputs import candidates, history
from redeemark.schemas import RECEIPT_KEY
from redeemark.sources.logs import offline_log, read_raw_table


def history_window(
    spark: SparkSession, data_dir: str, fold: Fold = FIRST_FOLD
) -> DataFrame:
    """Return the purchases and never-redeemed coupon receipts in a fold's history window."""
    return history(spark, data_dir, [fold]).drop("fold")


def candidate_window(
    spark: SparkSession, data_dir: str, fold: Fold = FIRST_FOLD
) -> DataFrame:
    """Return the rows whose receipt date falls in a fold's candidate window."""
    return candidates(spark, data_dir, [fold]).drop("fold")


def row_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add one flag column per event type to the offline log."""
    return offline_log(spark, data_dir).withColumns(
        {
            f"in_{event_type}": predicate()
            for event_type, predicate in outcomes.EVENT_FILTERS.items()
        }
    )


def parse_compact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offline log row's two raw date strings alongside the parsed dates."""
    raw_df = read_raw_table(spark, data_dir, "offline_log").select(
        "user_id", "date_received", "date"
    )
    return raw_df.withColumns(
        {
            "received_on": read_day(F.col("date_received")),
            "bought_on": read_day(F.col("date")),
        }
    )


def discount_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of the price paid after each candidate's discount."""
    return _select_candidate_columns(
        spark, data_dir, discount_rate=discounts.price_share(F.col("discount_rate"))
    )


def discount_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's minimum spend."""
    return _select_candidate_columns(
        spark, data_dir, discount_man=discounts.minimum_spend(F.col("discount_rate"))
    )


def discount_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's fixed discount amount."""
    return _select_candidate_columns(
        spark, data_dir, discount_jian=discounts.saving(F.col("discount_rate"))
    )


def discount_is_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each candidate's discount requires a minimum spend."""
    return _select_candidate_columns(
        spark, data_dir, is_man_jian=discounts.threshold_flag(F.col("discount_rate"))
    )


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the week of each candidate's receipt date."""
    return _select_candidate_columns(spark, data_dir, day_of_week=_weekday())


def day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the month of each candidate's receipt date."""
    return _select_candidate_columns(
        spark, data_dir, day_of_month=F.dayofmonth("date_received")
    )


def days_from_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed number of days from the end of the offline log to each candidate's receipt date."""
    return _select_candidate_columns(
        spark, data_dir, days_distance=days.days_since(F.col("date_received"))
    )


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each candidate was received on a weekend."""
    return _select_candidate_columns(
        spark, data_dir, is_weekend=days.weekend_flag(_weekday())
    )


def weekday_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each candidate's day of the week."""
    return _select_candidate_columns(spark, data_dir, **days.weekday_flags(_weekday()))


def redemption_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days from receipt to purchase for offline log rows that have both dates."""
    purchases_df = offline_log(spark, data_dir).filter(outcomes.is_dated_purchase())
    return purchases_df.select(*RECEIPT_KEY, outcomes.redemption_delay().alias("delay"))


def redemption_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each candidate in the labelled folds as redeemed on time (1), late (-1) or never (0)."""
    candidates_df = candidates(spark, data_dir, LABELLED_FOLDS)
    return candidates_df.select(
        "fold", *RECEIPT_KEY, outcomes.redemption_label().alias("label")
    )


def binary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binary training target for each labelled candidate."""
    return redemption_label(spark, data_dir).withColumn(
        "label", outcomes.binary_label(F.col("label"))
    )


def _weekday() -> Column:
    return days.day_of_week(F.col("date_received"))


def _select_candidate_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return (
        candidates(spark, data_dir)
        .withColumns(columns)
        .select("fold", *RECEIPT_KEY, *columns)
    )
