"""Joins, unions and projections that assemble the training and scoring sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redeemark.operators.assembly import ZERO_FILL_COLUMNS, training_rows
from redeemark.operators.context import receipt_context, find_repeated_receipts
from redeemark.operators.folds import LABELLED_FOLDS
from redeemark.operators.joins import lookup
from redeemark.operators.profiles import (
    extract_activity,
    build_merchant_profile,
    build_pair_profile,
    build_user_profile,
)
from redeemark.operators.tallies import count_copies, expand_copies
from redeemark.plans.features.inputs import (
    candidates,
    build_candidate_features,
    history,
    build_model_input,
)
from redeemark.schemas import MODEL_INPUTS, RECEIPT_KEY


def join_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join candidates to the first and last receipt dates of their user-coupon pair; nulls for a single receipt."""
    return _join_candidates(
        spark,
        data_dir,
        find_repeated_receipts(candidates(spark, data_dir)),
        "user_id",
        "coupon_id",
    )


def attach_merchant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join candidates to merchant profiles; merchants with no history get nulls."""
    return _join_candidates(
        spark,
        data_dir,
        build_merchant_profile(extract_activity(history(spark, data_dir))),
        "merchant_id",
    )


def attach_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join candidates to user profiles; users with no history get nulls."""
    return _join_candidates(
        spark,
        data_dir,
        build_user_profile(extract_activity(history(spark, data_dir))),
        "user_id",
    )


def attach_pair_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join candidates to user-merchant profiles; pairs with no history get nulls."""
    return _join_candidates(
        spark,
        data_dir,
        build_pair_profile(extract_activity(history(spark, data_dir))),
        "user_id",
        "merchant_id",
    )


def attach_receipt_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join candidates to their receipt context features."""
    return _join_candidates(
        spark, data_dir, receipt_context(candidates(spark, data_dir)), *RECEIPT_KEY
    )


def fill_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join candidates to user-merchant profiles and fill nulls in the three counts that models default to 0."""
    return attach_pair_profile(spark, data_dir).fillna(0, ZERO_FILL_COLUMNS)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each fold's candidates, treating nulls as equal."""
    return candidates(spark, data_dir).distinct()


def union_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training sets of the labelled folds, keeping duplicates across folds."""
    return training_rows(
        build_candidate_features(spark, data_dir, LABELLED_FOLDS)
    ).drop("fold")


def project_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the label and the 52 model features from the training set, excluding IDs and receipt gaps."""
    return build_model_input(spark, data_dir).select("label", *MODEL_INPUTS)


def _join_candidates(
    spark: SparkSession, data_dir: str, lookup_df: DataFrame, *join_keys: str
) -> DataFrame:
    receipt_counts_df = count_copies(
        candidates(spark, data_dir), ["fold", *RECEIPT_KEY, "merchant_id"]
    )
    return expand_copies(lookup(receipt_counts_df, lookup_df, [*join_keys, "fold"]))
