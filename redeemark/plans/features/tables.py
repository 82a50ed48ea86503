"""Build and write individual stage tables directly from the logs, skipping folds that are already complete."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.operators.context import list_receipt_dates, find_repeated_receipts
from redeemark.operators.folds import FOLDS, Fold, get_fold_numbers
from redeemark.operators.joins import stack
from redeemark.plans.features.inputs import (
    candidates,
    build_candidate_features,
    history,
)
from redeemark.plans.features.stages import (
    CANDIDATE,
    FEATURE_TABLES,
    HISTORY,
    SCORING_SET,
    TRAINING_SET,
    StageFolder,
)
from redeemark.schemas import OFFLINE_LOG
from redeemark.sources.formats import CSV, FileFormat
from redeemark.sources.logs import read_shop_logs


def sliding_folds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: FileFormat = CSV,
    folds: Sequence[Fold] = FOLDS,
) -> DataFrame:
    """Split the logs into sliding-window folds and write each fold's history and candidates. Folds may overlap."""
    stages = StageFolder.at(spark, out_dir, file_format, folds)
    roles = stages.write_splits(*read_shop_logs(spark, data_dir))
    splits_df = stack(
        stages.table(role)
        .read_parts(get_fold_numbers(folds))
        .withColumn("role", F.lit(role))
        for role in roles
    )
    return splits_df.select("fold", "role", *OFFLINE_LOG)


def receipt_context_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build context features for each receipt from the user's other receipts in the same candidate window."""
    return store_feature_table(
        StageFolder.at(spark, out_dir), data_dir, "receipt_context_features"
    )


def coupon_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build discount, calendar and coupon issue count features for each candidate."""
    return store_feature_table(
        StageFolder.at(spark, out_dir), data_dir, "coupon_features"
    )


def user_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate purchases, coupon usage, distance and redemption delay per user over each fold's history."""
    return store_feature_table(
        StageFolder.at(spark, out_dir), data_dir, "user_features"
    )


def pair_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate interactions per user-merchant pair over each fold's history."""
    return store_feature_table(
        StageFolder.at(spark, out_dir), data_dir, "pair_features"
    )


def merchant_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate sales, coupon redemptions and redeemer distance per merchant over each fold's history."""
    return store_feature_table(
        StageFolder.at(spark, out_dir), data_dir, "merchant_features"
    )


def training_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: FileFormat = CSV,
) -> DataFrame:
    """Build the training set: deduplicated candidates from the labelled folds, with all features and the label."""
    return _build_assembled_set(spark, data_dir, out_dir, file_format, TRAINING_SET)


def scoring_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: FileFormat = CSV,
) -> DataFrame:
    """Build the scoring set: deduplicated receipts from the scoring log, with the same features as in training."""
    return _build_assembled_set(
        spark, data_dir, out_dir, file_format, SCORING_SET
    ).drop("fold")


def receipt_date_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all dates on which a user received a coupon within a candidate window."""
    return list_receipt_dates(candidates(spark, data_dir))


def repeat_receipt_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last receipt dates of user-coupon pairs that repeat within a candidate window."""
    return find_repeated_receipts(candidates(spark, data_dir))


def store_feature_table(
    stages: StageFolder, data_dir: str, table_name: str
) -> DataFrame:
    """Build the missing folds of a feature table without writing splits, then read the table back."""
    table_spec = FEATURE_TABLES[table_name]
    load_split = {HISTORY: history, CANDIDATE: candidates}[table_spec.split]

    def build_folds(fold_numbers: list[int]) -> DataFrame:
        return table_spec.derive(
            load_split(stages.spark, data_dir, stages.numbered(fold_numbers))
        )

    stages.complete({table_name: (get_fold_numbers(stages.folds), build_folds)})
    return stages.table(table_name).read_parts()


def _build_assembled_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    file_format: FileFormat,
    table_name: str,
) -> DataFrame:
    stages = StageFolder.at(spark, out_dir, file_format)

    def build_folds(fold_numbers: list[int]) -> DataFrame:
        return build_candidate_features(spark, data_dir, stages.numbered(fold_numbers))

    stages.complete({table_name: (stages.set_folds()[table_name], build_folds)})
    return stages.table(table_name).read_parts()
