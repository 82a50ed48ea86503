"""Individual write steps for stage tables and results. Each returns the data as read back from disk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.models.dump import count_splits_by_feature
from redeemark.models.store import load_tree_dumps
from redeemark.operators.folds import LABELLED_FOLDS
from redeemark.plans.features.exchange import scan_split_files
from redeemark.plans.features.stages import StageFolder
from redeemark.plans.features.tables import store_feature_table
from redeemark.plans.ranking.predictions import (
    export_ranking,
    export_split_counts,
    predict_with_stored_model,
)
from redeemark.sources.formats import CSV
from redeemark.sources.workspace import new_temp_path


def sink_stage_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each fold's coupon features as CSV with a header."""
    return store_feature_table(
        StageFolder.at(spark, out_dir, CSV), data_dir, "coupon_features"
    )


def sink_if_absent(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write merchant features for the labelled folds, then for all folds, which adds only the missing scoring fold."""
    training_stages = StageFolder.at(spark, out_dir, folds=LABELLED_FOLDS)
    store_feature_table(training_stages, data_dir, "merchant_features")
    return store_feature_table(
        StageFolder(spark, training_stages.path), data_dir, "merchant_features"
    )


def count_split_rows(spark: SparkSession, split_dir: str) -> DataFrame:
    """Count the rows of each split CSV in a directory, parsing the role and fold from the filename."""
    return (
        scan_split_files(spark, split_dir)
        .groupBy("role", "fold")
        .agg(F.count("*").alias("row_count"))
    )


def sink_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the sorted predictions as headerless CSV, either as part files or as a single file."""
    return export_ranking(
        predict_with_stored_model(spark, data_dir),
        out_dir or new_temp_path(spark, "ranking"),
        single_file,
    )


def sink_prediction_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sorted predictions to a single CSV file and read it back with line numbers."""
    return sink_predictions(spark, data_dir, out_dir, single_file=True)


def sink_feature_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the stored model's split counts to a single CSV file."""
    return export_split_counts(
        count_splits_by_feature(load_tree_dumps(spark, data_dir)),
        out_dir or new_temp_path(spark, "ranking"),
    )
