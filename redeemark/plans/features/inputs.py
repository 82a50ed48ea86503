"""Build model inputs from a data folder in a single query plan, without writing stage files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.functions.outcomes import binary_label
from redeemark.operators.assembly import (
    Transform,
    build_receipt_features,
    model_rows,
    rows_to_score,
)
from redeemark.operators.folds import (
    FOLDS,
    LABELLED_FOLDS,
    SCORING_FOLD,
    Fold,
    candidate_rows,
    get_fold_numbers,
    get_history_rows,
)
from redeemark.operators.matrix import input_array
from redeemark.plans.features import stages
from redeemark.schemas import INT, MODEL_INPUTS, SCORING_SET, TEXT, from_struct_type
from redeemark.sources import files
from redeemark.sources.literals import create_literal_df
from redeemark.sources.logs import read_raw_table
from redeemark.sources.tables import PartitionedTable, publish_version
from redeemark.sources.workspace import new_temp_path


def history(
    spark: SparkSession, data_dir: str, folds: Sequence[Fold] = FOLDS
) -> DataFrame:
    """Read the typed history rows of each fold."""
    return get_history_rows(read_raw_table(spark, data_dir, "offline_log"), folds)


def candidates(
    spark: SparkSession, data_dir: str, folds: Sequence[Fold] = FOLDS
) -> DataFrame:
    """Read the typed candidate rows of each fold."""
    return candidate_rows(*_read_logs_for_folds(spark, data_dir, folds), folds)


def build_candidate_features(
    spark: SparkSession,
    data_dir: str,
    folds: Sequence[Fold] = FOLDS,
    user_transform: Transform | None = None,
) -> DataFrame:
    """Build each fold's distinct candidates with their IDs, dates, features and label, applying ``user_transform``."""
    return build_receipt_features(
        *_read_logs_for_folds(spark, data_dir, folds), folds, per_user=user_transform
    )


def build_model_input(
    spark: SparkSession, data_dir: str, folds: Sequence[Fold] = LABELLED_FOLDS
) -> DataFrame:
    """Build the training input: the union of the folds, with binary labels and deduplicated within each fold."""
    return build_candidate_features(spark, data_dir, folds, model_rows)


def build_scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring input: the deduplicated rows of the scoring set."""
    return build_candidate_features(spark, data_dir, [SCORING_FOLD], rows_to_score)


def load_or_build_model_input(spark: SparkSession, folder: str) -> DataFrame:
    """Load the training input from a stage folder's assembled set, or build it from a data folder's logs."""
    stored = _load_assembled_set(spark, folder, stages.TRAINING_SET)
    return build_model_input(spark, folder) if stored is None else model_rows(stored)


def load_or_build_scoring_input(spark: SparkSession, folder: str) -> DataFrame:
    """Load the scoring input from a stage folder's assembled set, or build it from a data folder's logs."""
    stored = _load_assembled_set(spark, folder, stages.SCORING_SET)
    return (
        build_scoring_input(spark, folder) if stored is None else rows_to_score(stored)
    )


def build_model_and_scoring_input(
    spark: SparkSession, data_dir: str, folds: Sequence[Fold] = FOLDS
) -> DataFrame:
    """Build the rows of :func:`build_model_input` and :func:`build_scoring_input` in a single query plan.

    Scoring rows have a null label.
    """
    is_labelled = F.col("fold").isin(
        [fold.number for fold in folds if fold.is_labelled]
    )
    # Null out the columns that a fold's own set lacks, so that all folds can be deduplicated in one pass.
    masked_cols = {
        "label": F.when(is_labelled, binary_label(F.col("label"))),
        "coupon_id": F.when(~is_labelled, F.col("coupon_id")),
        "date_received": F.when(~is_labelled, F.col("date_received")),
    }

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.withColumns(masked_cols)
            .selectExpr("fold", "label", *SCORING_SET)
            .distinct()
        )

    return build_candidate_features(spark, data_dir, folds, deduplicate)


def feature_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export training and scoring rows as one matrix partitioned by fold, with a shared input order and nulls kept."""
    out_dir = out_dir or new_temp_path(spark, "vectors")
    inputs = build_model_and_scoring_input(spark, data_dir)
    vectors = inputs.select(
        "fold", "user_id", "label", input_array(MODEL_INPUTS).alias("features")
    )

    matrix = PartitionedTable(
        spark,
        f"{out_dir}/feature_vectors",
        from_struct_type(vectors.drop("fold").schema),
        "fold",
    )
    matrix.write_parts(vectors, get_fold_numbers(FOLDS))
    feature_names = create_literal_df(
        spark, {"place": INT, "feature": TEXT}, enumerate(MODEL_INPUTS)
    )
    publish_version(feature_names.coalesce(1), f"{out_dir}/feature_names")
    return matrix.read_parts()


def _load_assembled_set(
    spark: SparkSession, folder: str, set_name: str
) -> DataFrame | None:
    """Load all folds of a set. Return None if the folder has no sets or also has an offline log, which may be newer."""
    if not files.exists(spark, f"{folder}/sets") or files.find(
        spark, f"{folder}/offline_log.*"
    ):
        return None
    stage_folder = stages.StageFolder.as_found(spark, folder)
    return stage_folder.table(set_name).read_parts(stage_folder.set_folds()[set_name])


def _read_logs_for_folds(
    spark: SparkSession, data_dir: str, folds: Sequence[Fold]
) -> tuple[DataFrame, DataFrame | None]:
    """Read the offline log, and the scoring log only if a fold needs it, so training works without a scoring log."""
    scoring = (
        None
        if all(fold.is_labelled for fold in folds)
        else read_raw_table(spark, data_dir, "scoring_log")
    )
    return read_raw_table(spark, data_dir, "offline_log"), scoring
