"""Training, scoring and sorting steps that turn the assembled datasets into a ranking."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from redeemark.models.boosting import fit_model
from redeemark.models.dump import count_splits_by_feature
from redeemark.models.scoring import raw_score
from redeemark.models.settings import RANKER, BoostSettings
from redeemark.models.store import ModelStore, load_stored_model, load_tree_dumps
from redeemark.plans.features.inputs import (
    build_model_input,
    build_scoring_input,
    load_or_build_model_input,
)
from redeemark.plans.ranking.predictions import (
    sort_for_export,
    predict_with_stored_model,
)
from redeemark.plans.training.runs import (
    LEARNING_CURVE_COLUMNS,
    load_holdout_split,
    save_model_and_metrics,
)
from redeemark.schemas import MODEL_INPUTS, RECEIPT_KEY
from redeemark.sources.literals import create_literal_df
from redeemark.sources.workspace import new_temp_path, materialize

# MLlib trees reject NaN. This sentinel is below every valid feature value, so splits can still isolate missing values.
MISSING_MARKER = -2_000_000_000


def assemble_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each training row's MLlib feature vector, filling nulls with a sentinel, and return it as an array."""
    filled_df = build_model_input(spark, data_dir).fillna(MISSING_MARKER, MODEL_INPUTS)
    vectors_df = VectorAssembler(
        inputCols=list(MODEL_INPUTS), outputCol="features"
    ).transform(filled_df)
    return vectors_df.select(
        "fold", "user_id", "label", vector_to_array("features").alias("features")
    )


def train_pairwise_ranker(
    spark: SparkSession, data_dir: str, settings: BoostSettings = RANKER
) -> DataFrame:
    """Fit the ranker on the first labelled fold and score the held-out second fold."""
    split = load_holdout_split(spark, data_dir)
    return split.valid.select(
        "user_id",
        "label",
        raw_score(fit_model(split.train, settings).model).alias("score"),
    )


def fit_redemption_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostSettings = RANKER,
) -> DataFrame:
    """Fit a model on both labelled folds with the configured loss, save it, and return the training AUC per round.

    The AUC is accurate to within ``train_auc_error``; scores are shuffled only if ``settings`` requests the exact
    AUC. Rerun with the same ``out_dir`` to resume an interrupted fit.
    """
    train_df = materialize(load_or_build_model_input(spark, data_dir))
    out_dir = out_dir or new_temp_path(spark, "model")
    fit_result = fit_model(train_df, settings, out_dir=out_dir)
    save_model_and_metrics(spark, fit_result, settings, out_dir)
    return create_literal_df(spark, LEARNING_CURVE_COLUMNS, fit_result.curve).drop(
        "valid_auc"
    )


def model_save_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the data directory's model to a model store, reload it, and score new receipts."""
    out_dir = out_dir or new_temp_path(spark, "model")
    ModelStore(spark, out_dir).save(load_stored_model(spark, data_dir))
    return score_candidates(spark, data_dir, out_dir)


def score_candidates(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the stored model's raw score for each new receipt."""
    score = raw_score(load_stored_model(spark, data_dir, model_dir))
    return build_scoring_input(spark, data_dir).select(
        *RECEIPT_KEY, score.alias("raw_score")
    )


def sort_predictions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the scaled predictions sorted by coupon and score."""
    return sort_for_export(predict_with_stored_model(spark, data_dir, model_dir))


def sort_feature_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the stored model's features sorted by descending split count."""
    return (
        count_splits_by_feature(load_tree_dumps(spark, data_dir, model_dir))
        .orderBy("rank_no")
        .drop("rank_no")
    )
