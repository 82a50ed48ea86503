"""Gradient-boosted trees with pairwise loss, trained to rank redeemed receipts above unredeemed ones."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from redeemark.functions.outcomes import redeemed_in_time
from redeemark.models.boosting import best_round, fit_model
from redeemark.models.scoring import raw_score
from redeemark.models.settings import EARLY_STOPPING, RANKER, REFIT, BoostSettings
from redeemark.models.store import load_stored_model
from redeemark.operators.assembly import model_rows, rows_to_score
from redeemark.operators.feed import with_reported_date
from redeemark.plans.features.inputs import (
    build_scoring_input,
    load_or_build_model_input,
)
from redeemark.plans.features.stages import SCORING_SET, TRAINING_SET, StageFolder
from redeemark.plans.ranking.predictions import export_results, predict
from redeemark.plans.training.runs import (
    LEARNING_CURVE_COLUMNS,
    load_holdout_split,
    save_model_and_metrics,
)
from redeemark.schemas import FLAG, RECEIPT_KEY
from redeemark.sources.literals import create_literal_df
from redeemark.sources.logs import offline_feed, read_shop_logs
from redeemark.sources.workspace import new_temp_path, materialize


def train_ranker(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    rounds: int = RANKER.rounds,
    learning_rate: float = RANKER.learning_rate,
) -> DataFrame:
    """Run :func:`fit_redemption_ranker` with production settings, optionally overriding rounds and learning rate."""
    settings = replace(RANKER, rounds=rounds, learning_rate=learning_rate)
    return fit_redemption_ranker(spark, data_dir, model_dir, settings)


def fit_redemption_ranker(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostSettings = RANKER,
) -> DataFrame:
    """Fit the ranker on both labelled folds, save it, and return the training scores from the reloaded model.

    ``data_dir`` contains the logs or an assembled training set. Reuse ``out_dir`` to resume an interrupted run.
    """
    df = materialize(load_or_build_model_input(spark, data_dir))
    out_dir = out_dir or new_temp_path(spark, "model")
    store = save_model_and_metrics(
        spark, fit_model(df, settings, out_dir=out_dir), settings, out_dir
    )
    return df.select("fold", "user_id", "label", raw_score(store.load()).alias("score"))


def train_and_rank(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostSettings = RANKER,
) -> DataFrame:
    """Run the full pipeline: build any incomplete stage tables, train a new ranker, and export the ranking."""
    stages = StageFolder.as_found(spark, out_dir or new_temp_path(spark, "run"))
    stages.write_all(*read_shop_logs(spark, data_dir))
    train_df = materialize(model_rows(stages.table(TRAINING_SET).read_parts()))
    store = save_model_and_metrics(
        spark, fit_model(train_df, settings, out_dir=stages.path), settings, stages.path
    )
    ranking = predict(rows_to_score(stages.table(SCORING_SET).read()), store.load())
    return export_results(ranking, store.trees(), stages.path)


def train_with_early_stopping(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostSettings = EARLY_STOPPING,
) -> DataFrame:
    """Train on the first fold until the AUC on the second stops improving, and save the model from the best round."""
    split = load_holdout_split(spark, data_dir)
    report_rows = []
    out_dir = out_dir or new_temp_path(spark, "model")
    if split.is_measurable():
        fit = fit_model(split.train, settings, split.valid, out_dir=out_dir)
        save_model_and_metrics(spark, fit, settings, out_dir)
        best_round_no = best_round(fit.curve)
        report_rows = [
            (*metrics, metrics.round_no == best_round_no) for metrics in fit.curve
        ]
    return create_literal_df(
        spark, {**LEARNING_CURVE_COLUMNS, "is_best": FLAG}, report_rows
    ).drop("train_auc_error")


def refit_with_new_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    settings: BoostSettings = REFIT,
) -> DataFrame:
    """Continue boosting the stored model on the scoring month's point-of-sale outcomes, and save a new version."""
    old_model = load_stored_model(spark, data_dir, model_dir)
    outcomes_df = with_reported_date(
        build_scoring_input(spark, data_dir), offline_feed(spark, data_dir)
    )
    df = materialize(
        outcomes_df.withColumn("label", redeemed_in_time().cast("int")).drop("date")
    )
    fit = fit_model(df, settings, start=old_model)
    new_model = save_model_and_metrics(
        spark, fit, settings, out_dir or model_dir or new_temp_path(spark, "model")
    ).load()
    return df.select(
        *RECEIPT_KEY,
        "label",
        raw_score(old_model).alias("old_score"),
        raw_score(new_model).alias("new_score"),
    )
