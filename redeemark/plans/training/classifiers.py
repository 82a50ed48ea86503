"""Gradient-boosted trees with logistic loss, trained on the first labelled fold and validated on the second."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from redeemark import schemas
from redeemark.models.boosting import (
    FitResult,
    boost,
    fit_model,
    prior_model,
    training_data,
)
from redeemark.models.dump import parse_tree_nodes
from redeemark.models.scoring import probability, raw_score
from redeemark.models.settings import QUICK_CLASSIFIER, TRIAL_CLASSIFIER, BoostSettings
from redeemark.parallel import run_concurrently
from redeemark.plans.training.runs import (
    AUC_COLUMNS,
    HoldoutSplit,
    load_holdout_split,
    save_model_and_metrics,
)
from redeemark.schemas import DOUBLE, FLAG, INT, MODEL_INPUTS, TEXT
from redeemark.sources.literals import create_literal_df
from redeemark.sources.tables import publish_version
from redeemark.sources.workspace import new_temp_path

# Hyperparameter grid: trial name -> (max_depth, learning_rate).
TUNING_GRID = {
    "shallow_slow": (3, 0.1),
    "shallow_fast": (3, 0.3),
    "deep_slow": (5, 0.1),
    "deep_fast": (5, 0.3),
}


def _get_inputs_excluding(features: Collection[str]) -> tuple[str, ...]:
    return tuple(name for name in MODEL_INPUTS if name not in features)


INPUT_VARIANTS = {
    "all": MODEL_INPUTS,
    "with_gaps": (*MODEL_INPUTS, *schemas.GAP_FEATURES),
    "no_merchant": _get_inputs_excluding(schemas.MERCHANT_FEATURES),
    "no_user": _get_inputs_excluding(schemas.USER_FEATURES),
    "no_pair": _get_inputs_excluding(schemas.PAIR_FEATURES),
    "no_context": _get_inputs_excluding(schemas.CONTEXT_FEATURES),
}


def train_boosted_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostSettings = QUICK_CLASSIFIER,
) -> DataFrame:
    """Train and save the classifier and its node table, and return redemption probabilities for the validation fold."""
    split = load_holdout_split(spark, data_dir)
    out_dir = out_dir or new_temp_path(spark, "model")
    store = save_model_and_metrics(
        spark,
        fit_model(split.train, settings, split.valid, out_dir=out_dir),
        settings,
        out_dir,
    )
    publish_version(parse_tree_nodes(store.trees()), f"{out_dir}/model_nodes")
    return split.valid.select(
        "user_id", "label", probability(raw_score(store.load())).alias("probability")
    )


def tune_boosted_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostSettings = TRIAL_CLASSIFIER,
) -> DataFrame:
    """Grid-search tree depth and learning rate, and save the model with the best validation AUC."""
    out_dir = out_dir or new_temp_path(spark, "tuning")
    trials = {
        name: replace(settings, max_depth=depth, learning_rate=rate)
        for name, (depth, rate) in TUNING_GRID.items()
    }
    fits = fit_trials(load_holdout_split(spark, data_dir), trials, out_dir)
    best_trial = max(
        fits, key=lambda name: fits[name].curve[-1].valid_auc, default=None
    )
    if best_trial:
        save_model_and_metrics(
            spark, fits[best_trial], trials[best_trial], out_dir, setting=best_trial
        )
    columns = {
        "setting": TEXT,
        "max_depth": INT,
        "learning_rate": DOUBLE,
        **AUC_COLUMNS,
        "is_best": FLAG,
    }
    report_rows = [
        (name, *TUNING_GRID[name], *_get_final_auc(fit), name == best_trial)
        for name, fit in fits.items()
    ]
    return create_literal_df(spark, columns, report_rows)


def run_feature_group_ablation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: BoostSettings = TRIAL_CLASSIFIER,
) -> DataFrame:
    """Retrain without each feature group, and with the receipt gap features, to compare AUC and detect overfitting."""
    trials = {
        name: replace(settings, inputs=inputs)
        for name, inputs in INPUT_VARIANTS.items()
    }
    fits = fit_trials(
        load_holdout_split(spark, data_dir),
        trials,
        out_dir or new_temp_path(spark, "ablation"),
    )
    report_rows = [
        (name, len(fit.model.inputs), *_get_final_auc(fit))
        for name, fit in fits.items()
    ]
    return create_literal_df(
        spark, {"variant": TEXT, "input_count": INT, **AUC_COLUMNS}, report_rows
    )


def fit_trials(
    split: HoldoutSplit, trials: Mapping[str, BoostSettings], out_dir: str
) -> dict[str, FitResult]:
    """Fit all trials concurrently on a shared binned dataset, and save each trial's validation scores.

    Returns an empty dict without training if either fold is missing a class.
    """
    if not split.is_measurable():
        return {}
    input_cols = list(
        dict.fromkeys(name for trial in trials.values() for name in trial.inputs)
    )
    max_bins = max(trial.value_bins for trial in trials.values())
    with training_data(
        split.train, split.valid, input_cols, max_bins, prior_model(split.train)
    ) as binned_data:
        tasks = (partial(boost, binned_data, trial) for trial in trials.values())
        fits = dict(zip(trials, run_concurrently(split.train.sparkSession, tasks)))
    scores = split.valid.select(
        "user_id",
        "label",
        *(raw_score(fit.model).alias(name) for name, fit in fits.items()),
    )
    publish_version(
        scores.unpivot(["user_id", "label"], list(fits), "trial", "score"),
        f"{out_dir}/validation_scores",
    )
    return fits


def _get_final_auc(fit: FitResult) -> tuple[float, float]:
    return fit.curve[-1].train_auc, fit.curve[-1].valid_auc
