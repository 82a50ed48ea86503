"""Shared training helpers for the time-based holdout split and for saving models with their metrics."""

from __future__ import annotations

from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.models.boosting import FitResult
from redeemark.models.settings import BoostSettings
from redeemark.models.store import ModelStore
from redeemark.operators.folds import FIRST_FOLD, SECOND_FOLD
from redeemark.plans.features.inputs import load_or_build_model_input
from redeemark.schemas import DOUBLE, INT
from redeemark.sources.literals import create_literal_df
from redeemark.sources.tables import PartitionedTable
from redeemark.sources.workspace import materialize

AUC_COLUMNS = {"train_auc": DOUBLE, "valid_auc": DOUBLE}
LEARNING_CURVE_COLUMNS = {"round_no": INT, **AUC_COLUMNS, "train_auc_error": DOUBLE}


class HoldoutSplit(NamedTuple):
    """A time-based split that uses the earlier labelled fold for training and the later one for validation."""

    train: DataFrame
    valid: DataFrame

    def is_measurable(self) -> bool:
        """Return whether AUC is defined for both folds, which requires both classes in each."""
        return has_both_classes(self.train) and has_both_classes(self.valid)


def load_holdout_split(spark: SparkSession, data_dir: str) -> HoldoutSplit:
    """Materialize the model input once and split it into the training and validation folds."""
    df = materialize(load_or_build_model_input(spark, data_dir))
    return HoldoutSplit(
        *(df.filter(F.col("fold") == fold.number) for fold in (FIRST_FOLD, SECOND_FOLD))
    )


def has_both_classes(df: DataFrame) -> bool:
    """Return whether ``df`` contains both positive and negative labels."""
    return bool(df.agg(F.min("label") < F.max("label")).first()[0])


def save_model_and_metrics(
    spark: SparkSession,
    fit: FitResult,
    settings: BoostSettings,
    model_dir: str,
    **metadata: str,
) -> ModelStore:
    """Save the model and its settings as a new version, and write its per-round AUC under the same version number."""
    store = ModelStore(spark, model_dir)
    version = store.save(fit.model, {**asdict(settings), **metadata})
    curve_df = create_literal_df(spark, LEARNING_CURVE_COLUMNS, fit.curve).coalesce(1)
    PartitionedTable(spark, f"{model_dir}/auc_by_round", LEARNING_CURVE_COLUMNS).write(
        curve_df, version
    )
    return store
