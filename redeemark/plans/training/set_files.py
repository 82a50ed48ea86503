"""Train and score from assembled CSV datasets written by any tool. Neither job reads the raw logs."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.models.boosting import fit_model
from redeemark.models.settings import RANKER, BoostSettings
from redeemark.models.store import load_stored_model, load_tree_dumps
from redeemark.operators.assembly import model_rows, rows_to_score
from redeemark.operators.joins import stack
from redeemark.plans.ranking.predictions import export_results, predict
from redeemark.plans.training.runs import LEARNING_CURVE_COLUMNS, save_model_and_metrics
from redeemark.schemas import SCORING_SET, TRAINING_SET
from redeemark.sources import files
from redeemark.sources.csv_files import read_csv_table
from redeemark.sources.literals import create_literal_df
from redeemark.sources.workspace import new_temp_path, materialize


def fit_ranker_from_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    out_dir: str | None = None,
    settings: BoostSettings = RANKER,
) -> DataFrame:
    """Fit the ranker on CSV training sets, save it, and return the per-round training AUC.

    ``paths`` lists one file or directory per fold, or is a glob pattern whose matches are taken in name order.
    Rows are deduplicated within each fold, and row order doesn't affect the result.
    """
    fold_paths = files.find(spark, paths) if isinstance(paths, str) else paths
    if not fold_paths:
        raise FileNotFoundError(f"There is no training set at {paths}.")
    fold_dfs = (read_csv_table(spark, path, TRAINING_SET) for path in fold_paths)
    train_df = materialize(
        model_rows(
            stack(df.withColumn("fold", F.lit(i)) for i, df in enumerate(fold_dfs, 1))
        )
    )
    out_dir = out_dir or new_temp_path(spark, "model")
    fit = fit_model(train_df, settings, out_dir=out_dir)
    save_model_and_metrics(spark, fit, settings, out_dir)
    return create_literal_df(spark, LEARNING_CURVE_COLUMNS, fit.curve).drop("valid_auc")


def rank_scoring_file(
    spark: SparkSession,
    path: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the distinct rows of a CSV scoring set with a saved model, and export the ranking and its reports.

    If ``model_dir`` is omitted, the model is loaded from the ``model_trees`` table in the same directory as the file.
    """
    parent_dir = posixpath.dirname(path.rstrip("/")) or "."
    ranking = predict(
        rows_to_score(read_csv_table(spark, path, SCORING_SET)),
        load_stored_model(spark, parent_dir, model_dir),
    )
    return export_results(
        ranking,
        load_tree_dumps(spark, parent_dir, model_dir),
        out_dir or new_temp_path(spark, "ranking"),
    )
