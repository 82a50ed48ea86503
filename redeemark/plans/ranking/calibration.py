"""Calibrate a ranking model's relative scores to probabilities."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.models.scoring import raw_score
from redeemark.models.store import load_stored_model
from redeemark.operators.folds import SCORING_FOLD, SECOND_FOLD
from redeemark.plans.features.inputs import build_model_and_scoring_input
from redeemark.schemas import DOUBLE, RECEIPT_KEY
from redeemark.sources.literals import create_literal_df
from redeemark.sources.tables import publish_version
from redeemark.sources.workspace import new_temp_path, materialize

# Knots are serialized to every task. A fit on n labelled rows has at most about n^(2/3) constant segments.
MAX_KNOTS = 1_000_000

_KNOT_COLUMNS = {"raw_score": DOUBLE, "probability": DOUBLE}


def calibrate_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Calibrate the stored model on the last labelled fold, save the knots, and add a probability to new receipts."""
    score = raw_score(load_stored_model(spark, data_dir, model_dir)).alias("raw_score")
    input_df = build_model_and_scoring_input(
        spark, data_dir, [SECOND_FOLD, SCORING_FOLD]
    )
    scored_df = materialize(input_df.select(*RECEIPT_KEY, score, "label"))
    has_label = F.col("label").isNotNull()
    knots_df = publish_version(
        fit_calibration(scored_df.filter(has_label)),
        f"{out_dir or new_temp_path(spark, 'ranking')}/calibration",
    )
    return (
        scored_df.filter(~has_label)
        .drop("label")
        .withColumn("probability", apply_calibration(F.col("raw_score"), knots_df))
    )


def fit_calibration(scored_df: DataFrame) -> DataFrame:
    """Fit an isotonic regression of ``label`` on ``raw_score`` and return its knots (constant segment endpoints).

    MLlib pools each score range in a separate task and merges only the small number of pooled segments.
    """
    score_stats_df = scored_df.groupBy("raw_score").agg(
        F.avg("label").alias("label"), F.count("*").alias("weight")
    )
    score_stats_df = materialize(score_stats_df)
    knots = []
    if not score_stats_df.isEmpty():
        model = IsotonicRegression(featuresCol="raw_score", weightCol="weight").fit(
            score_stats_df
        )
        _check_knot_count(len(model.boundaries))
        knots = zip(
            model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()
        )
    return create_literal_df(scored_df.sparkSession, _KNOT_COLUMNS, knots).coalesce(1)


def apply_calibration(score: Column, knots_df: DataFrame) -> Column:
    """Linearly interpolate the probability at ``score``, clamping to the knot range; null if there are no knots."""
    knots = np.array(
        sorted(knots_df.select(*_KNOT_COLUMNS).limit(MAX_KNOTS + 1).collect())
    )
    _check_knot_count(len(knots))
    if not len(knots):
        return F.lit(None).cast("double")

    @F.arrow_udf("double")
    def interpolate(scores: pa.Array) -> pa.Array:
        return pa.array(np.interp(scores, knots[:, 0], knots[:, 1]))

    return interpolate(score)


def _check_knot_count(knot_count: int) -> None:
    if knot_count > MAX_KNOTS:
        raise ValueError(
            f"The calibration has more than {MAX_KNOTS:,} knots, too many to ship to every task."
        )
