"""Logistic regression baseline for benchmarking the boosted tree models."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.models.scoring import probability
from redeemark.operators.matrix import unpivot_inputs
from redeemark.plans.training.runs import has_both_classes, load_holdout_split
from redeemark.schemas import DOUBLE, MODEL_INPUTS, TEXT
from redeemark.sources.literals import create_literal_df
from redeemark.sources.tables import publish_version
from redeemark.sources.workspace import new_temp_path

# L2 regularization strength: loss = mean log loss + REG_PARAM * sum of squared weights.
REG_PARAM = 0.005

_WEIGHT_COLUMNS = {
    "feature": TEXT,
    "mean": DOUBLE,
    "deviation": DOUBLE,
    "weight": DOUBLE,
}


class FeatureScale(NamedTuple):
    """A feature's training mean and population standard deviation (0 for a constant feature)."""

    feature: str
    mean: float
    deviation: float

    def standardized(self) -> Column:
        """Return the feature's z-score. Nulls and constant features map to 0."""
        if not self.deviation:
            return F.lit(0.0)
        return F.zeroifnull((F.col(self.feature) - self.mean) / self.deviation)


def logistic_baseline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a regularized logistic regression on the first labelled fold, save its weights, and score the second fold."""
    split = load_holdout_split(spark, data_dir)
    if not has_both_classes(split.train):
        return split.valid.select(
            "user_id", "label", F.lit(None).cast("double").alias("probability")
        )

    scales = _compute_feature_scales(split.train)
    features = array_to_vector(
        F.array(*(scale.standardized() for scale in scales))
    ).alias("features")
    # Double regParam because MLlib halves the L2 penalty. Disable standardization to avoid scaling the features twice.
    estimator = LogisticRegression(
        regParam=2 * REG_PARAM, standardization=False, maxIter=1000, tol=1e-11
    )
    model = estimator.fit(split.train.select("label", features))

    weight_rows = [
        (*scale, weight)
        for scale, weight in zip(scales, model.coefficients.toArray().tolist())
    ]
    path = f"{out_dir or new_temp_path(spark, 'model')}/logistic_weights"
    publish_version(
        create_literal_df(spark, _WEIGHT_COLUMNS, weight_rows).coalesce(1),
        path,
        about={"intercept": model.intercept},
    )
    # Score directly from the weights: the model references its SparkSession, which can't always be serialized to tasks.
    terms = (
        scale.standardized() * weight
        for scale, (*_, weight) in zip(scales, weight_rows)
    )
    return split.valid.select(
        "user_id",
        "label",
        probability(sum(terms) + model.intercept).alias("probability"),
    )


def _compute_feature_scales(train_df: DataFrame) -> list[FeatureScale]:
    stddev_expr = F.when(
        F.min("value") < F.max("value"), F.stddev_pop("value")
    ).otherwise(0.0)
    moments_df = (
        unpivot_inputs(train_df, MODEL_INPUTS)
        .groupBy("place")
        .agg(F.zeroifnull(F.avg("value")), stddev_expr)
    )
    return [
        FeatureScale(MODEL_INPUTS[index], mean, stddev)
        for index, mean, stddev in sorted(moments_df.collect())
    ]
