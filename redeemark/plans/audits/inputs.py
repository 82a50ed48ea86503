"""Screen the model inputs for empty, drifting, uninformative or redundant features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.functions.outcomes import REDEEMED
from redeemark.operators.auc import exact_auc, add_class_indicators
from redeemark.operators.correlation import pairwise_correlations
from redeemark.operators.folds import LABELLED_FOLDS, get_fold_numbers
from redeemark.operators.matrix import input_name, unpivot_inputs
from redeemark.operators.ordering import with_running_totals
from redeemark.plans.features.inputs import build_candidate_features, build_model_input
from redeemark.schemas import GAP_FEATURES, MODEL_INPUTS

DRIFT_BINS = 10

# Lower bound on bin fractions, so that the logarithm stays finite for empty bins.
MIN_BIN_FRACTION = 0.0001


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every model input in every fold, to catch empty, constant or out-of-range features before training."""
    statistics = {
        "row_count": F.count("*"),
        "null_count": F.count_if(F.col("value").isNull()),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
        "mean_value": F.avg("value"),
        "stddev_value": F.stddev_samp("value"),
    }
    values = unpivot_inputs(
        build_candidate_features(spark, data_dir), MODEL_INPUTS, "fold"
    )
    profile = values.groupBy("fold", "place").agg(
        *(statistic.alias(name) for name, statistic in statistics.items())
    )
    return profile.select("fold", input_name(MODEL_INPUTS), *statistics)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model input's distribution drift between training and scoring."""
    features_df = build_candidate_features(spark, data_dir).withColumn(
        "in_training", F.col("fold").isin(get_fold_numbers(LABELLED_FOLDS))
    )
    return compute_population_stability(features_df, MODEL_INPUTS)


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate AUC per labelled fold, to detect uninformative, unstable or leaky features."""
    feature_cols = [*MODEL_INPUTS, *GAP_FEATURES]
    labelled_df = add_class_indicators(
        build_model_input(spark, data_dir), F.col("label") == REDEEMED
    )
    values = unpivot_inputs(labelled_df, feature_cols, "fold", "positives", "negatives")
    scores = values.withColumns(
        {"score": F.col("value"), "filled_rows": F.col("value").isNotNull().cast("int")}
    )
    auc_df = exact_auc(scores, ["place", "fold"], also_sum=["filled_rows"])
    return auc_df.select("fold", input_name(feature_cols), "filled_rows", "auc")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between model inputs, to find redundant features."""
    correlations = pairwise_correlations(
        build_model_input(spark, data_dir), sorted(MODEL_INPUTS)
    )
    return correlations.withColumn("correlation", F.round("correlation", 6))


def compute_population_stability(
    df: DataFrame, feature_cols: Sequence[str], num_bins: int = DRIFT_BINS
) -> DataFrame:
    """Compute each feature's population stability index (``psi``) between the ``in_training`` rows and scoring rows.

    Bins are training quantiles, plus a separate bin for nulls. ``outside_share`` is the fraction of scoring rows
    outside the training range.
    """
    counts = (
        unpivot_inputs(df, feature_cols, "in_training")
        .groupBy("place", "value")
        .agg(
            F.count_if("in_training").alias("training"),
            F.count_if(~F.col("in_training")).alias("scoring"),
        )
    )
    counts = counts.withColumn(
        "known", F.when(F.col("value").isNull(), 0).otherwise(F.col("training"))
    )
    cumulative_counts = with_running_totals(
        counts, ["place"], F.col("value"), ["known", "training", "scoring"]
    )
    cumulative_counts = cumulative_counts.filter(
        (F.col("training_total") > 0) & (F.col("scoring_total") > 0)
    )

    # A value exceeds quantile k exactly when it exceeds at least k / num_bins of the non-null training values,
    # so the bin edges don't need to be computed.
    bin_index = F.expr(
        f"least({num_bins - 1}, {num_bins} * known_before DIV greatest(known_total, 1))"
    )
    count_below = F.col("known_before")
    is_not_null = F.col("value").isNotNull()
    is_out_of_range = is_not_null & (
        (count_below + F.col("known") == 0) | (count_below == F.col("known_total"))
    )
    bin_fractions = cumulative_counts.groupBy(
        "place", F.when(is_not_null, bin_index)
    ).agg(
        F.greatest(
            F.sum("training") / F.max("training_total"), F.lit(MIN_BIN_FRACTION)
        ).alias("p"),
        F.greatest(
            F.sum("scoring") / F.max("scoring_total"), F.lit(MIN_BIN_FRACTION)
        ).alias("q"),
        (
            F.sum(F.col("scoring") * is_out_of_range.cast("int"))
            / F.max("scoring_total")
        ).alias("outside"),
        F.max("known_total").alias("known_total"),
    )
    report = bin_fractions.groupBy("place").agg(
        F.sum((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))).alias("psi"),
        F.when(F.max("known_total") > 0, F.sum("outside")).alias("outside_share"),
    )
    return report.select(input_name(feature_cols), "psi", "outside_share")
