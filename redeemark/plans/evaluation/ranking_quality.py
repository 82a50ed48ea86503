"""Evaluate the stored model against known outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redeemark.functions.outcomes import REDEEMED, has_coupon, redeemed_in_time
from redeemark.models.curves import compute_auc_by_round
from redeemark.models.explain import compute_ablation_counts
from redeemark.models.scoring import raw_score
from redeemark.models.store import load_stored_model
from redeemark.operators.auc import (
    estimate_auc_with_bounds,
    exact_auc,
    add_class_indicators,
)
from redeemark.operators.feed import with_reported_date
from redeemark.operators.folds import LABELLED_FOLDS, SECOND_FOLD
from redeemark.operators.joins import fill_missing_keys, lookup
from redeemark.operators.matrix import input_name
from redeemark.operators.ordering import with_running_totals
from redeemark.plans.features.inputs import build_candidate_features, build_model_input
from redeemark.plans.ranking.predictions import predict_with_stored_model
from redeemark.sources.logs import offline_feed
from redeemark.sources.workspace import materialize

LIFT_BANDS = 10


def evaluate_auc(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the stored model's exact AUC on each labelled fold and on both combined."""
    set_names = F.array(
        F.concat(F.lit("fold"), F.col("fold").cast("string")), F.lit("both")
    )
    scores_by_set = _score_model_input(spark, data_dir, model_dir).withColumn(
        "set_name", F.explode(set_names)
    )
    expected_sets = [*(f"fold{fold.number}" for fold in LABELLED_FOLDS), "both"]
    report = fill_missing_keys(
        exact_auc(scores_by_set, ["set_name"]), "set_name", expected_sets
    )
    return report.fillna(0, ["positives", "negatives"])


def approx_auc(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Estimate the stored model's AUC per fold, with guaranteed bounds, from a small histogram of its scores."""
    return estimate_auc_with_bounds(
        materialize(_score_model_input(spark, data_dir, model_dir)), "fold"
    )


def auc_by_round(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the stored model's AUC after each boosting round, to show where more trees stop helping."""
    curve = compute_auc_by_round(
        build_model_input(spark, data_dir),
        load_stored_model(spark, data_dir, model_dir),
    )
    return curve.withColumn(
        "best_auc", F.max("auc").over(Window.partitionBy("fold").orderBy("round_no"))
    )


def coupon_auc(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the stored model's AUC per coupon, and the mean across coupons in each fold."""
    score = raw_score(load_stored_model(spark, data_dir, model_dir))
    receipts = build_candidate_features(spark, data_dir, LABELLED_FOLDS).withColumn(
        "score", score
    )
    coupon_aucs = exact_auc(
        add_class_indicators(receipts, F.col("label") == REDEEMED),
        ["coupon_id", "fold"],
    )
    # Drop receipts without a coupon last: filtering earlier would add a separate scan to the feature computation.
    coupon_aucs = materialize(coupon_aucs.filter(F.col("auc").isNotNull())).filter(
        has_coupon()
    )
    fold_means = coupon_aucs.groupBy("fold").agg(F.avg("auc").alias("fold_mean_auc"))
    report = lookup(coupon_aucs, fold_means, ["fold"])
    return report.select(
        "fold", "coupon_id", "positives", "negatives", "auc", "fold_mean_auc"
    )


def score_lift(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Build the gains table, showing how many of a fold's redemptions each score decile captures."""
    return build_gains_table(_score_model_input(spark, data_dir, model_dir))


def feature_knockout_auc(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Run a feature ablation on the last labelled fold, computing the AUC with each input set to missing in turn."""
    model = load_stored_model(spark, data_dir, model_dir)
    counts = compute_ablation_counts(
        build_model_input(spark, data_dir, [SECOND_FOLD]), model
    )
    baseline_idx = len(model.inputs)
    aucs = fill_missing_keys(
        exact_auc(counts, ["place"], also_sum=["changed_rows"]),
        "place",
        range(baseline_idx + 1),
    )
    # An unpartitioned window is safe here: there is only one row per input.
    full_auc = F.max(F.when(F.col("place") == baseline_idx, F.col("auc"))).over(
        Window.partitionBy()
    )
    ablations = (
        aucs.withColumn("full_auc", full_auc)
        .filter(F.col("place") != baseline_idx)
        .fillna(0, "changed_rows")
    )
    return ablations.select(
        input_name(model.inputs),
        "changed_rows",
        "full_auc",
        F.col("auc").alias("knockout_auc"),
    )


def live_prediction_quality(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Monitor daily ranking quality on new receipts against the redemptions later reported by the offline feed."""
    predictions = predict_with_stored_model(spark, data_dir, model_dir).withColumn(
        "score", F.col("label")
    )
    outcomes = add_class_indicators(
        with_reported_date(predictions, offline_feed(spark, data_dir)),
        redeemed_in_time(),
    )
    row_count = F.col("positives") + F.col("negatives")
    return exact_auc(outcomes, ["date_received"], also_sum=["label"]).select(
        "date_received",
        row_count.alias("predictions"),
        "positives",
        (F.col("label") / row_count).alias("mean_label"),
        "auc",
    )


def build_gains_table(scored: DataFrame, bands: int = LIFT_BANDS) -> DataFrame:
    """Split each fold into equal bands by descending score, keeping ties together, and compute their lift and gain."""
    by_score = scored.groupBy("fold", "score").agg(
        F.count("*").alias("rows"), F.sum("positives").alias("positives")
    )
    ranked = with_running_totals(by_score, ["fold"], F.desc("score"), ["rows"])
    band = F.expr(f"CAST(1 + {bands} * rows_before DIV rows_total AS INT)").alias(
        "band"
    )
    by_band = ranked.groupBy("fold", band).agg(
        F.sum("rows").alias("row_count"), F.sum("positives").alias("positives")
    )

    fold_window = Window.partitionBy("fold")
    rate = F.col("positives") / F.col("row_count")
    fold_positives = F.sum("positives").over(fold_window)
    return by_band.withColumns(
        {
            "redemption_rate": rate,
            "lift": F.try_divide(
                rate, fold_positives / F.sum("row_count").over(fold_window)
            ),
            "captured_share": F.try_divide(
                F.sum("positives").over(fold_window.orderBy("band")), fold_positives
            ),
        }
    )


def _score_model_input(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    score = raw_score(load_stored_model(spark, data_dir, model_dir)).alias("score")
    labelled = add_class_indicators(
        build_model_input(spark, data_dir), F.col("label") == REDEEMED
    )
    return labelled.select("fold", score, "positives", "negatives")
