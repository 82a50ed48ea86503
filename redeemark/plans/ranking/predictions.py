"""Rank new receipts and export the predictions."""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.functions.fields import date_to_int
from redeemark.models.dump import count_splits_by_feature
from redeemark.models.scoring import raw_score
from redeemark.models.store import load_stored_model, load_tree_dumps
from redeemark.models.trees import Ensemble
from redeemark.operators.assembly import build_receipt_features, rows_to_score
from redeemark.operators.folds import SCORING_FOLD
from redeemark.operators.matrix import unpivot_inputs
from redeemark.operators.ordering import exact_quantiles, min_max_scale, top_n_per_group
from redeemark.operators.validation import OFFLINE, SCORING
from redeemark.parallel import run_concurrently
from redeemark.plans.features.inputs import load_or_build_scoring_input
from redeemark.plans.ingest.exports import ingest, log_table
from redeemark.schemas import INT, LINE_KEY, LONG, PREDICTIONS, RECEIPT_KEY, TEXT
from redeemark.sources import files
from redeemark.sources.csv_files import read_numbered_lines, write_csv_file
from redeemark.sources.exports import read_export_lines
from redeemark.sources.formats import CSV, HEADERLESS_CSV
from redeemark.sources.literals import create_literal_df
from redeemark.sources.tables import PartitionedTable, publish_version
from redeemark.sources.workspace import new_temp_path, materialize

logger = logging.getLogger(__name__)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
REMINDERS_PER_COUPON = 10

_FEATURE_SCORE_COLUMNS = {"feature": TEXT, "score": LONG}


def rank_redemptions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Score new receipts with the stored model, scale the scores to [0, 1], and export the ranking and reports."""
    predictions_df = predict_with_stored_model(spark, data_dir, model_dir)
    trees_df = load_tree_dumps(spark, data_dir, model_dir)
    return export_results(
        predictions_df,
        trees_df,
        out_dir or new_temp_path(spark, "ranking"),
        single_file,
    )


def files_to_ranked_predictions(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Ingest raw CSV exports from a landing directory, score with the stored model, and export the ranking."""
    out_dir = out_dir or new_temp_path(spark, "ranking")
    model = load_stored_model(spark, source, model_dir)
    ingest(read_export_lines(spark, source), out_dir, [OFFLINE, SCORING])
    offline_df, scoring_df = (
        log_table(spark, out_dir, layout).read().drop(*LINE_KEY)
        for layout in (OFFLINE, SCORING)
    )
    return export_ranking(
        predict(
            rows_to_score(
                build_receipt_features(offline_df, scoring_df, [SCORING_FOLD])
            ),
            model,
        ),
        out_dir,
    )


def prediction_summary(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each prediction column."""
    return summarize_predictions(predict_with_stored_model(spark, data_dir, model_dir))


def top_users_per_coupon(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    count: int = REMINDERS_PER_COUPON,
) -> DataFrame:
    """Select the top ``count`` users per coupon for reminders, ranked by each user's highest-scoring receipt."""
    by_coupon_user = predict_with_stored_model(spark, data_dir, model_dir).groupBy(
        "coupon_id", "user_id"
    )
    best_receipts_df = by_coupon_user.agg(
        F.max(F.struct("label", "date_received")).alias("best")
    ).select("*", "best.*")
    user_counts_df = best_receipts_df.groupBy("coupon_id").agg(
        F.count("*").alias("holders")
    )
    top_users_df = top_n_per_group(
        best_receipts_df, ["coupon_id"], [F.desc("label"), F.asc("user_id")], count
    )
    return top_users_df.join(user_counts_df, "coupon_id").select(
        "coupon_id", "rank_no", "user_id", "date_received", "label", "holders"
    )


def predict(features_df: DataFrame, model: Ensemble) -> DataFrame:
    """Return each row's receipt key and min-max scaled score as ``label`` (batch-relative, not a probability)."""
    return min_max_scale(
        materialize(features_df.select(*RECEIPT_KEY, raw_score(model).alias("label"))),
        "label",
    )


def predict_with_stored_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the stored model's unsorted predictions for the scoring log or a stage directory's scoring set."""
    return predict(
        load_or_build_scoring_input(spark, data_dir),
        load_stored_model(spark, data_dir, model_dir),
    )


def sort_for_export(predictions_df: DataFrame) -> DataFrame:
    """Sort by coupon and score in ascending order, with user and receipt date as tie-breakers."""
    return predictions_df.orderBy("coupon_id", "label", "user_id", "date_received")


def export_ranking(
    predictions_df: DataFrame, out_dir: str, single_file: bool = False
) -> DataFrame:
    """Write the ranking as headerless CSV and read it back. Part files are globally sorted in filename order.

    With ``single_file``, write ``predictions-<n>.csv`` using the first unused number and read it back with ``line_no``.
    """
    spark = predictions_df.sparkSession
    sorted_df = sort_for_export(predictions_df)
    if not single_file:
        return publish_version(sorted_df, f"{out_dir}/predictions", HEADERLESS_CSV)
    numbered_paths = (
        f"{out_dir}/predictions-{number}.csv" for number in itertools.count(1)
    )
    path = next(
        file_path for file_path in numbered_paths if not files.exists(spark, file_path)
    )
    write_csv_file(sorted_df, path, HEADERLESS_CSV)
    logger.info("The ranking is in %s", path)
    return read_numbered_lines(spark, path, PREDICTIONS, HEADERLESS_CSV)


def export_split_counts(split_counts_df: DataFrame, out_dir: str) -> DataFrame:
    """Write the split counts as one CSV file with the header ``feature,score``, most used first, and read it back."""
    table = PartitionedTable(
        split_counts_df.sparkSession,
        f"{out_dir}/feature_scores",
        _FEATURE_SCORE_COLUMNS,
        file_format=CSV,
    )
    return table.read(
        [table.write(split_counts_df.coalesce(1).sortWithinPartitions("rank_no"))]
    )


def export_results(
    predictions_df: DataFrame,
    trees_df: DataFrame,
    out_dir: str,
    single_file: bool = False,
) -> DataFrame:
    """Write the ranking, its summary statistics and the model's split counts, then read the ranking back."""

    def export_and_log_summary() -> None:
        summary_df = publish_version(
            summarize_predictions(predictions_df).repartition(1),
            f"{out_dir}/prediction_summary",
            CSV,
        )
        for row in summary_df.collect():
            logger.info("Predictions: %s", row.asDict())

    export_tasks = [
        lambda: export_ranking(predictions_df, out_dir, single_file),
        lambda: export_split_counts(count_splits_by_feature(trees_df), out_dir),
        export_and_log_summary,
    ]
    return run_concurrently(predictions_df.sparkSession, export_tasks)[0]


def summarize_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return one row of summary statistics per prediction column, treating dates as ``yyyyMMdd`` integers."""
    numeric_df = predictions_df.withColumn(
        "date_received", date_to_int(F.col("date_received"))
    )
    unpivoted_df = unpivot_inputs(numeric_df, list(PREDICTIONS))
    moments_df = unpivoted_df.groupBy("place").agg(
        F.count("value").alias("value_count"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"),
    )
    quantiles_df = exact_quantiles(
        unpivoted_df, ["place"], {"min_value": 0.0, **QUARTILES, "max_value": 1.0}
    )
    column_names_df = create_literal_df(
        predictions_df.sparkSession,
        {"place": INT, "column_name": TEXT},
        enumerate(PREDICTIONS),
    )
    return (
        column_names_df.join(moments_df, "place", "left")
        .join(quantiles_df, "place", "left")
        .drop("place")
        .fillna(0, "value_count")
    )
