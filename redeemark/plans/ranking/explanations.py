"""Explain the stored model through its tree structure, feature importance and feature contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.models.dump import parse_tree_nodes, count_splits_by_feature
from redeemark.models.explain import contributions
from redeemark.models.store import load_stored_model, load_tree_dumps
from redeemark.operators.matrix import input_name
from redeemark.plans.features.inputs import build_scoring_input
from redeemark.plans.ranking.predictions import export_split_counts
from redeemark.schemas import RECEIPT_KEY
from redeemark.sources.tables import publish_version
from redeemark.sources.workspace import new_temp_path, materialize


def model_node_table(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Parse the stored model's text dump into one row per tree node."""
    return parse_tree_nodes(load_tree_dumps(spark, data_dir, model_dir))


def feature_split_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Count the stored model's splits per feature and write the counts to a single CSV file."""
    split_counts_df = count_splits_by_feature(
        load_tree_dumps(spark, data_dir, model_dir)
    )
    export_split_counts(split_counts_df, out_dir or new_temp_path(spark, "ranking"))
    return split_counts_df


def score_contributions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute and save feature contributions to each new receipt's score, and return statistics per feature."""
    model = load_stored_model(spark, data_dir, model_dir)
    scoring_df = materialize(build_scoring_input(spark, data_dir))
    contributions_df = scoring_df.select(
        *RECEIPT_KEY, contributions(scoring_df, model).alias("contributions")
    )
    path = f"{out_dir or new_temp_path(spark, 'ranking')}/contributions"
    published_df = publish_version(
        contributions_df, path, about={"inputs": model.inputs}
    )

    aggregations = {
        "mean_abs_contribution": F.avg(F.abs("value")),
        "min_contribution": F.min("value"),
        "max_contribution": F.max("value"),
    }
    by_feature = published_df.select(
        F.posexplode("contributions").alias("place", "value")
    ).groupBy("place")
    summary_df = by_feature.agg(
        *(F.round(agg_expr, 9).alias(name) for name, agg_expr in aggregations.items())
    )
    return summary_df.select(input_name(model.inputs), *aggregations)
