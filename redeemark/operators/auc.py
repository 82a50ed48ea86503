"""Area under the ROC curve (AUC): the fraction of positive-negative pairs that a score ranks correctly."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redeemark.operators.ordering import SLICE, assign_range_slices, sum_preceding


def add_class_indicators(df: DataFrame, is_positive: Column) -> DataFrame:
    """Add the 0/1 class indicator columns ``positives`` and ``negatives``."""
    return df.withColumns(
        {
            "positives": is_positive.cast("bigint"),
            "negatives": (~is_positive).cast("bigint"),
        }
    )


def exact_auc(
    counts: DataFrame, keys: Sequence[str], also_sum: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` per group from rows with a ``score`` and both class counts.

    Ties count as half, null scores rank lowest, and the AUC is null if a class is absent. Pairs are never materialized:
    those within a range slice are counted locally, and those across slices are derived from the slice totals.
    The columns in ``also_sum`` are also summed per group.
    """
    positives = F.col("positives").cast("double")
    negatives = F.col("negatives")
    sum_exprs = _sum_class_counts(*also_sum)
    by_score = counts.groupBy(*keys, "score").agg(*sum_exprs)

    preceding_negatives = sum_preceding(
        "negatives", Window.partitionBy(SLICE, *keys).orderBy("score")
    )
    sliced = assign_range_slices(by_score, keys, F.col("score"))
    with_wins = sliced.withColumn(
        "wins", positives * (preceding_negatives + negatives / 2)
    )
    return auc_of_slices(
        with_wins.groupBy(SLICE, *keys).agg(*sum_exprs, F.sum("wins").alias("wins")),
        keys,
        also_sum,
    )


def auc_of_slices(
    slices: DataFrame, keys: Sequence[str], also_sum: Sequence[str] = ()
) -> DataFrame:
    """Compute the :func:`exact_auc` result from one row per range slice with its class counts and local ``wins``."""
    preceding_negatives = sum_preceding(
        "negatives", Window.partitionBy(*keys).orderBy(SLICE)
    )
    with_wins = slices.withColumn(
        "wins", F.col("wins") + F.col("positives").cast("double") * preceding_negatives
    )
    return with_wins.groupBy(*keys).agg(
        *_sum_class_counts(*also_sum), _pair_fraction(F.col("wins")).alias("auc")
    )


def estimate_auc_with_bounds(
    scored: DataFrame, key: str, num_quantiles: int = 1000
) -> DataFrame:
    """Estimate ``approx_auc`` from a score histogram, with guaranteed bounds ``auc_low`` and ``auc_high``.

    ``scored`` comes from :func:`add_class_indicators` and is read twice; ``key`` must have low cardinality. Bins are
    split at quantiles of the negative-class scores, and each split point gets its own bin, in which all pairs tie. Only
    pairs within the other bins have an unknown order, so the bounds are at most about ``1.5 / num_quantiles`` apart
    for any score distribution.
    """
    # Adding zero normalizes -0.0 to 0.0; the two are tied but would fall into different bins.
    scored = scored.withColumn("score", F.col("score") + 0.0)
    probabilities = F.expr(
        f"array({', '.join(f'{i / num_quantiles}D' for i in range(num_quantiles + 1))})"
    )
    quantiles = F.percentile_approx("score", probabilities, 10 * num_quantiles).alias(
        "quantiles"
    )
    summaries = (
        scored.filter(F.col("negatives") > 0).groupBy(key).agg(quantiles).collect()
    )
    split_points = {0.0}.union(*(summary.quantiles for summary in summaries))
    edges = sorted(
        {
            -math.inf,
            math.inf,
            *split_points,
            *(math.nextafter(point, math.inf) for point in split_points),
        }
    )

    binned = Bucketizer(splits=edges, inputCol="score", outputCol="bin").transform(
        scored
    )
    bins = binned.groupBy(key, "bin").agg(
        *_sum_class_counts(), (F.min("score") < F.max("score")).alias("mixed")
    )
    bins = bins.withColumn(
        "lower", sum_preceding("negatives", Window.partitionBy(key).orderBy("bin"))
    )
    positives = F.col("positives").cast("double")
    half_negatives = F.col("negatives") / 2
    wins = positives * (F.col("lower") + half_negatives)
    margin = positives * half_negatives * F.col("mixed").cast("int")
    return bins.groupBy(key).agg(
        *_sum_class_counts(),
        _pair_fraction(wins).alias("approx_auc"),
        _pair_fraction(wins - margin).alias("auc_low"),
        _pair_fraction(wins + margin).alias("auc_high"),
    )


def _sum_class_counts(*extra_cols: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in ("positives", "negatives", *extra_cols)]


def _pair_fraction(pair_count: Column) -> Column:
    return F.try_divide(
        F.sum(pair_count), F.sum("positives").cast("double") * F.sum("negatives")
    )
