"""Exact running totals, quantiles and top-N rows for groups of any size.

An ordered window would process a whole group in one task. Instead, groups are range-partitioned into slices of similar
size. Each slice is summed independently, and only the slice totals, one row per slice, are combined in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from redeemark.operators.joins import lookup
from redeemark.operators.tallies import COPIES, count_copies
from redeemark.sources.workspace import materialize

SLICE = "slice"


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Add a ``slice`` id that is non-decreasing in ``order_by`` within each group. The range bounds are sampled."""
    return df.repartitionByRange(*keys, order_by).withColumn(
        SLICE, F.spark_partition_id()
    )


def sum_preceding(measure: str, window: WindowSpec) -> Column:
    """Sum ``measure`` over the preceding rows of an ordered window, returning 0 for the first row."""
    return F.sum(measure).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(measure)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Column, measures: Sequence[str]
) -> DataFrame:
    """Add ``<measure>_before``, the sum over the group's preceding rows, and ``<measure>_total`` for each measure.

    ``order_by`` must be unique within a group.
    """
    # Materialize so both branches below see the same slices; sampling the bounds twice could give different ones.
    sliced = materialize(assign_range_slices(df, keys, order_by))
    group_window = Window.partitionBy(*keys)
    slice_window = Window.partitionBy(SLICE, *keys).orderBy(order_by)
    offsets = sliced.groupBy(SLICE, *keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets = offsets.select(
        SLICE,
        *keys,
        *(
            sum_preceding(name, group_window.orderBy(SLICE)).alias(f"{name}_offset")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )
    local_sums = sliced.withColumns(
        {f"{name}_before": sum_preceding(name, slice_window) for name in measures}
    )
    global_sums = {
        f"{name}_before": F.col(f"{name}_before") + F.col(f"{name}_offset")
        for name in measures
    }
    totals = lookup(local_sums, offsets, [SLICE, *keys]).withColumns(global_sums)
    return totals.drop(SLICE, *(f"{name}_offset" for name in measures))


def compute_cumulative_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``copies``, ``copies_before`` and ``copies_total`` for each distinct non-null ``value`` in each group."""
    counts = count_copies(df.filter(F.col("value").isNotNull()), [*keys, "value"])
    return with_running_totals(counts, keys, F.col("value"), [COPIES])


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of ``value`` per group, with one column per named probability."""
    count_before = F.col("copies_before")
    last_position = F.col("copies_total") - 1

    def value_at(position: Column) -> Column:
        return F.max(
            F.when(
                (count_before <= position) & (position < count_before + F.col(COPIES)),
                F.col("value"),
            )
        )

    def quantile(probability: float) -> Column:
        position = last_position * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    quantiles = [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
    return compute_cumulative_counts(df, keys).groupBy(*keys).agg(*quantiles)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_no``.

    Spark also applies the limit map-side, so a large group shuffles only ``n`` rows per task.
    """
    ranked = df.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank_no") <= n)


def min_max_scale(df: DataFrame, column: str) -> DataFrame:
    """Scale a column linearly to the range [0, 1]. A constant column becomes 0.

    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    minimum, maximum = (
        F.lit(bound).cast("double")
        for bound in df.agg(F.min(column), F.max(column)).first()
    )
    return df.withColumn(
        column,
        (F.col(column) - minimum)
        / F.when(maximum > minimum, maximum - minimum).otherwise(1.0),
    )
