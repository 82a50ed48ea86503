"""Trailing windows over daily time series.

Callers first aggregate events to one row per key and day, so a window partition is bounded by the date range however
many rows the key has. Query dates are added to the series as rows without events, which avoids a range join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from redeemark.functions.outcomes import has_coupon


def extract_shop_events(log: DataFrame) -> DataFrame:
    """Explode each typed log row into up to two events, a coupon receipt and a purchase, each with its own ``day``.

    Adds ``receipts``, ``purchases`` and ``redemptions`` as 0/1 indicators and preserves the input columns.
    """
    event_dates = F.array(F.when(has_coupon(), F.col("date_received")), F.col("date"))
    events = log.select(
        "*", F.posexplode(event_dates).alias("purchases", "day")
    ).filter(F.col("day").isNotNull())
    purchases = F.col("purchases")
    return events.withColumns(
        {"receipts": 1 - purchases, "redemptions": purchases * has_coupon().cast("int")}
    )


def aggregate_daily_totals(
    events: DataFrame, keys: Sequence[str], measures: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum each measure per key and ``day`` (0 if all values are null), and compute any extra aggregates."""
    sums = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures)
    return (
        events.groupBy(*keys, "day")
        .agg(*sums, *extra_aggs)
        .withColumn("day_no", F.unix_date("day"))
    )


def daily_window(keys: Sequence[str]) -> WindowSpec:
    """Return a per-key window over :func:`aggregate_daily_totals`, ordered by day. All its frames share one sort."""
    return Window.partitionBy(*keys).orderBy("day_no")


def fill_missing_days(
    daily: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Zero-fill the missing days between each key's first and last day in :func:`aggregate_daily_totals` output."""
    gap = F.coalesce(
        F.lead("day_no").over(daily_window(keys)) - F.col("day_no"), F.lit(1)
    )
    exploded = daily.withColumn("gap", gap).withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.col("gap") - 1))
    )
    day_offset = F.col("later")
    measure_cols = {
        name: F.when(day_offset == 0, F.col(name)).otherwise(0) for name in measures
    }
    date_cols = {
        "day": F.date_add("day", day_offset),
        "day_no": F.col("day_no") + day_offset,
    }
    return exploded.withColumns({**measure_cols, **date_cols}).drop("gap", "later")


def lagged_window(keys: Sequence[str], lag_days: int) -> WindowSpec:
    """Return a per-key window over the rows whose ``day`` is at least ``lag_days`` before the current row's."""
    return daily_window(keys).rangeBetween(Window.unboundedPreceding, -lag_days)


def trailing_sum(
    measure: str, keys: Sequence[str], min_lag: int, max_lag: int
) -> Column:
    """Sum ``measure`` from ``max_lag`` to ``min_lag`` days back, inclusive, returning 0 if the range has no values.

    Uses the difference of two running sums, because Spark recomputes a sliding frame for every row.
    """

    def running_sum(lag_days: int) -> Column:
        return F.coalesce(F.sum(measure).over(lagged_window(keys, lag_days)), F.lit(0))

    return running_sum(min_lag) - running_sum(max_lag + 1)
