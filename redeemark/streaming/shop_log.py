"""Streaming aggregations over the shop log. Each uses map-side partial aggregation before updating its state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.functions.outcomes import has_coupon
from redeemark.operators.profiles import extract_activity, build_merchant_profile
from redeemark.operators.timelines import extract_shop_events
from redeemark.sources.logs import parse_log
from redeemark.streaming.arrivals import replay_table
from redeemark.streaming.sinks import RunningJob, StreamWorkspace

WINDOW_DAYS = 7


def stream_merchant_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each merchant's profile over all shop log rows received so far."""
    workspace = StreamWorkspace.at(spark, out_dir)
    return start_merchant_profiles(
        replay_table(workspace, data_dir, "offline_log"), workspace
    ).finish()


def stream_coupon_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each coupon's receipts and redemptions over sliding seven-day windows as rows arrive."""
    workspace = StreamWorkspace.at(spark, out_dir)
    return start_coupon_windows(
        replay_table(workspace, data_dir, "offline_log"), workspace
    ).finish()


def start_merchant_profiles(
    log_df: DataFrame, workspace: StreamWorkspace
) -> RunningJob:
    """Start a query that maintains ``merchant_profiles``, using the same definition as the batch profile."""
    return workspace.upsert(
        build_merchant_profile(extract_activity(parse_log(log_df))),
        "merchant_profiles",
        ["merchant_id"],
    )


def start_coupon_windows(log_df: DataFrame, workspace: StreamWorkspace) -> RunningJob:
    """Start a query that maintains ``coupon_windows``. Windows use calendar days, independent of the time zone."""
    window_starts = F.array(
        *(F.date_sub("day", days_before) for days_before in range(WINDOW_DAYS))
    )
    events = extract_shop_events(parse_log(log_df).filter(has_coupon())).withColumn(
        "window_start", F.explode(window_starts)
    )
    keys = ["coupon_id", "window_start"]
    counts = events.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("receipts", "redemptions"))
    )
    return workspace.upsert(counts, "coupon_windows", keys)
