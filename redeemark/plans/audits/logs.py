"""Profiling and data quality reports for the logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redeemark.functions import discounts, outcomes
from redeemark.functions.days import format_month
from redeemark.functions.fields import read_day, read_number, read_text
from redeemark.operators.joins import fill_missing_keys, stack
from redeemark.operators.tallies import COPIES, count_where, count_copies
from redeemark.sources.logs import (
    LOG_NAMES,
    offline_feed,
    offline_log,
    read_raw_table,
    parse_log,
)

_SHOP_LOGS = ("offline_log", "scoring_log")


def row_kinds_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases, receipts, redemptions and non-coupon purchases per month in the offline log."""
    month = F.coalesce(format_month(outcomes.activity_day()), F.lit("unknown")).alias(
        "log_month"
    )
    counts = (
        F.count_if(event_filter()).alias(name)
        for name, event_filter in outcomes.EVENT_FILTERS.items()
    )
    return (
        offline_log(spark, data_dir)
        .groupBy(month)
        .agg(F.count("*").alias("row_count"), *counts)
    )


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the offline and scoring logs that would crash the feature jobs or distort their output."""
    raw_df = stack(
        read_raw_table(spark, data_dir, name).withColumn("table_name", F.lit(name))
        for name in _SHOP_LOGS
    )
    distinct_rows = count_copies(raw_df).withColumns(
        {
            "received": read_day(F.col("date_received")),
            "bought": read_day(F.col("date")),
        }
    )
    failure_counts = {
        name: count_where(condition)
        for name, condition in _build_quality_checks().items()
    }
    failure_counts["repeated_row"] = F.sum(F.col(COPIES) - 1)
    coupon_stats = distinct_rows.groupBy("table_name", "coupon_id").agg(
        F.sum(COPIES).alias(COPIES),
        (F.min("merchant_id") < F.max("merchant_id")).alias("several_merchants"),
        *(count.alias(name) for name, count in failure_counts.items()),
    )
    totals = coupon_stats.groupBy("table_name").agg(
        F.sum(COPIES).alias("total_rows"),
        *(F.sum(name).alias(name) for name in failure_counts),
        count_where(outcomes.has_coupon() & F.col("several_merchants")).alias(
            "shared_coupon"
        ),
    )
    totals = fill_missing_keys(totals, "table_name", _SHOP_LOGS).fillna(0)
    report = totals.unpivot(
        ["table_name", "total_rows"], None, "check_name", "failing_rows"
    )
    return report.select("table_name", "check_name", "failing_rows", "total_rows")


def log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each of the three logs, and how many of its users and merchants appear in the others."""
    logs_df = stack(
        parse_log(read_raw_table(spark, data_dir, name)).withColumns(
            {"table_name": F.lit(name), "coupon_id": F.col("coupon_id").cast("string")}
        )
        for name in LOG_NAMES
    )
    log_stats = logs_df.groupBy("table_name").agg(
        F.count("*").alias("row_count"),
        F.count("coupon_id").alias("coupon_rows"),
        F.count_distinct("coupon_id").alias("coupons"),
        F.min("date_received").alias("first_received"),
        F.max("date_received").alias("last_received"),
    )
    for key, count_col in (("user_id", "users"), ("merchant_id", "merchants")):
        log_stats = log_stats.join(
            _count_key_overlap(logs_df, key, count_col), "table_name"
        )
    # Online merchants use a separate ID space, so their overlap with offline merchant IDs is meaningless.
    merchant_overlap = F.when(
        F.col("table_name").isin(*_SHOP_LOGS), F.col("merchants_in_offline")
    )
    return (
        fill_missing_keys(log_stats, "table_name", LOG_NAMES)
        .fillna(0)
        .select(
            "table_name",
            "row_count",
            "coupon_rows",
            "users",
            "merchants",
            "coupons",
            "first_received",
            "last_received",
            "users_in_offline",
            "users_in_online",
            merchant_overlap.alias("merchants_in_offline"),
        )
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each merchant's purchase reporting lag in days, to decide when labels can be trusted."""
    lag = F.col("lag")
    purchases = (
        offline_feed(spark, data_dir)
        .filter(outcomes.is_purchase())
        .withColumn("lag", outcomes.reporting_lag())
    )
    messages = count_copies(purchases, ["message_id", "merchant_id", "lag"])
    lag_counts = messages.groupBy("merchant_id", lag).agg(
        F.sum(COPIES).alias("deliveries"), F.count("*").alias(COPIES)
    )
    merchant_window = Window.partitionBy("merchant_id")
    lag_counts = lag_counts.withColumns(
        {
            "up_to_here": F.sum(COPIES).over(merchant_window.orderBy(lag)),
            "all": F.sum(COPIES).over(merchant_window),
        }
    )

    def lag_percentile(percent: int) -> Column:
        return F.min(F.when(100 * F.col("up_to_here") >= percent * F.col("all"), lag))

    return lag_counts.groupBy("merchant_id").agg(
        F.sum(COPIES).alias("messages"),
        (F.sum("deliveries") - F.sum(COPIES)).alias("redeliveries"),
        count_where(lag > 0).alias("late_messages"),
        lag_percentile(50).alias("median_lag"),
        lag_percentile(95).alias("p95_lag"),
        F.max(lag).alias("max_lag"),
    )


def _build_quality_checks() -> dict[str, Column]:
    """Build the row-level failure conditions. Expects the raw columns plus parsed ``received`` and ``bought`` dates."""

    def is_unparseable(col_name: str, parsed_value: Column) -> Column:
        return read_text(F.col(col_name)).isNotNull() & parsed_value.isNull()

    received_date = F.col("received")
    purchase_date = F.col("bought")
    discount = F.col("discount_rate")
    return {
        "bad_date": is_unparseable("date_received", received_date)
        | is_unparseable("date", purchase_date),
        "bad_distance": is_unparseable("distance", read_number(F.col("distance"))),
        "bad_discount": is_unparseable(
            "discount_rate", discounts.threshold_flag(discount)
        ),
        "impossible_discount": discounts.is_invalid_discount(discount),
        "half_receipt": outcomes.has_coupon() != received_date.isNotNull(),
        "early_purchase": purchase_date < received_date,
        "no_day": received_date.isNull() & purchase_date.isNull(),
    }


def _count_key_overlap(logs_df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Count each log's distinct ``key`` values, and how many of them appear in the offline and online logs."""
    presence_flags = logs_df.groupBy(key).agg(
        *(F.bool_or(F.col("table_name") == name).alias(name) for name in LOG_NAMES)
    )
    source_logs = F.array_compact(
        F.array(*(F.when(F.col(name), name) for name in LOG_NAMES))
    )
    return (
        count_copies(presence_flags, LOG_NAMES)
        .withColumn("table_name", F.explode(source_logs))
        .groupBy("table_name")
        .agg(
            F.sum(COPIES).alias(count_col),
            count_where(F.col("offline_log")).alias(f"{count_col}_in_offline"),
            count_where(F.col("online_log")).alias(f"{count_col}_in_online"),
        )
    )
