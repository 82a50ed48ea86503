"""Merchant performance and customer overlap reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redeemark.functions.days import LOG_END, DateRange
from redeemark.functions.outcomes import (
    LAST_MATURE_LABEL_DATE,
    has_coupon,
    is_purchase,
    is_redemption,
    redeemed_in_time,
)
from redeemark.operators.components import connected_components
from redeemark.operators.factors import solve_factors
from redeemark.operators.joins import lookup, stack
from redeemark.operators.neighbours import closest_merchants
from redeemark.operators.timelines import (
    aggregate_daily_totals,
    extract_shop_events,
    trailing_sum,
    fill_missing_days,
)
from redeemark.sources.logs import offline_log, read_receipts_until
from redeemark.sources.workspace import materialize

REPORT_PERIOD = DateRange(date(2016, 1, 1), LOG_END)
RETURN_WITHIN_DAYS = 30


def merchant_daily_activity(
    spark: SparkSession, data_dir: str, period: DateRange = REPORT_PERIOD
) -> DataFrame:
    """Build each merchant's gap-filled daily event counts, with trailing 7-day purchases and coupon share."""
    merchant_key = ["merchant_id"]
    count_cols = ["receipts", "purchases", "redemptions"]
    events = extract_shop_events(offline_log(spark, data_dir)).filter(
        period.holds(F.col("day"))
    )
    daily_counts = fill_missing_days(
        aggregate_daily_totals(events, merchant_key, count_cols),
        merchant_key,
        count_cols,
    )
    rolling_counts = daily_counts.withColumns(
        {
            f"{name}_7d": trailing_sum(name, merchant_key, 0, 6)
            for name in ("purchases", "redemptions")
        }
    )
    coupon_share = F.try_divide("redemptions_7d", "purchases_7d").alias(
        "coupon_share_7d"
    )
    return rolling_counts.select(
        *merchant_key,
        F.col("day").alias("activity_day"),
        *count_cols,
        "purchases_7d",
        coupon_share,
    )


def return_after_first_purchase(
    spark: SparkSession, data_dir: str, end_date: date = LOG_END
) -> DataFrame:
    """Compare each merchant's repeat purchase rate for customers acquired with and without a coupon.

    Only customers with a full 30-day observation window by ``end_date`` are included.
    """
    pair_key = ["user_id", "merchant_id"]
    purchases = offline_log(spark, data_dir).filter(is_purchase())
    purchase_days = purchases.select(
        *pair_key, "date", has_coupon().alias("coupon")
    ).distinct()
    purchase_days = purchase_days.withColumn(
        "first_day", F.min("date").over(Window.partitionBy(*pair_key))
    )
    days_since_first = F.datediff("date", "first_day")
    is_repeat_purchase = days_since_first.between(1, RETURN_WITHIN_DAYS)
    customers = (
        purchase_days.filter(F.date_add("first_day", RETURN_WITHIN_DAYS) <= end_date)
        .groupBy(*pair_key)
        .agg(
            F.bool_or((days_since_first == 0) & F.col("coupon")).alias("with_coupon"),
            F.bool_or(is_repeat_purchase).alias("returned"),
            F.bool_or(is_repeat_purchase & ~F.col("coupon")).alias(
                "returned_full_price"
            ),
        )
    )
    totals = customers.groupBy("merchant_id", "with_coupon").agg(
        F.count("*").alias("customers"),
        *(F.count_if(name).alias(name) for name in ("returned", "returned_full_price")),
    )
    return totals.withColumn("return_rate", F.col("returned") / F.col("customers"))


def similar_merchants(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each merchant's nearest neighbours by Jaccard similarity of their buyers, as partners for joint coupons."""
    neighbours = closest_merchants(
        offline_log(spark, data_dir).filter(is_purchase()), count
    )
    report = neighbours.withColumnsRenamed(
        {"partner_id": "similar_merchant_id", "shared": "shared_buyers"}
    )
    return report.select(
        "merchant_id", "rank_no", "similar_merchant_id", "shared_buyers", "jaccard"
    )


def loyalty_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster merchants and users linked by redemptions on multiple days, to show who competes for repeat customers."""
    redemptions = (
        offline_log(spark, data_dir)
        .filter(is_redemption())
        .groupBy("user_id", "merchant_id")
    )
    links = redemptions.agg((F.min("date") < F.max("date")).alias("regular")).filter(
        "regular"
    )
    # An edge from each of a user's merchants to the one with the lowest ID connects them all, with one edge per link.
    anchor_merchants = links.groupBy("user_id").agg(F.min("merchant_id").alias("home"))
    links = materialize(lookup(links, anchor_merchants, ["user_id"]))
    components = connected_components(
        links.select(F.col("home").alias("a"), F.col("merchant_id").alias("b"))
    )

    users = links.filter(F.col("merchant_id") == F.col("home")).select(
        F.lit("user"), "user_id", "home"
    )
    merchants = links.select(F.lit("merchant"), "merchant_id", "merchant_id").distinct()
    members = stack(
        df.toDF("member_kind", "member_id", "node") for df in (users, merchants)
    )
    members = materialize(lookup(members, components, ["node"]))
    is_merchant = F.col("member_kind") == "merchant"
    clusters = members.groupBy("component").agg(
        F.min(F.when(is_merchant, F.col("member_id"))).alias("cluster_id"),
        F.count_if(~is_merchant).alias("cluster_users"),
        F.count_if(is_merchant).alias("cluster_merchants"),
    )
    return lookup(members, clusters, ["component"]).drop("node", "component")


def user_merchant_factors(
    spark: SparkSession, data_dir: str, end_date: date = LAST_MATURE_LABEL_DATE
) -> DataFrame:
    """Decompose redemption rates into user and merchant factors, which are more reliable for keys with few receipts."""
    pairs = read_receipts_until(spark, data_dir, end_date).groupBy(
        "user_id", "merchant_id"
    )
    factors = solve_factors(
        pairs.agg(
            F.count("*").alias("receipts"),
            F.count_if(redeemed_in_time()).alias("redeemed"),
        )
    )
    return stack(
        df.withColumnRenamed(f"{entity}_id", "key_id").select(
            F.lit(entity).alias("key_kind"), "*"
        )
        for entity, df in (("user", factors.users), ("merchant", factors.merchants))
    )
