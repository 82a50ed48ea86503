"""Coupon redemption reports by campaign, by offer type, and over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redeemark.functions import discounts, outcomes
from redeemark.functions.days import LOG_END, day_of_week
from redeemark.functions.outcomes import (
    HORIZON_DAYS,
    LAST_MATURE_LABEL_DATE,
    has_coupon,
    redeemed_in_time,
)
from redeemark.operators.profiles import known_distance
from redeemark.sources.logs import offline_log, online_log, read_receipts_until
from redeemark.sources.workspace import materialize


def coupon_campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reach, redemption and cost per merchant and coupon."""
    campaign_key = ["merchant_id", "coupon_id"]
    delay = F.col("delay")
    receipts = offline_log(spark, data_dir).filter(outcomes.is_dated_receipt())
    receipts = receipts.withColumn("delay", outcomes.redemption_delay())
    saving = F.when(outcomes.is_purchase(), discounts.saving(F.col("discount_rate")))
    totals = receipts.groupBy(*campaign_key).agg(
        F.min("date_received").alias("first_received"),
        F.max("date_received").alias("last_received"),
        F.count("*").alias("receipts"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(delay <= HORIZON_DAYS).alias("redeemed_in_time"),
        F.count_if(delay > HORIZON_DAYS).alias("redeemed_late"),
        (F.count_if(delay <= HORIZON_DAYS) / F.count("*")).alias("redemption_rate"),
        F.zeroifnull(F.sum(saving)).alias("saved"),
    )
    # Compute the median on redemptions only, because it keeps a counter per distinct delay and sorts its input.
    median_delays = (
        receipts.filter(outcomes.is_purchase())
        .groupBy(*campaign_key)
        .agg(F.median(delay).alias("median_delay"))
    )
    return (
        totals.join(median_delays, campaign_key, "left")
        .withColumn("total_saving", F.col("saved"))
        .drop("saved")
    )


def redemption_cube(
    spark: SparkSession, data_dir: str, end_date: date = LAST_MATURE_LABEL_DATE
) -> DataFrame:
    """Break the 15-day redemption rate down by minimum spend, distance and weekday, with all subtotals."""
    discount = F.col("discount_rate")
    min_spend = discounts.minimum_spend(discount).cast("string")
    spend = F.when(discounts.is_rate_offer(discount), "none").otherwise(min_spend)
    dimensions = {
        "spend": spend,
        "distance": known_distance(),
        "weekday": day_of_week(F.col("date_received")),
    }
    receipts = read_receipts_until(spark, data_dir, end_date).select(
        *(
            F.coalesce(value.cast("string"), F.lit("unknown")).alias(name)
            for name, value in dimensions.items()
        ),
        "user_id",
        dimensions["weekday"].alias("day_no"),
        redeemed_in_time().alias("in_time"),
    )
    # Encode each user's weekdays as a bitmask, to avoid a row per weekday and another for their subtotal.
    user_grouping_sets = [
        ["user_id", *cols]
        for cols in (["spend", "distance"], ["spend"], ["distance"], [])
    ]
    group_counts = receipts.groupingSets(
        [list(dimensions), *user_grouping_sets], "user_id", *dimensions
    ).agg(
        F.bit_or(F.expr("shiftleft(1, day_no)")).alias("weekdays"),
        F.count("*").alias("receipts"),
        F.count_if("in_time").alias("redeemed"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("receipts", "redeemed")]
    bitmask_counts = materialize(
        group_counts.groupBy(*dimensions, "weekdays").agg(
            F.count("*").alias("users"), *sum_exprs
        )
    )
    totals = (
        bitmask_counts.filter(F.col("weekday").isNotNull())
        .cube(*dimensions)
        .agg(*sum_exprs)
    )

    weekday_labels = [
        F.when(F.getbit("weekdays", F.lit(day)) == 1, str(day)) for day in range(1, 8)
    ]
    exploded_weekday = F.explode(
        F.array_compact(F.array(F.lit("all"), *weekday_labels))
    )
    user_counts = bitmask_counts.filter(F.col("weekday").isNull()).withColumn(
        "weekday", exploded_weekday
    )
    user_counts = user_counts.groupBy(*dimensions).agg(F.sum("users").alias("users"))
    cube_df = totals.fillna("all").join(user_counts.fillna("all"), list(dimensions))
    rate = (F.col("redeemed") / F.col("receipts")).alias("redemption_rate")
    return cube_df.select(*dimensions, "receipts", "users", "redeemed", rate)


def redemption_delay_curve(
    spark: SparkSession, data_dir: str, end_date: date = LOG_END
) -> DataFrame:
    """Estimate the cumulative share of coupons redeemed by days since receipt, to validate the 15-day horizon.

    Uses the Kaplan-Meier estimator. Coupons still unredeemed on ``end_date`` are right-censored.
    """
    discount = F.col("discount_rate")
    offer_type = F.when(discounts.is_threshold_offer(discount), "threshold").when(
        discounts.is_rate_offer(discount), "rate"
    )
    observation_end = F.least("date", F.lit(end_date))
    duration_counts = read_receipts_until(spark, data_dir, end_date).groupBy(
        offer_type.otherwise("unknown").alias("offer_kind"),
        F.greatest(F.datediff(observation_end, "date_received"), F.lit(0)).alias(
            "delay_days"
        ),
    )
    duration_counts = duration_counts.agg(
        F.count("*").alias("leaving"),
        F.count_if(F.col("date") <= end_date).alias("redeemed"),
    )

    offer_window = Window.partitionBy("offer_kind")
    risk_table = duration_counts.withColumn(
        "at_risk", F.sum("leaving").over(offer_window.orderBy(F.desc("delay_days")))
    )
    survival_prob = F.product(1 - F.col("redeemed") / F.col("at_risk")).over(
        offer_window.orderBy("delay_days")
    )
    return risk_table.filter(F.col("redeemed") > 0).select(
        "offer_kind",
        "delay_days",
        "at_risk",
        "redeemed",
        (1 - survival_prob).alias("cumulative_share"),
    )


def online_coupon_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each online merchant's conversion funnel: first click, coupon receipt, redemption within 15 days."""
    received_date = F.when(has_coupon(), F.col("date_received"))
    # If any coupon was received on or after the first click, the latest one was, so no self-join is needed.
    visitors = (
        online_log(spark, data_dir)
        .groupBy("merchant_id", "user_id")
        .agg(
            F.min(F.when(outcomes.is_click(), F.col("date"))).alias("first_click"),
            F.max(received_date).alias("last_coupon"),
            F.max(
                F.when(
                    outcomes.is_online_purchase() & redeemed_in_time(), received_date
                )
            ).alias("last_redeemed_coupon"),
        )
    )
    funnel = (
        visitors.filter(F.col("first_click").isNotNull())
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("clicked_users"),
            F.count_if(F.col("last_coupon") >= F.col("first_click")).alias(
                "coupon_users"
            ),
            F.count_if(F.col("last_redeemed_coupon") >= F.col("first_click")).alias(
                "redeeming_users"
            ),
        )
    )
    return funnel.withColumn(
        "conversion", F.col("redeeming_users") / F.col("clicked_users")
    )
