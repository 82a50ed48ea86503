"""Select the offer that each user is most likely to redeem, before any coupon is sent."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.functions.discounts import price_share
from redeemark.models.scoring import variant_scores
from redeemark.models.store import load_stored_model
from redeemark.models.trees import Ensemble
from redeemark.operators.assembly import add_weekday_flags, attach_profiles
from redeemark.operators.context import add_single_receipt_context
from redeemark.operators.coupons import add_calendar_fields, decode_discounts
from redeemark.operators.folds import SCORING_FOLD
from redeemark.operators.joins import fan_out, lookup
from redeemark.operators.profiles import build_history_profiles, known_distance
from redeemark.plans.features.inputs import history
from redeemark.sources.logs import scoring_log

SEND_DATE = date(2016, 8, 1)

# Approximate number of a merchant's offers packed into one row. Does not affect the result.
OFFERS_PER_BUCKET = 16

# The model inputs that vary between offers for the same user and merchant.
_OFFER_INPUTS = ("discount_rate", "discount_man", "discount_jian", "is_man_jian")


def next_best_offer(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    day: date = SEND_DATE,
) -> DataFrame:
    """Score every offer from each user's merchants as if received on ``day``, and return the best offer per user."""
    history_df = history(spark, data_dir, [SCORING_FOLD]).drop("fold")
    offers = get_current_offers(scoring_log(spark, data_dir))
    return select_best_offers(
        score_offers(
            history_df, offers, load_stored_model(spark, data_dir, model_dir), day
        )
    )


def get_current_offers(receipts: DataFrame) -> DataFrame:
    """Return each merchant's distinct discount texts that lower the price without making the purchase free."""
    price_fraction = price_share(F.col("discount_rate"))
    return (
        receipts.select("merchant_id", "discount_rate")
        .distinct()
        .filter((price_fraction > 0) & (price_fraction < 1))
    )


def score_offers(
    history_df: DataFrame, offers: DataFrame, model: Ensemble, day: date
) -> DataFrame:
    """Compute each offer's ``raw_score`` for every user who has activity at its merchant in ``history_df``.

    Each user-offer pair is treated as the user's only receipt, at the minimum known user-merchant distance. Offers are
    joined last, with a large merchant's users spread across tasks to avoid skew, and are scored in buckets. As a
    result, no shuffle or sort processes one row per pair.
    """
    visits = history_df.groupBy("user_id", "merchant_id").agg(
        F.min(known_distance()).alias("distance")
    )
    profiles = build_history_profiles(history_df)
    event_count = F.zeroifnull("total_sales") + F.col("total_coupon")
    skew_join = partial(
        fan_out,
        sizes=profiles.merchants.withColumn("rows", event_count),
        spread_by="user_id",
    )
    merchant_offers = lookup(
        _bucket_offers(offers), profiles.merchants, ["merchant_id"], "inner"
    )
    enriched_visits = attach_profiles(
        visits, profiles._replace(merchants=merchant_offers), skew_join
    )
    receipts = add_single_receipt_context(
        enriched_visits.withColumn("date_received", F.lit(day))
    )
    features_df = add_weekday_flags(add_calendar_fields(receipts))
    scores = variant_scores(model, F.col("bundle"), _OFFER_INPUTS).alias("raw_score")
    scored_df = features_df.select(
        "user_id", "merchant_id", F.col("bundle.offer").alias("discount_rate"), scores
    )
    # Buckets are never empty. inline_outer stops Spark from adding a non-empty filter, which would score each one twice.
    return scored_df.select(
        "user_id",
        "merchant_id",
        F.inline_outer(F.arrays_zip("discount_rate", "raw_score")),
    )


def select_best_offers(scored_df: DataFrame) -> DataFrame:
    """Return each user's highest-scoring offer and number of ``offers``, breaking ties by merchant, then discount text.

    Aggregating structs sorts the whole input, so each Arrow batch is first reduced to one row per user.
    """
    pairs = scored_df.select("user_id", "merchant_id", "discount_rate", "raw_score")
    best_per_batch = pairs.mapInArrow(
        _select_best_per_batch,
        pairs.withColumn("offers", F.lit(None).cast("long")).schema,
    )
    sort_key = F.struct(
        (-F.col("raw_score")).alias("order"),
        "merchant_id",
        "discount_rate",
        "raw_score",
    )
    best_offers = best_per_batch.groupBy("user_id").agg(
        F.min(sort_key).alias("best"), F.sum("offers").alias("offers")
    )
    return best_offers.select(
        "user_id", "best.merchant_id", "best.discount_rate", "best.raw_score", "offers"
    )


def _select_best_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Sort null merchants first to match Spark; Arrow sorts nulls last by default.
    tie_breakers = [
        (name, "ascending") for name in ("has_merchant", "merchant_id", "discount_rate")
    ]
    for batch in batches:
        flagged_batch = batch.append_column(
            "has_merchant", batch["merchant_id"].is_valid()
        )
        sorted_batch = flagged_batch.sort_by(
            [("raw_score", "descending"), *tie_breakers]
        ).drop_columns("has_merchant")
        row_indices = pa.table(
            {"user_id": sorted_batch["user_id"], "place": np.arange(len(sorted_batch))}
        )
        user_stats = row_indices.group_by("user_id", use_threads=False).aggregate(
            [("place", "min"), ("place", "count")]
        )
        best_offers = sorted_batch.take(user_stats["place_min"].combine_chunks())
        yield best_offers.append_column(
            "offers", user_stats["place_count"].combine_chunks()
        )


def _bucket_offers(offers: DataFrame) -> DataFrame:
    """Hash each merchant's decoded offers into buckets, so that a long list is never collected into a single row."""
    bucket_counts = offers.groupBy("merchant_id").agg(
        F.ceil(F.count("*") / OFFERS_PER_BUCKET).alias("bundles")
    )
    bucket_id = F.pmod(F.xxhash64("offer"), F.col("bundles")).alias("bundle_no")
    decoded_offers = decode_discounts(
        offers.withColumn("offer", F.col("discount_rate"))
    )
    buckets = lookup(decoded_offers, bucket_counts, ["merchant_id"]).groupBy(
        "merchant_id", bucket_id
    )
    return buckets.agg(
        F.collect_list(F.struct("offer", *_OFFER_INPUTS)).alias("bundle")
    ).drop("bundle_no")
