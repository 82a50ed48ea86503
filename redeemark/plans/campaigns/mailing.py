"""Allocate coupons for a mailing, with limited stock per offer and at most one coupon per user."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from redeemark.models.store import load_stored_model
from redeemark.operators.allocation import granted_claims, add_priority_order
from redeemark.operators.folds import SCORING_FOLD
from redeemark.operators.joins import lookup
from redeemark.plans.campaigns.offers import SEND_DATE, get_current_offers, score_offers
from redeemark.plans.features.inputs import history
from redeemark.schemas import TEXT
from redeemark.sources.csv_files import read_csv_table
from redeemark.sources.formats import CSV
from redeemark.sources.logs import scoring_log
from redeemark.sources.tables import publish_version
from redeemark.sources.workspace import new_temp_path, materialize, working_tables

OFFER_KEY = ["merchant_id", "discount_rate"]
STOCK_COLUMNS = {"merchant_id": LongType(), "discount_rate": TEXT, "stock": LongType()}


def allocate_coupon_stock(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    stock: DataFrame | str | None = None,
    day: date = SEND_DATE,
) -> DataFrame:
    """Allocate each offer's coupons using the stored model's scores for ``day``, and write the send list.

    ``stock`` is a DataFrame or CSV path with ``merchant_id``, ``discount_rate`` and ``stock`` columns. It defines the
    offers, and rows for the same offer are summed. By default, each scoring log row counts as one coupon. Returns the
    result of :func:`allocate_offers` and writes the recipients to ``send_list`` as CSV.
    """
    if stock is None:
        stock = scoring_log(spark, data_dir).withColumn("stock", F.lit(1))
    elif isinstance(stock, str):
        stock = read_csv_table(spark, stock, STOCK_COLUMNS)
    history_df = history(spark, data_dir, [SCORING_FOLD]).drop("fold")
    allocations = allocate_offers(
        score_offers(
            history_df,
            get_current_offers(stock),
            load_stored_model(spark, data_dir, model_dir),
            day,
        ),
        stock,
    )
    publish_version(
        send_list(allocations, day),
        f"{out_dir or new_temp_path(spark, 'mailing')}/send_list",
        CSV,
    )
    return allocations


def allocate_offers(scored_df: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the offer allocated to each user in ``scored_df``, with its rank among their offers as ``choice_no``.

    User-offer pairs are allocated greedily by descending ``raw_score``, provided the user has no coupon yet and the
    offer has stock left. Ties are broken by user, merchant and discount text. An offer without stock is never
    allocated, but still counts towards ``choice_no``. Users without an allocation get nulls.
    """
    with ExitStack() as exit_stack:
        with working_tables(exit_stack):
            stock_totals = stock.groupBy(*OFFER_KEY).agg(
                F.sum("stock").cast("long").alias("stock")
            )
            offers = add_priority_order(
                stock_totals, [F.col(name) for name in OFFER_KEY]
            ).withColumnRenamed("turn", "item")
            # Materialize first, or sampling the range partition bounds would score every pair twice.
            scored_with_stock = materialize(lookup(scored_df, offers, OFFER_KEY))
            ranked_pairs = add_priority_order(
                scored_with_stock,
                [F.desc("raw_score"), *map(F.col, ["user_id", *OFFER_KEY])],
            )
            grants = granted_claims(
                ranked_pairs.withColumnsRenamed(
                    {"user_id": "taker", "merchant_id": "market"}
                )
            )
        rank = F.col("turn")
        granted_rank = F.col("granted_turn")
        # Aggregating structs requires a sort, so keep only each user's pairs up to and including the allocated one.
        recipient_pairs = lookup(
            ranked_pairs, grants.toDF("user_id", "granted_turn"), ["user_id"], "inner"
        )
        allocated_offer = F.max(
            F.when(rank == granted_rank, F.struct(*OFFER_KEY, "raw_score"))
        ).alias("won")
        recipients = (
            recipient_pairs.filter(rank <= granted_rank)
            .groupBy("user_id")
            .agg(allocated_offer, F.count("*").alias("choice_no"))
        )
        allocations = lookup(
            ranked_pairs.select("user_id").distinct(), recipients, ["user_id"]
        )
        return materialize(
            allocations.select("user_id", "won.*", F.col("choice_no").cast("int"))
        )


def send_list(allocations: DataFrame, day: date) -> DataFrame:
    """Return one row per allocated coupon with its ``send_date``, ordered by offer and then by user."""
    recipients = allocations.filter(F.col("choice_no").isNotNull())
    return recipients.select(
        *OFFER_KEY, "user_id", F.lit(day).alias("send_date")
    ).orderBy(*OFFER_KEY, "user_id")
