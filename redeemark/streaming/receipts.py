"""Per-user views over the receipt stream, where a late receipt updates earlier rows.

A single state row per user would have to hold a shared card's entire receipt history. Instead, each batch is merged
into the stored receipt counts of the affected users, and their rows are recomputed by the batch operators, which
handle such skewed keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redeemark.operators.context import receipt_context
from redeemark.operators.folds import get_scoring_receipts
from redeemark.operators.joins import lookup, stack
from redeemark.operators.tallies import COPIES, count_copies
from redeemark.schemas import CONTEXT_TABLE, DAY, LONG, RECEIPT_KEY, Columns
from redeemark.sources.keyed import REMOVED, KeyedTable
from redeemark.streaming.arrivals import replay_table
from redeemark.streaming.sinks import RunningJob, StreamWorkspace

# A longer gap between a user's consecutive receipts ends the burst.
MAX_BURST_GAP_DAYS = 3

_RECEIPT_COLUMNS = {**RECEIPT_KEY, "merchant_id": LONG}
_BURST_COLUMNS = {
    "user_id": LONG,
    "first_day": DAY,
    "last_day": DAY,
    "receipts": LONG,
    "coupons": LONG,
    "merchants": LONG,
}


def stream_receipt_context(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain context features for incoming receipts, updating the counts, flags and gaps of earlier receipts."""
    workspace = StreamWorkspace.at(spark, out_dir)
    return start_receipt_context(
        replay_table(workspace, data_dir, "scoring_log"), workspace
    ).finish()


def stream_receipt_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's incoming receipts into bursts to detect coupon hoarding."""
    workspace = StreamWorkspace.at(spark, out_dir)
    return start_receipt_bursts(
        replay_table(workspace, data_dir, "scoring_log"), workspace
    ).finish()


def start_receipt_context(
    receipts: DataFrame, workspace: StreamWorkspace
) -> RunningJob:
    """Start a query that maintains the ``receipt_context`` table."""
    return _start_user_view(
        receipts, workspace, "receipt_context", CONTEXT_TABLE, receipt_context
    )


def start_receipt_bursts(receipts: DataFrame, workspace: StreamWorkspace) -> RunningJob:
    """Start a query that maintains the ``receipt_bursts`` table. Bursts that grow or merge are replaced."""
    return _start_user_view(
        receipts, workspace, "receipt_bursts", _BURST_COLUMNS, receipt_bursts
    )


def receipt_bursts(
    tallies: DataFrame, max_pause: int = MAX_BURST_GAP_DAYS
) -> DataFrame:
    """Aggregate receipts by user and burst, a sequence of receipt dates with gaps of at most ``max_pause`` days."""
    receipt_date = F.col("date_received")
    user_window = Window.partitionBy("user_id").orderBy("date_received")
    is_same_burst = (
        F.datediff(receipt_date, F.lag(receipt_date).over(user_window)) <= max_pause
    )
    user_dates = (
        tallies.select("user_id", receipt_date)
        .distinct()
        .withColumn("opens", F.when(is_same_burst, None).otherwise(receipt_date))
    )
    user_dates = user_dates.withColumn("first_day", F.max("opens").over(user_window))
    return (
        lookup(tallies, user_dates, ["user_id", "date_received"])
        .groupBy("user_id", "first_day")
        .agg(
            F.max(receipt_date).alias("last_day"),
            F.sum(COPIES).alias("receipts"),
            F.count_distinct("coupon_id").alias("coupons"),
            F.count_distinct("merchant_id").alias("merchants"),
        )
    )


def _start_user_view(
    receipts: DataFrame,
    workspace: StreamWorkspace,
    name: str,
    columns: Columns,
    build_view: Callable[[DataFrame], DataFrame],
) -> RunningJob:
    counts_table = KeyedTable(
        workspace.spark,
        f"{workspace.path}/{name}_tallies",
        {**_RECEIPT_COLUMNS, COPIES: LONG},
        ["user_id"],
    )
    view = KeyedTable(workspace.spark, f"{workspace.path}/{name}", columns, ["user_id"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_counts = counts_table.rows_of(batch_df.select("user_id").distinct())
        counts_table.upsert(
            count_copies(
                stack([existing_counts, count_copies(batch_df, _RECEIPT_COLUMNS)])
            ),
            batch_id,
        )
        view.upsert(
            build_view(counts_table.changes([batch_id]).drop(REMOVED)), batch_id
        )

    return RunningJob(
        [workspace.for_each_batch(get_scoring_receipts(receipts), name, upsert_batch)],
        view.read,
    )
