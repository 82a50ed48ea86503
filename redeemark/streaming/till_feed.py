"""Streaming tables derived from the till (point-of-sale) feed: messages, receipt status and labels, and daily sales."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.functions import outcomes
from redeemark.operators.feed import latest_message
from redeemark.operators.folds import get_scoring_receipts
from redeemark.operators.joins import stack
from redeemark.schemas import RECEIPT_KEY
from redeemark.sources.logs import parse_log
from redeemark.streaming.arrivals import replay_table
from redeemark.streaming.sinks import RunningJob, StreamWorkspace

# A sale reported more than this many days after its date is late.
ALLOWED_LATENESS_DAYS = 3


def stream_feed_dedupe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the till feed into a typed table with exactly one row per message."""
    workspace = StreamWorkspace.at(spark, out_dir)
    return start_message_log(
        replay_table(workspace, data_dir, "offline_feed"), workspace
    ).finish()


def stream_receipt_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each receipt's redemption status as tills report, correct and cancel purchases."""
    workspace = StreamWorkspace.at(spark, out_dir)
    return start_receipt_status(
        replay_table(workspace, data_dir, "offline_feed"), workspace
    ).finish()


def stream_receipt_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label incoming receipts from the till message stream, updating labels as corrections arrive."""
    workspace = StreamWorkspace.at(spark, out_dir)
    receipts, feed = (
        replay_table(workspace, data_dir, name)
        for name in ("scoring_log", "offline_feed")
    )
    return start_receipt_labels(receipts, feed, workspace).finish()


def stream_daily_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate daily sales per merchant from the till feed, and route late messages to a separate table."""
    workspace = StreamWorkspace.at(spark, out_dir)
    return start_daily_sales(
        replay_table(workspace, data_dir, "offline_feed"), workspace
    ).finish()


def start_message_log(feed: DataFrame, folder: StreamWorkspace) -> RunningJob:
    """Append deduplicated messages to the ``messages`` table. The state store holds one ID per message."""
    return folder.append(_deduplicate_messages(parse_log(feed)), "messages")


def start_receipt_status(feed: DataFrame, folder: StreamWorkspace) -> RunningJob:
    """Upsert each receipt's latest message and ``status`` into the ``receipt_status`` table."""
    messages_by_receipt = (
        parse_log(feed).filter(outcomes.is_dated_receipt()).groupBy(*RECEIPT_KEY)
    )
    latest_df = messages_by_receipt.agg(latest_message(["merchant_id", "date"])).select(
        *RECEIPT_KEY, "message.*"
    )
    status = F.when(~outcomes.is_purchase(), "open").when(
        outcomes.redeemed_in_time(), "redeemed"
    )
    status_df = latest_df.select(
        *RECEIPT_KEY,
        "message_id",
        "sent_at",
        "merchant_id",
        "date",
        status.otherwise("redeemed_late").alias("status"),
    )
    return folder.upsert(status_df, "receipt_status", list(RECEIPT_KEY))


def start_receipt_labels(
    receipts: DataFrame, feed: DataFrame, folder: StreamWorkspace
) -> RunningJob:
    """Upsert each receipt's purchase date and label into the ``receipt_labels`` table.

    The two streams are unioned and aggregated by receipt key. Unlike a stream-stream join, this keeps one state row per
    key regardless of duplicates on either side, lets a message arrive before its receipt, and can update emitted rows.
    """
    events = stack(
        [
            get_scoring_receipts(receipts),
            parse_log(feed).filter(outcomes.is_dated_receipt()),
        ]
    )
    receipt_state = events.groupBy(*RECEIPT_KEY).agg(
        F.bool_or(F.col("message_id").isNull()).alias("has_receipt"),
        latest_message(["date"]),
    )
    purchase_dates = receipt_state.filter("has_receipt").select(
        *RECEIPT_KEY, "message.date"
    )
    return folder.upsert(
        purchase_dates.withColumn("label", outcomes.redemption_label()),
        "receipt_labels",
        list(RECEIPT_KEY),
    )


def start_daily_sales(feed: DataFrame, folder: StreamWorkspace) -> RunningJob:
    """Upsert totals into the ``daily_sales`` table, and append late messages to ``late_messages``.

    Lateness is based on send time rather than arrival time, so the totals do not depend on arrival order.
    """
    sales = _deduplicate_messages(parse_log(feed).filter(outcomes.is_purchase()))
    keys = ["merchant_id", "date"]
    is_late = outcomes.reporting_lag() > ALLOWED_LATENESS_DAYS
    totals = sales.groupBy(*keys).agg(
        F.count_if(~is_late).alias("reported_sales"),
        F.count_if(~is_late & outcomes.has_coupon()).alias("coupon_sales"),
        F.count_if(is_late).alias("late_reports"),
    )
    late_messages_job = folder.append(
        _deduplicate_messages(parse_log(feed).filter(is_late)), "late_messages"
    )
    daily_sales_job = folder.upsert(totals, "daily_sales", keys)
    return RunningJob(
        [*daily_sales_job.queries, *late_messages_job.queries], daily_sales_job.read
    )


def _deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``, first within each Arrow batch and then across the stream.

    Streaming deduplication has no map-side step, and a stuck till may send millions of duplicates.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["message_id"], return_index=True)[1])

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        ["message_id"]
    )
