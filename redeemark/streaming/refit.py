"""Streaming scoring with incremental training of the ranker."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.functions.fields import read_day
from redeemark.functions.outcomes import (
    HORIZON_DAYS,
    is_dated_receipt,
    redeemed_in_time,
)
from redeemark.models.boosting import fit_model
from redeemark.models.scoring import raw_score
from redeemark.models.settings import REFIT, BoostSettings
from redeemark.models.store import ModelStore, load_stored_model
from redeemark.models.trees import Ensemble
from redeemark.operators.feed import with_reported_date
from redeemark.operators.joins import stack
from redeemark.operators.tallies import COPIES, expand_copies
from redeemark.plans.training.runs import has_both_classes
from redeemark.schemas import DAY, INT, LONG, OFFLINE_FEED, RECEIPT_KEY, SCORING_SET
from redeemark.sources.keyed import REMOVED, KeyedTable, by_receipt_week
from redeemark.sources.literals import create_literal_df
from redeemark.sources.logs import read_raw_table, parse_log
from redeemark.sources.tables import PartitionedTable
from redeemark.sources.workspace import materialize, working_tables
from redeemark.streaming.arrivals import replay_in_periods
from redeemark.streaming.scoring import (
    SCORE_COLUMNS,
    StoredProfiles,
    build_arrival_features,
    get_or_create_profiles,
)
from redeemark.streaming.sinks import RunningJob, StreamWorkspace
from redeemark.streaming.till_feed import ALLOWED_LATENESS_DAYS

# A receipt's label is mature once its redemption window and the allowed lateness have passed.
LABEL_MATURITY_DAYS = HORIZON_DAYS + ALLOWED_LATENESS_DAYS + 1

# An update may train on a single day's receipts, so require the weight of about 30 rows per leaf.
ONLINE_REFIT_SETTINGS = replace(REFIT, rounds=3, min_child_weight=30.0)

# The dates on which a replay starts a new batch.
REPLAY_CUTOFFS = (date(2016, 7, 22), date(2016, 7, 27))

_RECEIPT_COLUMNS = {"merchant_id": LONG, **SCORING_SET, COPIES: LONG, "arrived_in": INT}


def stream_refit_ranker(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    cutoffs: Sequence[date] = REPLAY_CUTOFFS,
) -> DataFrame:
    """Refit the ranker as labels mature in the till feed, and score each receipt with the latest model.

    Receipts and messages are replayed in event-time order. The result has one row per dated receipt, with its
    ``raw_score`` and the ``model_version`` that produced it; version 0 is the stored model.
    """
    workspace = StreamWorkspace.at(spark, out_dir)
    profiles = get_or_create_profiles(workspace, data_dir)
    model = load_stored_model(spark, data_dir, model_dir)
    events = stack(
        read_raw_table(spark, data_dir, name)
        for name in ("offline_feed", "scoring_log")
    )
    event_date = F.coalesce(
        F.col("sent_at").cast("date"), read_day(F.col("date_received"))
    )
    ranker = OnlineRanker(workspace, profiles, model, ONLINE_REFIT_SETTINGS)
    query = replay_in_periods(
        workspace, events, "arrivals", event_date, cutoffs, ranker.take_batch
    )
    return RunningJob([query], ranker.scores.read).finish()


def start_refitting(
    events: DataFrame,
    profiles: StoredProfiles,
    model: Ensemble,
    folder: StreamWorkspace,
    settings: BoostSettings = ONLINE_REFIT_SETTINGS,
) -> RunningJob:
    """Score and refit on a combined stream of till messages and receipts; receipts have a null ``message_id``."""
    ranker = OnlineRanker(folder, profiles, model, settings)
    return RunningJob(
        [folder.for_each_batch(events, "refit", ranker.take_batch)], ranker.scores.read
    )


class OnlineRanker:
    """Scores each batch's receipts, then adds trees if labels have matured for another receipt date.

    All state is persisted in the workspace. Batch n may save model version n + 1 but is scored by an earlier version,
    so a score uses only data that arrived before its receipt, and reprocessing a batch is idempotent.
    """

    def __init__(
        self,
        folder: StreamWorkspace,
        profiles: StoredProfiles,
        start: Ensemble,
        settings: BoostSettings,
    ) -> None:
        spark, path = folder.spark, folder.path
        self._profiles = profiles
        self._settings = settings
        self._receipts = KeyedTable(
            spark,
            f"{path}/receipts",
            _RECEIPT_COLUMNS,
            ["date_received", "arrived_in"],
            layout=lambda _: F.unix_date("date_received"),
        )
        self._messages = KeyedTable(
            spark,
            f"{path}/messages",
            OFFLINE_FEED,
            [*RECEIPT_KEY, "message_id"],
            layout=by_receipt_week,
        )
        self.scores = PartitionedTable(
            spark, f"{path}/scores", {**SCORE_COLUMNS, "model_version": INT}, "batch"
        )
        self.models = ModelStore(spark, path)
        self.models.save(start, {"learnt_through": None}, version=0)

    def take_batch(self, events: DataFrame, batch_id: int) -> None:
        """Store one micro-batch, score its receipts and refit on any newly matured labels."""
        is_message = F.col("message_id").isNotNull()
        self._messages.upsert(
            parse_log(events.filter(is_message)).filter(is_dated_receipt()), batch_id
        )
        receipts = build_arrival_features(events.filter(~is_message), self._profiles)
        self._receipts.upsert(
            receipts.withColumn("arrived_in", F.lit(batch_id)), batch_id
        )

        version = self.models.versions.latest(up_to=batch_id)
        model = self.models.load(version)
        scored = expand_copies(self._receipts.changes([batch_id])).withColumn(
            "raw_score", raw_score(model)
        )
        self.scores.write(scored.withColumn("model_version", F.lit(version)), batch_id)
        if not self.models.versions.has(batch_id + 1) and (
            current_event_date := _estimate_current_event_date(events)
        ):
            with working_tables():
                self._learn(
                    model,
                    version,
                    batch_id,
                    current_event_date - timedelta(days=LABEL_MATURITY_DAYS),
                )

    def _learn(
        self, model: Ensemble, version: int, batch_id: int, maturity_cutoff: date
    ) -> None:
        """Refit on mature receipts that have arrived or matured since model ``version`` was trained."""
        candidate_dfs = [
            self._receipts.changes(range(version, batch_id + 1)).drop(REMOVED)
        ]
        if trained_through := self.models.versions.about(version)["learnt_through"]:
            newly_matured_dates = [
                maturity_cutoff - timedelta(offset)
                for offset in range(
                    (maturity_cutoff - date.fromisoformat(trained_through)).days
                )
            ]
            if not newly_matured_dates:
                return
            candidate_dfs.append(
                self._receipts.rows_of(
                    create_literal_df(
                        self.scores.spark,
                        {"date_received": DAY},
                        zip(newly_matured_dates),
                    )
                )
            )

        mature_receipts = (
            stack(candidate_dfs)
            .filter(F.col("date_received") <= maturity_cutoff)
            .drop("arrived_in", COPIES)
        )
        reported_df = with_reported_date(
            mature_receipts.distinct(),
            self._messages.rows_of(mature_receipts.select(*RECEIPT_KEY)),
        )
        train_df = materialize(
            reported_df.withColumn("label", redeemed_in_time().cast("int"))
        )
        if has_both_classes(train_df):
            fit_result = fit_model(train_df, self._settings, start=model)
            self.models.save(
                fit_result.model,
                {"learnt_through": maturity_cutoff.isoformat()},
                batch_id + 1,
            )


def _estimate_current_event_date(events: DataFrame) -> date | None:
    """Return the exact 99th percentile of the ``sent_at`` dates, which is robust to clock skew on a single till."""
    epoch_day = F.percentile(F.unix_date(F.col("sent_at").cast("date")), 0.99)
    return events.agg(F.date_from_unix_date(epoch_day.cast("int"))).first()[0]
