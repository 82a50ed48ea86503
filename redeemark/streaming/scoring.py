"""Score receipts as they arrive."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.models.scoring import raw_score
from redeemark.models.store import load_stored_model
from redeemark.models.trees import Ensemble
from redeemark.operators.assembly import add_weekday_flags, attach_profiles
from redeemark.operators.coupons import add_calendar_fields, decode_discounts
from redeemark.operators.folds import SCORING_FOLD, Fold, get_scoring_receipts
from redeemark.operators.profiles import Profiles, extract_activity
from redeemark.operators.tallies import COPIES, count_copies, expand_copies
from redeemark.parallel import run_concurrently
from redeemark.plans.features.inputs import history
from redeemark.schemas import CONTEXT_FEATURES, DAY, DOUBLE, LONG, from_struct_type
from redeemark.sources.keyed import KeyedTable
from redeemark.sources.tables import PartitionedTable
from redeemark.sources.workspace import cached
from redeemark.streaming.arrivals import replay_table
from redeemark.streaming.sinks import RunningJob, StreamWorkspace

SCORE_COLUMNS = {
    "user_id": LONG,
    "merchant_id": LONG,
    "coupon_id": LONG,
    "date_received": DAY,
    "raw_score": DOUBLE,
}

_PROFILE_KEYS = (["merchant_id"], ["user_id"], ["user_id", "merchant_id"])


class StoredProfiles(NamedTuple):
    """The merchant, user and user-merchant profile tables. Each batch reads only the rows matching its keys."""

    merchants: KeyedTable
    users: KeyedTable
    pairs: KeyedTable

    def of(self, receipts: DataFrame) -> Profiles:
        """Look up the profiles for the keys in ``receipts``."""
        return Profiles(
            *(table.rows_of(receipts.select(*table.keys).distinct()) for table in self)
        )


def stream_score_receipts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each receipt on arrival using the stored profiles and model, without look-ahead."""
    workspace = StreamWorkspace.at(spark, out_dir)
    profiles = get_or_create_profiles(workspace, data_dir)
    model = load_stored_model(spark, data_dir, model_dir)
    return start_scoring(
        replay_table(workspace, data_dir, "scoring_log"), profiles, model, workspace
    ).finish()


def start_scoring(
    receipts: DataFrame,
    profiles: StoredProfiles,
    model: Ensemble,
    workspace: StreamWorkspace,
) -> RunningJob:
    """Start a stateless query that appends each receipt's raw score to the ``scores`` table."""
    scores_table = PartitionedTable(
        workspace.spark, f"{workspace.path}/scores", SCORE_COLUMNS, "batch"
    )
    score_col = raw_score(model)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            build_arrival_features(batch_df, profiles)
            .withColumn("raw_score", score_col)
            .select(*SCORE_COLUMNS, COPIES)
        ) as scored:
            scores_table.write(expand_copies(scored), batch_id)

    return RunningJob(
        [workspace.for_each_batch(receipts, "scores", score_batch)], scores_table.read
    )


def build_arrival_features(receipts: DataFrame, profiles: StoredProfiles) -> DataFrame:
    """Return receipt counts with the features known on arrival. Context features need later receipts, so are null."""
    decoded = add_calendar_fields(
        decode_discounts(count_copies(get_scoring_receipts(receipts)))
    )
    null_context_features = {
        name: F.lit(None).cast(dtype) for name, dtype in CONTEXT_FEATURES.items()
    }
    return add_weekday_flags(
        attach_profiles(decoded, profiles.of(receipts))
    ).withColumns(null_context_features)


def get_or_create_profiles(
    workspace: StreamWorkspace, data_dir: str, fold: Fold = SCORING_FOLD
) -> StoredProfiles:
    """Return the fold's profiles, writing them to the workspace on the first run to avoid recomputing per batch."""

    def write_profile(name: str, df: DataFrame, keys: list[str]) -> KeyedTable:
        table = KeyedTable(
            workspace.spark,
            f"{workspace.path}/profiles/fold_{fold.number}/{name}",
            from_struct_type(df.schema),
            keys,
        )
        table.load(df)
        return table

    profiles = Profiles.of(
        extract_activity(history(workspace.spark, data_dir, [fold]).drop("fold"))
    )
    write_tasks = (
        partial(write_profile, *args)
        for args in zip(StoredProfiles._fields, profiles, _PROFILE_KEYS)
    )
    return StoredProfiles(*run_concurrently(workspace.spark, write_tasks))
