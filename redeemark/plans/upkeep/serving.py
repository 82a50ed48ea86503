"""The user profile serving table for online scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from redeemark.operators.folds import SCORING_FOLD, SECOND_FOLD, Fold
from redeemark.operators.profiles import extract_activity, build_user_profile
from redeemark.plans.features.inputs import history
from redeemark.schemas import USER_FEATURES, USER_TABLE, from_struct_type
from redeemark.sources.keyed import KeyedTable, compute_changes
from redeemark.sources.tables import PartitionedTable
from redeemark.sources.workspace import new_temp_path


def refresh_user_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: Fold = SECOND_FOLD,
    target: Fold = SCORING_FOLD,
) -> DataFrame:
    """Upsert the next history window's user profiles into the serving table, and publish and return the changes.

    A new table is initialized from the ``start`` fold's window. Once it reaches ``target``, reruns produce no changes.
    """
    out_dir = out_dir or new_temp_path(spark, "upkeep")
    serving_table = get_serving_table(spark, out_dir)
    serving_table.load(_profiles(spark, data_dir, start))

    changes = compute_changes(
        serving_table.read(), _profiles(spark, data_dir, target), serving_table.keys
    )
    changelog = PartitionedTable(
        spark,
        f"{out_dir}/user_profile_changes",
        from_struct_type(changes.schema),
        "batch",
    )
    batch_id = changelog.write(changes)
    serving_table.upsert(changelog.read([batch_id]), batch_id)
    return changelog.read([batch_id]).select("user_id", "change_kind", *USER_FEATURES)


def get_serving_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the table that stores the user profiles for the current history window."""
    return KeyedTable(spark, f"{out_dir}/user_profiles", USER_TABLE, ["user_id"])


def _profiles(spark: SparkSession, data_dir: str, fold: Fold) -> DataFrame:
    return build_user_profile(
        extract_activity(history(spark, data_dir, [fold]).drop("fold"))
    )
