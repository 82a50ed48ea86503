"""Import splits from external tools and export stage tables to them. These jobs do not read the raw logs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from redeemark.models.store import load_stored_model, load_tree_dumps
from redeemark.operators.assembly import rows_to_score
from redeemark.parallel import run_concurrently
from redeemark.plans.features.builds import count_stored_rows
from redeemark.plans.features.refresh import refresh_from_splits
from redeemark.plans.features.stages import (
    FEATURE_TABLES,
    SCORING_SET,
    TRAINING_SET,
    ExternalFold,
    StageFolder,
)
from redeemark.plans.ranking.predictions import export_results, predict
from redeemark.schemas import INT, TEXT
from redeemark.sources.csv_files import write_csv_file
from redeemark.sources.formats import PARQUET, FileFormat
from redeemark.sources.literals import create_literal_df
from redeemark.sources.split_files import (
    CANDIDATE,
    HISTORY,
    SplitFile,
    find_splits,
    read_splits,
)
from redeemark.sources.workspace import new_temp_path


def scan_split_files(spark: SparkSession, split_dir: str) -> DataFrame:
    """Read every split CSV in a folder, tagging its rows with the role and fold parsed from the file name."""
    return read_splits(spark, find_splits(spark, split_dir))


def features_from_split_files(
    spark: SparkSession,
    split_dir: str,
    out_dir: str | None = None,
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Build the five feature tables for every fold in a folder of split CSVs, and count their rows and nulls."""
    stages = _build_stages_from_splits(
        spark, split_dir, out_dir, file_format, with_sets=False
    )
    return count_stored_rows(stages, [HISTORY, CANDIDATE, *FEATURE_TABLES])


def rank_split_files(
    spark: SparkSession,
    split_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Build feature tables and sets from split CSVs, and export the stored model's ranking as a single CSV file.

    Ranks the candidate splits that have no ``date`` column and returns the file's lines with their ``line_no``. The
    model is loaded from ``model_dir`` if given, otherwise from the ``model_trees`` table in ``split_dir``.
    """
    model = load_stored_model(spark, split_dir, model_dir)
    stages = _build_stages_from_splits(
        spark, split_dir, out_dir, file_format, with_sets=True
    )
    ranking = predict(
        rows_to_score(stages.table(SCORING_SET).read(stages.set_folds()[SCORING_SET])),
        model,
    )
    return export_results(
        ranking,
        load_tree_dumps(spark, split_dir, model_dir),
        stages.path,
        single_file=True,
    )


def export_stage_files(
    spark: SparkSession, stage_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each fold of every table in a stage folder as a single CSV file, such as ``user_features2.csv``."""
    stages, out_dir = StageFolder.as_found(spark, stage_dir), out_dir or new_temp_path(
        spark, "stage-files"
    )
    names = [HISTORY, CANDIDATE, *FEATURE_TABLES, TRAINING_SET, SCORING_SET]
    exports = [
        (fold, name, f"{out_dir}/{name}{fold}.csv")
        for name in names
        for fold in stages.table(name).parts()
    ]
    if not exports:
        raise FileNotFoundError(f"There is no complete stage table in {stage_dir}.")

    def export_partition(fold: int, name: str, path: str) -> None:
        df = stages.table(name).read([fold])
        is_scoring = name == CANDIDATE and fold in stages.set_folds()[SCORING_SET]
        write_csv_file(df.drop("date") if is_scoring else df, path)

    run_concurrently(spark, [partial(export_partition, *export) for export in exports])
    return create_literal_df(
        spark, {"fold": INT, "table_name": TEXT, "path": TEXT}, exports
    )


def _build_stages_from_splits(
    spark: SparkSession,
    split_dir: str,
    out_dir: str | None,
    file_format: FileFormat,
    with_sets: bool,
) -> StageFolder:
    """Build the stage tables for all discovered folds. A rerun skips folds whose split files have unchanged rows."""
    splits = find_splits(spark, split_dir)
    stages = StageFolder.at(spark, out_dir, file_format, _infer_folds(splits))

    def read_folds(role: str, fold_numbers: list[int]) -> DataFrame:
        return read_splits(
            spark,
            [
                split
                for split in splits
                if split.role == role and split.fold in fold_numbers
            ],
        )

    refresh_from_splits(
        stages,
        {role: partial(read_folds, role) for role in (HISTORY, CANDIDATE)},
        with_sets,
    )
    return stages


def _infer_folds(splits: Sequence[SplitFile]) -> list[ExternalFold]:
    histories, candidates = (
        {split.fold for split in splits if split.role == role}
        for role in (HISTORY, CANDIDATE)
    )
    if unpaired := sorted(histories ^ candidates):
        raise FileNotFoundError(
            f"Fold {unpaired[0]} has no {CANDIDATE if unpaired[0] in histories else HISTORY} split."
        )
    return [
        ExternalFold(split.fold, "date" in split.header)
        for split in splits
        if split.role == CANDIDATE
    ]
