"""Staged build of splits, then feature tables, then assembled sets, each partitioned by fold.

Each stage reads the previous stage's tables and builds only the incomplete folds, all in one Spark job, so rerunning a
build resumes it. Each derived partition records its lineage: the source partitions it was built from.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from redeemark import schemas
from redeemark.operators.assembly import assemble_features
from redeemark.operators.context import receipt_context
from redeemark.operators.coupons import coupon_table
from redeemark.operators.folds import (
    FOLDS,
    Fold,
    candidate_rows,
    get_fold_numbers,
    get_history_rows,
)
from redeemark.operators.joins import stack
from redeemark.operators.profiles import (
    Profiles,
    extract_activity,
    build_merchant_profile,
    build_pair_profile,
    build_user_profile,
)
from redeemark.operators.users import split_users_by_skew
from redeemark.parallel import run_concurrently
from redeemark.sources import files
from redeemark.sources.csv_files import read_csv_header, read_csv_table
from redeemark.sources.formats import CSV, MULTILINE_CSV, PARQUET, FileFormat
from redeemark.sources.split_files import CANDIDATE, HISTORY
from redeemark.sources.tables import PartitionMetadata, PartitionedTable
from redeemark.sources.workspace import new_temp_path

TRAINING_SET = "training_set"
SCORING_SET = "scoring_set"

# Builds a table's rows for the given fold numbers.
TableBuilder = Callable[[list[int]], DataFrame]

# The fold numbers built by a run, keyed by table name.
BuiltFolds = dict[str, list[int]]


class ExternalFold(NamedTuple):
    """A fold whose splits were created by an external tool, so its date windows are unknown."""

    number: int
    is_labelled: bool


class FeatureTable(NamedTuple):
    """A feature table's source split, transformation and output schema."""

    split: str
    derive: Callable[[DataFrame], DataFrame]
    columns: schemas.Columns


def _build_context_table(candidates: DataFrame) -> DataFrame:
    return stack(
        receipt_context(users.rows_of(candidates), users.join)
        for users in split_users_by_skew(candidates)
    )


def _build_user_table(history: DataFrame) -> DataFrame:
    return stack(
        build_user_profile(
            users.tallies_of(extract_activity(history)), users.is_gathered
        )
        for users in split_users_by_skew(history)
    )


FEATURE_TABLES = {
    "receipt_context_features": FeatureTable(
        CANDIDATE, _build_context_table, schemas.CONTEXT_TABLE
    ),
    "coupon_features": FeatureTable(CANDIDATE, coupon_table, schemas.COUPON_TABLE),
    "user_features": FeatureTable(HISTORY, _build_user_table, schemas.USER_TABLE),
    "pair_features": FeatureTable(
        HISTORY, lambda df: build_pair_profile(extract_activity(df)), schemas.PAIR_TABLE
    ),
    "merchant_features": FeatureTable(
        HISTORY,
        lambda df: build_merchant_profile(extract_activity(df)),
        schemas.MERCHANT_TABLE,
    ),
}
_SET_SCHEMAS = {TRAINING_SET: schemas.TRAINING_SET, SCORING_SET: schemas.SCORING_SET}


def read_stage_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of a CSV file or folder using its header, parsing ``yyyyMMdd`` columns as dates.

    If the header has all columns of a split, feature table or assembled set, these come first and use that schema's
    types. The types of all other columns are inferred from their values.
    """
    header = set(read_csv_header(spark, path))
    if not header:
        raise ValueError(f"{path} has no header.")
    table_schemas = [
        *(feature.columns for feature in FEATURE_TABLES.values()),
        *_SET_SCHEMAS.values(),
    ]
    # Scoring candidates have no purchase date, and external tools omit that column.
    undated_schema = {
        name: dtype for name, dtype in schemas.COUPON_TABLE.items() if name != "date"
    }
    known_schemas = [
        schemas.OFFLINE_LOG,
        schemas.SCORING_LOG,
        undated_schema,
        *table_schemas,
    ]
    columns = max(
        (columns for columns in known_schemas if header >= set(columns)),
        key=len,
        default={},
    )
    return read_csv_table(spark, path, columns, whole=True)


@dataclass(frozen=True)
class StageFolder:
    """A folder of stage tables. CSV is human-readable and suits external tools; Parquet is several times cheaper."""

    spark: SparkSession
    path: str
    file_format: FileFormat = PARQUET
    folds: Sequence[Fold | ExternalFold] = FOLDS

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        out_dir: str | None,
        file_format: FileFormat = PARQUET,
        folds: Sequence[Fold | ExternalFold] = FOLDS,
    ) -> StageFolder:
        """Return a stage folder at ``out_dir``, or at a new temporary path if none is given."""
        return cls(spark, out_dir or new_temp_path(spark, "stages"), file_format, folds)

    @classmethod
    def as_found(cls, spark: SparkSession, path: str) -> StageFolder:
        """Open the stage folder at ``path``, detecting its file format (Parquet by default) and any external folds."""
        stages = cls(
            spark,
            path,
            (
                CSV
                if files.find(spark, f"{path}/{{splits,features,sets}}/*.csv")
                else PARQUET
            ),
        )
        candidates = stages.table(CANDIDATE)
        external_folds = [
            ExternalFold(**meta)
            for meta in map(candidates.about, candidates.parts())
            if meta
        ]
        return replace(stages, folds=external_folds or FOLDS)

    def table(self, name: str) -> PartitionedTable:
        """Return the named split, feature table or assembled set, partitioned by fold."""
        file_format = self.file_format
        if name in FEATURE_TABLES:
            stage = "features"
            columns = FEATURE_TABLES[name].columns
        elif name in _SET_SCHEMAS:
            stage, columns = "sets", _SET_SCHEMAS[name]
        else:
            stage, columns = "splits", schemas.OFFLINE_LOG
            file_format = MULTILINE_CSV if file_format == CSV else file_format
        return PartitionedTable(
            self.spark,
            f"{self.path}/{stage}/{name}.{file_format.source}",
            columns,
            "fold",
            file_format,
        )

    def numbered(self, fold_numbers: Collection[int]) -> list[Fold]:
        """Return the folds with the given numbers, for splitting the logs."""
        if any(isinstance(fold, ExternalFold) for fold in self.folds):
            raise ValueError(
                f"The splits in {self.path} came from files, so the windows of their folds are not known."
            )
        return [fold for fold in self.folds if fold.number in fold_numbers]

    def set_folds(self) -> dict[str, list[int]]:
        """Return the fold numbers of the training set and of the scoring set."""
        return {
            TRAINING_SET: [fold.number for fold in self.folds if fold.is_labelled],
            SCORING_SET: [fold.number for fold in self.folds if not fold.is_labelled],
        }

    def derive(self, name: str, fold_numbers: list[int]) -> DataFrame:
        """Compute the given folds of a feature table or assembled set from the previous stage's stored tables."""
        if feature := FEATURE_TABLES.get(name):
            return feature.derive(self.table(feature.split).read_parts(fold_numbers))
        tables = {
            source: self.table(source).read_parts(fold_numbers)
            for source in FEATURE_TABLES
        }
        profiles = Profiles(
            tables["merchant_features"],
            tables["user_features"],
            tables["pair_features"],
        )
        return assemble_features(
            tables["coupon_features"], tables["receipt_context_features"], profiles
        )

    def origins(self, name: str, fold_numbers: Collection[int]) -> PartitionMetadata:
        """Return each fold's lineage: the attempt IDs of the partitions that :meth:`derive` would currently read."""
        sources = (
            [FEATURE_TABLES[name].split] if name in FEATURE_TABLES else FEATURE_TABLES
        )
        attempt_ids = {source: self.table(source).attempts() for source in sources}
        return {
            number: {source: ids.get(number) for source, ids in attempt_ids.items()}
            for number in fold_numbers
        }

    def split_builders(
        self, log: DataFrame, scoring: DataFrame | None
    ) -> dict[str, TableBuilder]:
        """Return the builders that extract the history and candidate splits from the logs."""
        return {
            HISTORY: lambda fold_numbers: get_history_rows(
                log, self.numbered(fold_numbers)
            ),
            CANDIDATE: lambda fold_numbers: candidate_rows(
                log, scoring, self.numbered(fold_numbers)
            ),
        }

    def complete(
        self,
        plans: Mapping[str, tuple[Collection[int], TableBuilder]],
        derived: bool = False,
    ) -> BuiltFolds:
        """Concurrently build the requested folds that each table is missing. If ``derived``, record their lineage."""

        def build_missing_folds(
            name: str, fold_numbers: Collection[int], builder: TableBuilder
        ) -> list[int]:
            table = self.table(name)
            missing = sorted(set(fold_numbers) - set(table.parts()))
            if not missing:
                table.list_files()
                return []
            return table.write_parts(
                builder(missing),
                missing,
                self.origins(name, missing) if derived else None,
            )

        actions = (
            partial(build_missing_folds, name, *plan) for name, plan in plans.items()
        )
        return dict(zip(plans, run_concurrently(self.spark, actions)))

    def write_splits(self, log: DataFrame, scoring: DataFrame | None) -> BuiltFolds:
        """Write each fold's history and candidate splits."""
        fold_numbers = get_fold_numbers(self.folds)
        return self.complete(
            {
                name: (fold_numbers, builder)
                for name, builder in self.split_builders(log, scoring).items()
            }
        )

    def write_feature_tables(
        self, fold_numbers: Collection[int] | None = None
    ) -> BuiltFolds:
        """Write the five feature tables for ``fold_numbers``, defaulting to every fold with splits in the folder."""
        folds_by_table = {
            name: fold_numbers or self.table(feature.split).parts()
            for name, feature in FEATURE_TABLES.items()
        }
        return self._write_derived(folds_by_table)

    def write_model_sets(self) -> BuiltFolds:
        """Write each fold's training or scoring set from its five stored feature tables."""
        return self._write_derived(self.set_folds())

    def write_all(self, log: DataFrame, scoring: DataFrame | None) -> BuiltFolds:
        """Run or resume the whole build."""
        return {
            **self.write_splits(log, scoring),
            **self.write_feature_tables(),
            **self.write_model_sets(),
        }

    def _write_derived(
        self, folds_by_table: Mapping[str, Collection[int]]
    ) -> BuiltFolds:
        plans = {
            name: (fold_numbers, partial(self.derive, name))
            for name, fold_numbers in folds_by_table.items()
        }
        return self.complete(plans, derived=True)
