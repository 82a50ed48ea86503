"""Output tables that are safe under interruptions, reruns, replays and concurrent writes.

A table is a set of numbered partitions: folds, streaming batches or versions. Spark writes a partition's files once, to
``_data/attempt=<id>/<part_column>=<number>``, and they are never moved. The partition is committed as soon as a
one-line file, ``<part_column>=<number>/_commit-<n>/pointer``, references that directory. Each pointer can be created
only once, and the one with the highest ``n`` is current. As a result, an interrupted write leaves either the old
partition or the new one, exactly one of two concurrent writers succeeds, and in-flight reads are unaffected.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.schemas import INT, TEXT, Columns, from_struct_type, to_struct_type
from redeemark.session import (
    MAX_FILE_WRITERS_SETTING,
    planned_as_recommended,
    use_recommended_setting,
)
from redeemark.sources import files
from redeemark.sources.csv_files import resolve_header_columns
from redeemark.sources.file_lists import publish_manifest
from redeemark.sources.formats import PARQUET, FileFormat
from redeemark.sources.literals import create_literal_df

DATA_FOLDER = "_data"
POINTER_FILE = "pointer"
ABOUT_FILE = "_about.json"

# Tables partitioned by these columns have few enough partitions to publish a manifest for plain Spark readers after
# every commit.
_MANIFEST_PARTITION_COLUMNS = ("fold", "version")

# Metadata to store with each partition, keyed by partition ID.
PartitionMetadata = Mapping[int, Mapping[str, Any]]


@dataclass(frozen=True)
class PartitionedTable:
    """A table of atomically written partitions, numbered by ``part_column`` and subpartitioned by ``split_by``."""

    spark: SparkSession
    path: str
    columns: Columns
    part_column: str = "version"
    file_format: FileFormat = PARQUET
    split_by: tuple[str, ...] = ()

    def parts(self, part_ids: Collection[int] | None = None) -> dict[int, str]:
        """Map committed partitions, optionally limited to ``part_ids``, to directories that any tool can read."""
        return {
            part_id: self._folder_of(part_id, commit)
            for part_id, commit in self._commits(part_ids).items()
        }

    def attempts(self) -> dict[int, str]:
        """Return each committed partition's attempt ID, which changes whenever the partition is rewritten."""
        return {
            part_id: folder.split("/")[-2] for part_id, folder in self.parts().items()
        }

    def has(self, part_id: int) -> bool:
        """Return whether the partition is committed."""
        return bool(self._commits([part_id]))

    def latest(self, default: int | None = None, up_to: int | None = None) -> int:
        """Return the highest committed partition ID <= ``up_to``, or ``default``. Older partitions are not read."""
        candidate_ids = [
            part_id for part_id in self._begun() if up_to is None or part_id <= up_to
        ]
        part_id = next(filter(self.has, reversed(candidate_ids)), default)
        if part_id is None:
            raise FileNotFoundError(
                f"There is no complete {self.part_column} in {self.path}."
            )
        return part_id

    def numbers_after(self, part_id: int) -> list[int]:
        """Return the committed partition IDs above ``part_id`` in ascending order. Older partitions are not read."""
        return list(
            self._commits(
                [
                    candidate_id
                    for candidate_id in self._begun()
                    if candidate_id > part_id
                ]
            )
        )

    def write(
        self,
        df: DataFrame,
        part_id: int | None = None,
        about: Mapping[str, Any] | None = None,
    ) -> int:
        """Write ``df`` as one partition (by default the next), preserving row order, and return its ID.

        If ``part_id`` is given, an existing partition is left unchanged, even if it was committed concurrently. A
        conflict on an auto-assigned ID raises instead, since the rows would be lost. ``about`` is stored as JSON.
        """
        if part_id is not None and self.has(part_id):
            self._keep_listed()
            return part_id
        target_id = self.latest(default=0) + 1 if part_id is None else part_id
        folder = f"{self._new_attempt()}/{self.part_column}={target_id}"
        self._save(df, folder)
        if (
            not self._commit(
                {target_id: folder}, {}, {} if about is None else {target_id: about}
            )
            and part_id is None
        ):
            raise FileExistsError(
                f"Another writer has completed {self.part_column} {target_id} of {self.path} meanwhile."
            )
        return target_id

    def write_parts(
        self,
        df: DataFrame,
        part_ids: Collection[int],
        about: PartitionMetadata | None = None,
    ) -> list[int]:
        """Write the missing partitions among ``part_ids`` in one Spark job and return the IDs this call committed."""
        missing_ids = sorted(set(part_ids) - set(self._commits(part_ids)))
        if len(missing_ids) < len(part_ids):
            df = df.filter(F.col(self.part_column).isin(missing_ids))
        return self._commit(self._save_parts(df, missing_ids), {}, about or {})

    def replace_parts(
        self,
        df: DataFrame,
        part_ids: Collection[int],
        about: PartitionMetadata | None = None,
    ) -> DataFrame:
        """Overwrite the given partitions in one Spark job and return their previous rows. Old files are retained."""
        commits = self._commits(part_ids)
        if conflicts := set(part_ids) - set(
            self._commit(self._save_parts(df, part_ids), commits, about or {})
        ):
            raise FileExistsError(
                f"Another writer has replaced {self.part_column} {min(conflicts)} of {self.path}."
            )
        return self._read(
            {
                part_id: self._folder_of(part_id, commit)
                for part_id, commit in commits.items()
            }
        )

    def read_parts(self, part_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (by default all committed ones), with the partition column first."""
        parts = self.parts(part_ids)
        if missing_ids := sorted(set(part_ids or ()) - set(parts)):
            raise FileNotFoundError(
                f"{self.path} has no complete {self.part_column} {', '.join(map(str, missing_ids))}."
            )
        return self._read(parts)

    def read(self, part_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (by default all committed ones), without the partition column."""
        return self.read_parts(part_ids).drop(self.part_column)

    def header(self, part_id: int) -> list[str]:
        """Return the partition's column names in file order."""
        return list(self._columns_in(self.parts([part_id])[part_id]))

    def about(self, part_id: int) -> dict[str, Any]:
        """Return the partition's metadata, or an empty dict if it has none."""
        path = f"{self.parts([part_id])[part_id]}/{ABOUT_FILE}"
        return (
            json.loads(files.read_text(self.spark, path))
            if files.exists(self.spark, path)
            else {}
        )

    def list_files(self) -> None:
        """Publish a manifest so a plain ``spark.read`` of the table sees exactly the currently committed partitions."""
        published_parts = {}
        while published_parts != (parts := self.parts()):
            publish_manifest(self.spark, self.path, parts.values())
            published_parts = parts

    def unused_folders(self) -> list[str]:
        """List the directories of replaced partitions and of aborted or in-progress writes, for retention policies."""
        referenced = {tuple(folder.split("/")[-2:]) for folder in self.parts().values()}
        attempts_pattern = f"{files.literal(self.path)}/{DATA_FOLDER}/*"
        folders = files.find(
            self.spark, f"{attempts_pattern}/{{{self.part_column}=*,_temporary}}"
        )
        return [
            folder
            for folder in folders
            if tuple(folder.split("/")[-2:]) not in referenced
        ]

    def _begun(self) -> list[int]:
        """Return all partition IDs, committed or not, in ascending order using a single directory listing."""
        folders = files.find(
            self.spark, f"{files.literal(self.path)}/{self.part_column}=*"
        )
        return sorted(
            int(value)
            for value in (folder.rpartition("=")[2] for folder in folders)
            if value.isdecimal()
        )

    def _commits(self, part_ids: Collection[int] | None) -> dict[int, int]:
        """Return the latest commit number of each committed partition, ordered by partition ID."""
        table_glob = files.literal(self.path)
        pointer_regex = re.compile(rf"=([0-9]+)/_commit-([0-9]+)/{POINTER_FILE}\Z")
        id_globs = ["*"] if part_ids is None else part_ids
        patterns = (
            f"{table_glob}/{self.part_column}={id_glob}/_commit-*/{POINTER_FILE}"
            for id_glob in id_globs
        )
        matches = (
            pointer_regex.search(path)
            for pattern in patterns
            for path in files.find(self.spark, pattern)
        )
        return dict(
            sorted((int(match[1]), int(match[2])) for match in matches if match)
        )

    def _pointer(self, part_id: int, commit: int) -> str:
        return (
            f"{self.path}/{self.part_column}={part_id}/_commit-{commit}/{POINTER_FILE}"
        )

    def _folder_of(self, part_id: int, commit: int) -> str:
        return f"{self.path}/{files.read_text(self.spark, self._pointer(part_id, commit)).strip()}"

    def _new_attempt(self) -> str:
        return f"{self.path}/{DATA_FOLDER}/attempt={uuid.uuid4().hex}"

    def _save(self, df: DataFrame, folder: str, *leading_cols: str) -> None:
        """Write ``df`` to a new directory, partitioned by ``leading_cols`` and then by ``split_by``."""
        writer = self.file_format.writer(df.selectExpr(*self.columns, *leading_cols))
        partition_cols = [*leading_cols, *self.split_by]
        with planned_as_recommended(df.sparkSession):
            (writer.partitionBy(*partition_cols) if partition_cols else writer).save(
                folder
            )

    def _save_parts(self, df: DataFrame, part_ids: Collection[int]) -> dict[int, str]:
        """Write the given partitions and return their directories. A partition with no rows gets an empty file."""
        attempt_path = self._new_attempt()
        folders = {
            part_id: f"{attempt_path}/{self.part_column}={part_id}"
            for part_id in part_ids
        }
        if folders:
            # Concurrent file writers let a task stream its rows instead of sorting them by partition first.
            with use_recommended_setting(df.sparkSession, MAX_FILE_WRITERS_SETTING):
                self._save(df, attempt_path, self.part_column)
        for folder in folders.values():
            if not files.exists(self.spark, folder):
                self._save(create_literal_df(self.spark, self.columns), folder)
        return folders

    def _commit(
        self,
        staged: Mapping[int, str],
        base_commits: Mapping[int, int],
        about: PartitionMetadata,
    ) -> list[int]:
        """Commit each staged directory on top of its base commit and return the committed partition IDs.

        If a concurrent writer commits first, the staged directory is deleted.
        """
        committed_ids = []
        for part_id, staged_path in staged.items():
            if part_id in about:
                files.write_text(
                    self.spark,
                    f"{staged_path}/{ABOUT_FILE}",
                    json.dumps(about[part_id]),
                )
            pointer_path = self._pointer(part_id, base_commits.get(part_id, 0) + 1)
            if files.claim(
                self.spark,
                pointer_path,
                staged_path.removeprefix(f"{self.path}/") + "\n",
            ):
                committed_ids.append(part_id)
            else:
                fs, hadoop_path = files.get_fs_and_path(self.spark, staged_path)
                fs.delete(hadoop_path, True)
        self._keep_listed()
        return committed_ids

    def _keep_listed(self) -> None:
        if self.part_column in _MANIFEST_PARTITION_COLUMNS:
            self.list_files()

    def _read(self, parts: Mapping[int, str]) -> DataFrame:
        if not parts:
            return create_literal_df(
                self.spark, {self.part_column: INT, **self.columns}
            )
        folders = list(parts.values())
        schema = to_struct_type(
            {**self._columns_in(folders[0]), "attempt": TEXT, self.part_column: INT}
        )
        reader = (
            self.file_format.reader(self.spark)
            .schema(schema)
            .option("basePath", f"{self.path}/{DATA_FOLDER}")
        )
        return reader.load(list(map(files.literal, folders))).selectExpr(
            self.part_column, *self.columns
        )

    def _columns_in(self, folder: str) -> Columns:
        return (
            resolve_header_columns(self.spark, folder, self.columns)
            if self.file_format.has_header
            else self.columns
        )


def publish_version(
    df: DataFrame,
    path: str,
    file_format: FileFormat = PARQUET,
    about: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path``, then read that version back and return it."""
    table = PartitionedTable(
        df.sparkSession, path, from_struct_type(df.schema), file_format=file_format
    )
    return table.read([table.write(df, about=about)])
