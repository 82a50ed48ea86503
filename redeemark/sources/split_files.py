"""Read a directory of dataset splits stored as plain CSV, regardless of which tool produced them.

``feature<N>.csv`` or ``history<N>.csv`` holds the history of fold N, and ``dataset<N>.csv`` or ``candidate<N>.csv``
holds its candidates. Each may also be a directory of part files. All other names are ignored.
"""

from __future__ import annotations

import posixpath
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.operators.joins import stack
from redeemark.schemas import INT, OFFLINE_LOG, SCORING_LOG, TEXT
from redeemark.sources import files
from redeemark.sources.csv_files import (
    read_csv_header,
    line_end,
    read_raw_fields,
    cast_fields,
)
from redeemark.sources.literals import create_literal_df

HISTORY, CANDIDATE = "history", "candidate"

# Maps a file name prefix to the split's role.
ROLES = {
    "feature": HISTORY,
    "history": HISTORY,
    "dataset": CANDIDATE,
    "candidate": CANDIDATE,
}

_SPLIT_PATH_PATTERN = rf".*/({'|'.join(ROLES)})([0-9]{{1,9}})\.csv"


class SplitFile(NamedTuple):
    """A split file and the column names from its header."""

    fold: int
    role: str
    path: str
    header: tuple[str, ...]


def find_splits(spark: SparkSession, folder: str) -> list[SplitFile]:
    """List the splits in ``folder``, sorted by fold and role. Candidates may omit ``date``; empty files are allowed."""
    matches = (
        re.fullmatch(_SPLIT_PATH_PATTERN, path)
        for path in files.find(spark, f"{files.literal(folder)}/*[0-9].csv")
    )
    splits = sorted(
        SplitFile(
            int(match[2]),
            ROLES[match[1]],
            match[0],
            tuple(read_csv_header(spark, match[0])),
        )
        for match in matches
        if match
    )
    if not splits:
        raise FileNotFoundError(
            f"There is no split such as feature1.csv or dataset1.csv in {folder}."
        )
    for (fold, role), count in Counter(split[:2] for split in splits).items():
        if count > 1:
            raise ValueError(
                f"{count} files in {folder} claim to be the {role} split of fold {fold}."
            )
    for split in splits:
        required_columns = OFFLINE_LOG if split.role == HISTORY else SCORING_LOG
        if split.header and (
            missing_columns := [
                name for name in required_columns if name not in split.header
            ]
        ):
            raise ValueError(
                f"{split.path} lacks the columns {', '.join(missing_columns)}."
            )
    return splits


def read_splits(spark: SparkSession, splits: Sequence[SplitFile]) -> DataFrame:
    """Read the splits as typed rows tagged with their file's ``fold`` and ``role``. Extra columns are ignored.

    Files that share a header and line terminator are read in a single scan, regardless of the number of folds.
    """
    splits_by_format = defaultdict(list)
    dfs = [create_literal_df(spark, {"fold": INT, "role": TEXT, **OFFLINE_LOG})]
    for split in splits:
        if split.header:
            splits_by_format[split.header, line_end(spark, split.path)].append(split)
    for (header, _), group in splits_by_format.items():
        columns = {
            column: dtype for column, dtype in OFFLINE_LOG.items() if column in header
        }
        raw_df = read_raw_fields(spark, [split.path for split in group], header)
        dfs.append(
            cast_fields(
                raw_df,
                columns,
                fold=_lookup_split_field(group, "fold"),
                role=_lookup_split_field(group, "role"),
            )
        )
    return stack(dfs)


def _lookup_split_field(splits: Sequence[SplitFile], field: str) -> Column:
    """Look up ``field`` on each row's source split. Comparing names is much cheaper per row than regex matching."""
    names = F.lit([posixpath.basename(split.path) for split in splits])
    file_name = F.col("_metadata.file_name")
    parent_name = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    position = F.array_position(
        names,
        F.when(F.array_contains(names, file_name), file_name).otherwise(parent_name),
    )
    return F.element_at(
        F.lit([getattr(split, field) for split in splits]), position.cast(INT)
    ).alias(field)
