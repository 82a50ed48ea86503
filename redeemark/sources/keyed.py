"""Upserts and deletes on plain Parquet."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.operators.joins import lookup
from redeemark.schemas import FLAG, INT, LONG, Columns, to_struct_type
from redeemark.session import MAX_FILE_WRITERS_SETTING, use_recommended_setting
from redeemark.sources import files
from redeemark.sources.formats import FileFormat
from redeemark.sources.literals import create_literal_df
from redeemark.sources.tables import PartitionedTable

REMOVED, SECTION = "removed", "section"
BATCHES_PER_SNAPSHOT = 16

# Batches with more keys than this use a shuffle join instead of a broadcast join.
MAX_BROADCAST_KEYS = 2_000_000

# Up to this many values of the first key are pushed down to Parquet, which then reads only the matching pages.
MAX_PUSHDOWN_KEYS = 400

# Sections are sorted by the first key and written in small pages. The section ID is also stored inside the files so
# that Parquet can filter on it.
_SMALL_PAGE_PARQUET = FileFormat("parquet", {"parquet.page.row.count.limit": 512})
_SECTION_IN_FILE = "section_in_file"

# Session config key for the bucket count of new tables. Existing tables keep the count they were created with.
BUCKETS_SETTING = "spark.redeemark.keyBuckets"

# Takes the table's bucket count and returns an expression that maps a key to its section (snapshot partition).
Layout = Callable[[int], Column]


def bucket_by_key(key: str) -> Layout:
    """Return a layout with one section per hash bucket of a key column."""
    return lambda buckets: F.pmod(F.hash(key), F.lit(buckets))


def by_receipt_week(buckets: int) -> Column:
    """Partition by receipt week, since most updates affect recent receipts.

    Each week gets one section for every eight buckets.
    """
    sections_per_week = max(buckets // 8, 1)
    week = F.floor(F.unix_date("date_received") / 7)
    return F.zeroifnull(week).cast("int") * sections_per_week + bucket_by_key(
        "user_id"
    )(sections_per_week)


class KeyedTable:
    """A merge-on-read table updated by numbered batches, each replacing all rows for the keys it contains.

    A batch writes only its changes, atomically, and each batch ID is applied only once. Readers merge the changes into
    the latest snapshot, which is partitioned into sections by ``layout`` (by default a hash of the first key) and
    sorted by the first key. Every ``batches_per_snapshot`` batches, the affected sections are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        keys: Sequence[str],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
        layout: Layout | None = None,
    ) -> None:
        self.keys = list(keys)
        self._spark, self._columns, self._layout = (
            spark,
            columns,
            layout or bucket_by_key(self.keys[0]),
        )
        self._batches_per_snapshot = batches_per_snapshot
        self._snapshots = PartitionedTable(
            spark,
            f"{path}/snapshots",
            {**columns, SECTION: INT, _SECTION_IN_FILE: INT},
            "batch",
            _SMALL_PAGE_PARQUET,
            (SECTION,),
        )
        self._changes = PartitionedTable(
            spark, f"{path}/changes", {**columns, REMOVED: FLAG}, "batch"
        )

    def load(self, rows: DataFrame) -> None:
        """Write the initial snapshot as batch 0, unless it already exists."""
        self._write_snapshot(rows, 0, self._newest_snapshot()[1], {})

    def has(self, batch_id: int) -> bool:
        """Return whether the batch's changes have been applied."""
        return self._changes.has(batch_id)

    def last_batch(self) -> int:
        """Return the ID of the latest batch of changes, or 0 if there is none."""
        return self._changes.latest(default=0)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Replace all rows for the keys in ``rows``. A row with ``removed`` set to true deletes its key."""
        self._changes.write(
            rows if REMOVED in rows.columns else rows.withColumn(REMOVED, F.lit(False)),
            batch_id,
        )
        snapshot_id, buckets, sections = self._newest_snapshot()
        if (
            len(pending_ids := self._changes.numbers_after(snapshot_id))
            >= self._batches_per_snapshot
        ):
            change_counts = dict(
                self.changes(pending_ids)
                .groupBy(self._layout(buckets))
                .count()
                .collect()
            )
            merged_df = self._current(
                [
                    folder
                    for section, folder in sections.items()
                    if section in change_counts
                ],
                pending_ids,
            )
            untouched = {
                section: folder
                for section, folder in sections.items()
                if section not in change_counts
            }
            self._write_snapshot(merged_df, max(pending_ids), buckets, untouched)

    def changes(self, batch_ids: Collection[int]) -> DataFrame:
        """Return the change records written by the given batches, including the ``removed`` column."""
        return self._changes.read(batch_ids)

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        snapshot_id, _, sections = self._newest_snapshot()
        return self._current(
            sections.values(), self._changes.numbers_after(snapshot_id)
        )

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match a row of ``keys_df``.

        ``keys_df`` holds a subset of the key columns, including those the layout uses, and is read up to three times.
        Only matching sections are scanned, and for small key sets only matching pages. Non-matching rows are not
        shuffled unless there are too many keys to broadcast.
        """
        snapshot_id, buckets, sections = self._newest_snapshot()
        key_counts = dict(keys_df.groupBy(self._layout(buckets)).count().collect())
        folders = [
            folder for section, folder in sections.items() if section in key_counts
        ]
        page_filter = (
            self._page_filter(keys_df, buckets)
            if 0 < sum(key_counts.values()) <= MAX_PUSHDOWN_KEYS
            else "true"
        )
        if sum(key_counts.values()) <= MAX_BROADCAST_KEYS:
            keys_df = F.broadcast(keys_df)
        return self._current(
            folders, self._changes.numbers_after(snapshot_id), keys_df, page_filter
        )

    def _page_filter(self, keys_df: DataFrame, buckets: int) -> str:
        """Build a pushdown predicate that keeps every snapshot row matching ``keys_df``.

        Avoids an IN list because Parquet would use only its minimum and maximum.
        """
        key = self.keys[0]
        if key not in keys_df.columns or self._columns[key] not in (INT, LONG):
            return "true"
        predicates = defaultdict(set)
        for section, value in keys_df.select(self._layout(buckets), key).collect():
            predicates[section].add(
                f"{key} IS NULL" if value is None else f"{key} = {value}"
            )
        return _join_with_or(
            [
                f"{_SECTION_IN_FILE} = {section} AND {_join_with_or(sorted(terms))}"
                for section, terms in predicates.items()
            ]
        )

    def _newest_snapshot(self) -> tuple[int, int, dict[int, str]]:
        """Return the latest snapshot's batch ID, bucket count and section paths relative to the snapshots root."""
        batch_id = self._snapshots.latest(default=-1)
        if batch_id < 0:
            return batch_id, int(self._spark.conf.get(BUCKETS_SETTING, "8")), {}
        metadata = self._snapshots.about(batch_id)
        snapshot_path = self._snapshots.parts([batch_id])[batch_id]
        names = (
            path.rpartition("/")[2]
            for path in files.find(
                self._spark, f"{files.literal(snapshot_path)}/{SECTION}=*"
            )
        )
        written_paths = (
            f"{snapshot_path}/{name}".removeprefix(f"{self._snapshots.path}/")
            for name in names
        )
        sections = {
            int(folder.rpartition("=")[2]): folder
            for folder in (*metadata["untouched"], *written_paths)
        }
        return batch_id, metadata["buckets"], sections

    def _write_snapshot(
        self, rows: DataFrame, batch_id: int, buckets: int, untouched: Mapping[int, str]
    ) -> None:
        partitioned_df = rows.withColumn(SECTION, self._layout(buckets)).hint(
            "rebalance", SECTION
        )
        partitioned_df = partitioned_df.withColumn(_SECTION_IN_FILE, F.col(SECTION))
        with use_recommended_setting(rows.sparkSession, MAX_FILE_WRITERS_SETTING):
            # Most rows in a task share a section, and ties are slow to sort. With concurrent file writers (one per
            # section), sorting by the key alone is enough.
            sort_prefix = (
                []
                if int(rows.sparkSession.conf.get(MAX_FILE_WRITERS_SETTING)) > 0
                else [SECTION]
            )
            sorted_df = partitioned_df.sortWithinPartitions(*sort_prefix, self.keys[0])
            self._snapshots.write(
                sorted_df,
                batch_id,
                {"buckets": buckets, "untouched": list(untouched.values())},
            )

    def _current(
        self,
        folders: Collection[str],
        batch_ids: list[int],
        keys_df: DataFrame | None = None,
        page_filter: str = "true",
    ) -> DataFrame:
        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows
                if keys_df is None
                else lookup(rows, keys_df, keys_df.columns, "left_semi")
            )

        paths = [f"{self._snapshots.path}/{folder}" for folder in folders]
        file_columns = {**self._columns, _SECTION_IN_FILE: INT}
        reader = self._spark.read.schema(to_struct_type(file_columns))
        snapshot_df = (
            reader.parquet(*paths)
            if paths
            else create_literal_df(self._spark, file_columns)
        )
        snapshot_df = snapshot_df.filter(page_filter).drop(_SECTION_IN_FILE)
        if not batch_ids:
            return filter_by_keys(snapshot_df)
        changes_df = filter_by_keys(self._changes.read_parts(batch_ids))
        latest_df = changes_df.groupBy(*self.keys).agg(F.max("batch").alias("batch"))
        if len(batch_ids) > 1:
            changes_df = lookup(
                changes_df, latest_df, [*self.keys, "batch"], "left_semi"
            )
        upserts_df = changes_df.filter(~F.col(REMOVED)).drop("batch", REMOVED)
        return (
            lookup(
                filter_by_keys(snapshot_df), latest_df, self.keys, "left_anti"
            ).unionByName(upserts_df)
            if paths
            else upserts_df
        )


def _join_with_or(conditions: Sequence[str]) -> str:
    """Combine conditions with OR in a balanced tree to keep the expression shallow."""
    mid = len(conditions) // 2
    return (
        f"({_join_with_or(conditions[:mid])} OR {_join_with_or(conditions[mid:])})"
        if mid
        else conditions[0]
    )


def compute_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the change records that turn ``old_df`` into ``new_df``, omitting unchanged rows.

    ``keys`` must be unique and non-null in both inputs. ``change_kind`` is insert, update or delete. Deletes have null
    values and ``removed`` set to true.
    """
    values = F.struct(*(name for name in new_df.columns if name not in keys))
    joined_df = old_df.select(*keys, values.alias("old")).join(
        new_df.select(*keys, values.alias("new")), list(keys), "full"
    )
    is_deleted = F.col("new").isNull()
    change_kind = (
        F.when(is_deleted, "delete")
        .when(F.col("old").isNull(), "insert")
        .otherwise("update")
    )
    changes_df = joined_df.filter(~F.col("old").eqNullSafe(F.col("new")))
    return changes_df.select(
        *keys, change_kind.alias("change_kind"), "new.*", is_deleted.alias(REMOVED)
    )
