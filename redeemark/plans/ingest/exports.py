"""Ingest a landing directory with the subdirectories ``offline``, ``scoring`` and ``online``.

``source`` is the landing directory, or a data directory that holds its lines in the ``log_lines`` table. Ingestion is
incremental and idempotent: each run picks up newly arrived files and appends only lines that are not already stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from redeemark.operators import validation
from redeemark.operators.validation import LAYOUTS, OFFLINE, ONLINE, SCORING, Layout
from redeemark.parallel import run_concurrently
from redeemark.schemas import LINE_KEY, REJECTED_LINES
from redeemark.sources.exports import read_export_lines
from redeemark.sources.tables import PartitionedTable
from redeemark.sources.workspace import new_temp_path, materialize


def log_table(spark: SparkSession, out_dir: str, layout: Layout) -> PartitionedTable:
    """Return the table of accepted rows for an export layout."""
    return PartitionedTable(
        spark, f"{out_dir}/{layout.kind}_log", {**LINE_KEY, **layout.columns}, "batch"
    )


def quarantine_table(spark: SparkSession, out_dir: str) -> PartitionedTable:
    """Return the table of rejected lines, shared by all export layouts."""
    return PartitionedTable(spark, f"{out_dir}/quarantine", REJECTED_LINES, "batch")


def route_lines(
    classified_df: DataFrame, out_dir: str, layouts: Sequence[Layout]
) -> list[tuple[PartitionedTable, DataFrame]]:
    """Pair each target table under ``out_dir`` with the classified lines to write to it."""
    spark = classified_df.sparkSession
    log_routes = [
        (
            log_table(spark, out_dir, layout),
            validation.get_accepted_rows(classified_df, layout),
        )
        for layout in layouts
    ]
    return [
        *log_routes,
        (quarantine_table(spark, out_dir), validation.get_rejected_rows(classified_df)),
    ]


def ingest(
    lines_df: DataFrame, out_dir: str, layouts: Sequence[Layout] = LAYOUTS
) -> None:
    """Validate the lines once and append new ones to the typed log tables and the quarantine table."""
    classified_df = materialize(
        validation.classify_lines(
            validation.filter_lines_by_layout(lines_df, layouts), layouts
        )
    )
    routes = route_lines(classified_df, out_dir, layouts)
    run_concurrently(
        lines_df.sparkSession,
        (partial(_append_new_lines, table, rows) for table, rows in routes),
    )


def ingest_offline_files(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Load the offline exports into a typed log table, quarantine invalid lines, and return the log."""
    return _ingest_layout(spark, source, out_dir, OFFLINE)


def ingest_scoring_files(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Load the scoring exports into a typed log table, quarantine invalid lines, and return the log."""
    return _ingest_layout(spark, source, out_dir, SCORING)


def ingest_online_files(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Load the online exports into a typed log table, quarantine invalid lines, and return the log."""
    return _ingest_layout(spark, source, out_dir, ONLINE)


def rejected_lines(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every line that fails validation, with its rejection reason, so the exports can be fixed."""
    classified_df = materialize(
        validation.classify_lines(
            validation.filter_lines_by_layout(read_export_lines(spark, source), LAYOUTS)
        )
    )
    quarantine = quarantine_table(spark, out_dir or new_temp_path(spark, "ingest"))
    _append_new_lines(quarantine, validation.get_rejected_rows(classified_df))
    return quarantine.read()


def _ingest_layout(
    spark: SparkSession, source: str, out_dir: str | None, layout: Layout
) -> DataFrame:
    out_dir = out_dir or new_temp_path(spark, "ingest")
    ingest(read_export_lines(spark, source), out_dir, [layout])
    return log_table(spark, out_dir, layout).read()


def _append_new_lines(table: PartitionedTable, rows: DataFrame) -> None:
    """Append rows not already in ``table``. Checking per table lets a rerun recover from a failure between writes."""
    table.write(
        rows.join(table.read(), list(LINE_KEY), "left_anti") if table.parts() else rows
    )
    table.list_files()
