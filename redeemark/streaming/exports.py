"""Continuous ingestion of CSV exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark.operators.validation import (
    ACCEPTED,
    LAYOUTS,
    REJECTED,
    SKIPPED,
    classify_lines,
)
from redeemark.parallel import run_concurrently
from redeemark.plans.ingest.exports import route_lines
from redeemark.schemas import LONG, TEXT
from redeemark.sources import files
from redeemark.sources.exports import read_folder_lines
from redeemark.sources.tables import PartitionedTable
from redeemark.sources.workspace import cached
from redeemark.streaming.arrivals import MAX_FILES_PER_BATCH, replay_table
from redeemark.streaming.sinks import RunningJob, StreamWorkspace

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FILE_COLUMNS = {"file_name": TEXT, "log_kind": TEXT}
_STATUS_BY_COUNT_COLUMN = {
    f"{status}_lines": status for status in (ACCEPTED, REJECTED, SKIPPED)
}
_LINE_COUNT_COLUMNS = dict.fromkeys(["total_lines", *_STATUS_BY_COUNT_COLUMN], LONG)


def stream_ingest_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route incoming export lines to the three typed logs or to quarantine, and return line counts per file."""
    workspace = StreamWorkspace.at(spark, out_dir)
    return start_line_ingestion(
        replay_table(workspace, data_dir, "log_lines"), workspace
    ).finish()


def start_line_ingestion(lines: DataFrame, folder: StreamWorkspace) -> RunningJob:
    """Start a query that updates the typed logs, quarantine and ledger. A file's lines may span batches."""
    query = folder.for_each_batch(lines, "ingestion", partial(_ingest_batch, folder))
    return RunningJob([query], partial(_read_ledger_totals, folder))


def start_drop_folder_ingestion(drop_dir: str, folder: StreamWorkspace) -> RunningJob:
    """Like ``start_line_ingestion``, but for files that land under ``drop_dir``. Only their paths are streamed."""
    spark = folder.spark
    files.check_no_hidden_csv(spark, drop_dir)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    path_stream = reader.load(
        drop_dir, recursiveFileLookup=True, maxFilesPerTrigger=MAX_FILES_PER_BATCH
    ).select("path")

    def ingest_files(paths: DataFrame, batch: int) -> None:
        _ingest_batch(
            folder,
            read_folder_lines(spark, drop_dir, [row.path for row in paths.collect()]),
            batch,
        )

    return RunningJob(
        [folder.for_each_batch(path_stream, "ingestion", ingest_files)],
        partial(_read_ledger_totals, folder),
    )


def _ingest_batch(folder: StreamWorkspace, lines: DataFrame, batch: int) -> None:
    """Classify and write one batch. The ledger is written last, so it only counts lines that have been stored."""
    with cached(classify_lines(lines)) as classified:
        routes = route_lines(classified, folder.path, LAYOUTS)
        run_concurrently(
            folder.spark, (partial(table.write, df, batch) for table, df in routes)
        )
        status_counts = (
            F.count_if(F.col("verdict") == status).alias(name)
            for name, status in _STATUS_BY_COUNT_COLUMN.items()
        )
        _get_ledger_table(folder).write(
            classified.groupBy(*_FILE_COLUMNS).agg(
                F.count("*").alias("total_lines"), *status_counts
            ),
            batch,
        )


def _get_ledger_table(folder: StreamWorkspace) -> PartitionedTable:
    return PartitionedTable(
        folder.spark,
        f"{folder.path}/ledger",
        {**_FILE_COLUMNS, **_LINE_COUNT_COLUMNS},
        "batch",
    )


def _read_ledger_totals(folder: StreamWorkspace) -> DataFrame:
    return (
        _get_ledger_table(folder)
        .read()
        .groupBy(*_FILE_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in _LINE_COUNT_COLUMNS))
    )
