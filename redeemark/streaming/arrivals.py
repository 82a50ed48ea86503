"""Streaming sources for the input tables, read live from a landing directory or replayed from a stored table."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from redeemark.functions.days import period_index
from redeemark.schemas import Columns, from_struct_type, to_struct_type
from redeemark.sources import files
from redeemark.sources.formats import PARQUET, FileFormat
from redeemark.sources.logs import RAW_COLUMNS, read_raw_table
from redeemark.sources.tables import PartitionedTable
from redeemark.streaming.sinks import StreamWorkspace

REPLAY_BATCHES = 3

# Caps the micro-batch size, which limits the work lost when a query is interrupted.
MAX_FILES_PER_BATCH = 1000


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    name: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a landing directory using the declared schema of the input table ``name``."""
    return _read_file_stream(spark, landing_dir, RAW_COLUMNS[name], files_per_batch)


def replay_table(
    workspace: StreamWorkspace,
    data_dir: str,
    name: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored input table unchanged in about ``num_batches`` micro-batches, or more if it is large.

    A directory with enough Parquet files is streamed in place. Any other table is first split into files in the job's
    workspace. The split happens only once, so a resumed job reads the same files.
    """
    df = read_raw_table(workspace.spark, data_dir, name)
    input_files = [path for path in df.inputFiles() if f"/{name}.parquet/" in path]
    if len(input_files) >= num_batches:
        return read_landing_stream(
            workspace.spark,
            f"{data_dir}/{name}.parquet",
            name,
            _files_per_batch(len(input_files), num_batches),
        )
    split_format = FileFormat(
        "parquet", {"maxRecordsPerFile": math.ceil(df.count() / num_batches)}
    )
    staging_table = _get_replay_table(workspace, name, df, split_format)
    staging_table.write(df, 0)
    return _stream_replay_table(staging_table, num_batches)


def replay_in_periods(
    workspace: StreamWorkspace,
    df: DataFrame,
    name: str,
    event_date: Column,
    cutoffs: Sequence[date],
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Replay ``df`` through ``process_batch`` in ``event_date`` order; batch 0 holds the rows before the first cutoff.

    The stream reads one small marker file per period, so each period is one batch regardless of its data file count.
    """
    spark = workspace.spark
    staging_table = _get_replay_table(workspace, name, df, PARQUET)
    periods = range(len(cutoffs) + 1)
    staging_table.write_parts(
        df.withColumn("period", period_index(event_date, cutoffs)), periods
    )
    for period in periods:
        if not files.exists(
            spark, marker_path := f"{staging_table.path}_periods/{period}"
        ):
            files.write_text(spark, marker_path, str(period))
    markers = spark.readStream.option("maxFilesPerTrigger", 1).text(
        f"{staging_table.path}_periods"
    )
    return workspace.for_each_batch(
        markers,
        name,
        lambda _, batch_id: process_batch(staging_table.read([batch_id]), batch_id),
    )


def _get_replay_table(
    workspace: StreamWorkspace, name: str, df: DataFrame, file_format: FileFormat
) -> PartitionedTable:
    return PartitionedTable(
        workspace.spark,
        f"{workspace.path}/replayed/{name}",
        from_struct_type(df.schema),
        "period",
        file_format,
    )


def _files_per_batch(file_count: int, num_batches: int) -> int:
    return min(math.ceil(file_count / num_batches), MAX_FILES_PER_BATCH)


def _stream_replay_table(table: PartitionedTable, num_batches: int) -> DataFrame:
    files_per_batch = _files_per_batch(len(table.read().inputFiles()), num_batches)
    return _read_file_stream(
        table.spark, table.parts()[0], table.columns, files_per_batch
    )


def _read_file_stream(
    spark: SparkSession, path: str, columns: Columns, files_per_batch: int
) -> DataFrame:
    return (
        spark.readStream.schema(to_struct_type(columns))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
