"""Read CSV exports from a drop folder as raw lines with their file names and line numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redeemark.operators.joins import lookup
from redeemark.sources import files
from redeemark.sources.logs import read_raw_table


def read_export_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the ``log_lines`` table in ``source_dir`` if it exists; otherwise read the directory as a drop folder."""
    if files.exists(spark, f"{source_dir}/log_lines.parquet"):
        return read_raw_table(spark, source_dir, "log_lines")
    return read_folder_lines(spark, source_dir)


def read_folder_lines(
    spark: SparkSession, folder: str, file_paths: Sequence[str] | None = None
) -> DataFrame:
    """Read all files under ``folder``, or only ``file_paths``, with 1-based line numbers and a relative ``file_name``.

    Large files are read in parallel blocks. Lines are numbered within each block and offset by the line counts of the
    preceding blocks, computed in a first pass, so no file has to fit in a single task.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"The drop folder {folder} is absent.")
    files.check_no_hidden_csv(spark, folder)
    paths = (
        [folder] if file_paths is None else [files.literal(path) for path in file_paths]
    )
    lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("url"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    block_stats = lines.groupBy("url", "block").agg(
        F.min("position").alias("start"), F.count("*").alias("size")
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("url").orderBy("block")
    ) - F.col("size")
    path = F.url_decode(
        F.replace(F.parse_url("url", F.lit("PATH")), F.lit("+"), F.lit("%2B"))
    )
    relative_path = F.substr(
        path, F.lit(len(files.absolute_path(spark, folder).rstrip("/")) + 2)
    )
    offsets = block_stats.withColumns(
        {"file_name": relative_path, "shift": lines_before - F.col("start") + 1}
    )
    numbered_df = lookup(lines, offsets, ["url", "block"]).withColumn(
        "line_no", F.col("position") + F.col("shift")
    )
    return numbered_df.select("file_name", "line_no", "line_text")
