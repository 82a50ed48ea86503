"""Concatenate files using the most efficient method their file system supports."""

from __future__ import annotations

import os
import shutil
from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import SparkSession

from redeemark.schemas import LONG, TEXT
from redeemark.sources import files
from redeemark.sources.literals import create_literal_df

_CONCAT_CAPABILITY = "fs.capability.paths.concat"


def concatenate_files(
    spark: SparkSession, parts: Sequence[files.DataFile], temp_path: str
) -> str:
    """Concatenate ``parts`` and return the result's path. The parts must share a staging directory and may be consumed.

    HDFS concatenates blocks without copying. On a mounted file system, executors copy the parts to their offsets in
    parallel. Only single-writer file systems, such as object stores, fall back to streaming through one small buffer.
    """
    file_system, hadoop_path = files.get_fs_and_path(spark, temp_path)
    parts = [part for part in parts if part.size]
    if len(parts) == 1:
        return parts[0].path
    if parts and file_system.getUri().getScheme() == "file" and os.name == "posix":
        _copy_parts_in_parallel(spark, parts, files.absolute_path(spark, temp_path))
    elif parts and file_system.hasPathCapability(hadoop_path, _CONCAT_CAPABILITY):
        first, *rest = (files.get_fs_and_path(spark, part.path)[1] for part in parts)
        jvm_paths = spark.sparkContext._gateway.new_array(
            getattr(spark._jvm, "org.apache.hadoop.fs.Path"), len(rest)
        )
        jvm_paths[:] = rest
        file_system.concat(first, jvm_paths)
        return parts[0].path
    else:
        with closing(file_system.create(hadoop_path, False)) as output:
            for part in parts:
                with closing(
                    file_system.open(files.get_fs_and_path(spark, part.path)[1])
                ) as source:
                    source.transferTo(output)
    return temp_path


def _copy_parts_in_parallel(
    spark: SparkSession, parts: Sequence[files.DataFile], target_path: str
) -> None:
    """Copy each part to its offset in ``target_path``. Writes are idempotent, so task retries are safe."""

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                with open(part["path"], "rb") as source, open(
                    target_path, "r+b"
                ) as output:
                    output.seek(part["offset"])
                    # Network mounts need a byte-range lock to isolate adjacent writes from different hosts.
                    os.lockf(output.fileno(), os.F_LOCK, part["size"])
                    shutil.copyfileobj(source, output)
            yield batch

    sizes = [part.size for part in parts]
    with open(target_path, "xb") as output:
        output.truncate(sum(sizes))
    part_ranges = zip(
        (files.absolute_path(spark, part.path) for part in parts),
        accumulate(sizes, initial=0),
        sizes,
    )
    parts_df = create_literal_df(
        spark, {"path": TEXT, "offset": LONG, "size": LONG}, part_ranges
    )
    parts_df.mapInArrow(copy_parts, parts_df.schema).write.format("noop").mode(
        "append"
    ).save()
