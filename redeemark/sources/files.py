"""File utilities for any file system Spark is configured to use (HDFS, an object store or local disk)."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")

# Hadoop S3 connector capability and option for conditional writes: create an object only if it does not exist.
_CONDITIONAL_CREATE = "fs.option.create.conditional.overwrite"


class DataFile(NamedTuple):
    """A file's path, escaped URI, size in bytes and modification time in milliseconds."""

    path: str
    uri: str
    size: int
    modified: int


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, without scheme or host."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_data_files(spark: SparkSession, path: str) -> Iterator[DataFile]:
    """Yield the files Spark would read from a file or directory path, sorted by name. Does not recurse."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    statuses = {
        status.getPath().toString(): status for status in fs.listStatus(hadoop_path)
    }
    for file_path, status in sorted(statuses.items()):
        if not posixpath.basename(file_path).startswith(("_", ".")) and status.isFile():
            yield DataFile(
                file_path,
                status.getPath().toUri().toString(),
                status.getLen(),
                status.getModificationTime(),
            )


def literal(path: str) -> str:
    """Escape glob metacharacters so the resulting pattern matches only ``path``."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def check_no_hidden_csv(spark: SparkSession, folder: str) -> None:
    """Raise if Spark would silently skip CSV files under ``folder`` because a name starts with ``_`` or ``.``."""
    fs = get_fs_and_path(spark, folder)[0]
    dir_pattern = literal(folder)
    hidden_paths = []
    while fs.globStatus(get_fs_and_path(spark, f"{dir_pattern}/*")[1]):
        hidden_paths += find(spark, f"{dir_pattern}/[_.]*.csv") + find(
            spark, f"{dir_pattern}/[_.]*/*.csv"
        )
        dir_pattern += "/*"
    if hidden_paths:
        raise ValueError(
            f"Spark skips names that start with _ or a dot. Rename or move {', '.join(hidden_paths)}."
        )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to a path that does not exist yet."""
    fs, target = get_fs_and_path(spark, new_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(get_fs_and_path(spark, path)[1], target):
        raise (FileExistsError if fs.exists(target) else OSError)(
            f"{path} could not be moved to {new_path}."
        )


def claim(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small file if it does not exist, and return whether it now contains ``text``.

    It must be the only file in its directory. Exactly one concurrent writer succeeds, and readers never see a partial
    write.
    """
    fs, hadoop_path = get_fs_and_path(spark, path)
    if _stores_objects_conditionally(fs, hadoop_path):
        builder = (
            fs.createFile(hadoop_path)
            .recursive()
            .overwrite(False)
            .opt(_CONDITIONAL_CREATE, "true")
        )
        try:
            with closing(builder.build()) as stream:
                stream.write(text.encode())
        except Py4JJavaError:
            if not fs.exists(hadoop_path):
                raise
    else:
        # Renaming a file can overwrite the target, but renaming a directory never overwrites a non-empty one. The
        # rename either fails or nests the source inside the target.
        (folder, file_name), staging_name = (
            posixpath.split(path),
            f"_claim-{uuid.uuid4().hex}",
        )
        staging_path = f"{posixpath.dirname(folder)}/{staging_name}"
        nested_path = f"{folder}/{staging_name}"
        write_text(spark, f"{staging_path}/{file_name}", text)
        fs.rename(get_fs_and_path(spark, staging_path)[1], hadoop_path.getParent())
        for temp_path in (staging_path, nested_path):
            fs.delete(get_fs_and_path(spark, temp_path)[1], True)
    return read_text(spark, path) == text


def _stores_objects_conditionally(fs: JavaObject, hadoop_path: JavaObject) -> bool:
    return fs.getUri().getScheme() == "gs" or fs.hasPathCapability(
        hadoop_path, _CONDITIONAL_CREATE
    )


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file. Fail if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the entire contents of a small text file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read up to ``count`` bytes from the start of a file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(count))


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a text file, without its line terminator."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    java_io = spark._jvm.java.io
    with closing(
        java_io.BufferedReader(java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8"))
    ) as reader:
        return reader.readLine() or ""
