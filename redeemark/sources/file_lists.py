"""Publish file manifests for Spark readers that do not understand commit pointers.

When a directory contains a metadata log in the format of Structured Streaming's file sink, ``spark.read`` loads only
the files listed in it. Every log entry written here is a complete manifest, so these readers switch from one table
state to the next atomically.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession

from redeemark.sources import files

# The file sink's log directory, the version header of a log entry, and the suffix of an entry that lists all files.
LOG_FOLDER = "_spark_metadata"
LOG_VERSION = "v1"
WHOLE_LIST = ".compact"


def publish_manifest(
    spark: SparkSession, table_path: str, folders: Iterable[str]
) -> None:
    """Publish the data files in ``folders`` as the table's manifest. Skip the write if the manifest is unchanged."""
    manifest = "\n".join(
        [LOG_VERSION, *(line for folder in folders for line in _lines(spark, folder))]
    )
    while True:
        entries = files.find(
            spark, f"{files.literal(table_path)}/{LOG_FOLDER}/[0-9]*{WHOLE_LIST}"
        )
        latest_id = max(
            (
                int(entry.rpartition("/")[2].removesuffix(WHOLE_LIST))
                for entry in entries
            ),
            default=-1,
        )
        if (
            entries
            and files.read_text(
                spark, f"{table_path}/{LOG_FOLDER}/{latest_id}{WHOLE_LIST}"
            )
            == manifest
        ):
            return
        temp_path = f"{table_path}/_list-{uuid.uuid4().hex}"
        files.write_text(spark, temp_path, manifest)
        try:
            files.rename(
                spark,
                temp_path,
                f"{table_path}/{LOG_FOLDER}/{latest_id + 1}{WHOLE_LIST}",
            )
            return
        except FileExistsError:
            fs, hadoop_path = files.get_fs_and_path(spark, temp_path)
            fs.delete(hadoop_path, False)


def _lines(spark: SparkSession, folder: str) -> Iterator[str]:
    for file in files.list_data_files(spark, folder):
        entry = {
            "path": file.uri,
            "size": file.size,
            "isDir": False,
            "modificationTime": file.modified,
        }
        yield json.dumps(
            {**entry, "blockReplication": 1, "blockSize": file.size, "action": "add"}
        )
