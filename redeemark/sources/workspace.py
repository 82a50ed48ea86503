"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever is kept here outlives any executor, so a lost executor costs a re-read and never a job.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from redeemark.session import planned_as_recommended
from redeemark.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_scope: ContextVar[ExitStack | None] = ContextVar("working_tables", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's shared directory. If none is configured, use a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="redeemark-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory. Jobs write here when no output directory is given."""
    return f"{shared_folder(spark)}/redeemark/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, until: ExitStack | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table with the given ``options`` and read it back.

    This truncates the lineage, enables column pruning downstream and gives the planner accurate size statistics.
    The table gets its own directory, which is deleted when ``until`` closes. Without ``until``, it is deleted when the
    enclosing :func:`working_tables` block exits or, if there is none, when the application ends.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "scratch")
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    if scope := until or _active_scope.get():
        scope.callback(fs.delete, hadoop_path, True)
    with planned_as_recommended(spark):
        rows.write.mode("errorifexists").options(**options).parquet(path)
    if not scope:
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


def with_shuffle_cleanup(materialized_df: DataFrame) -> DataFrame:
    """Reload a materialized table in a new session that deletes shuffle files as soon as each query ends.

    Spark otherwise leaves this cleanup to garbage collection, so a long loop could fill the disks. The new session
    inherits the caller's config, and the caller's session is unchanged.
    """
    spark = materialized_df.sparkSession
    new_session = spark.newSession()
    for key, value in {**spark.conf.getAll, SHUFFLE_CLEANUP_SETTING: "true"}.items():
        if new_session.conf.get(key, None) != value:
            new_session.conf.set(key, value)
    return new_session.read.schema(materialized_df.schema).parquet(
        unquote(posixpath.dirname(materialized_df.inputFiles()[0]))
    )


@contextmanager
def working_tables(until: ExitStack | None = None) -> Iterator[None]:
    """Delete the tables this thread materializes inside the block on exit, or when ``until`` closes if it is given."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(until or scope))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
