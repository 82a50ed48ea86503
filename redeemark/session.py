"""Spark session setup and recommended configuration for these jobs."""

from __future__ import annotations

import os
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_STATE_STORES = "org.apache.spark.sql.execution.streaming.state"

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
ALL_JOIN_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"
METHOD_SIZE_SETTING = "spark.sql.codegen.hugeMethodLimit"

# These take effect only when a session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Above 2,000 partitions Spark reports only the mean size of a task's shuffle blocks, which would hide key skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Long training runs checkpoint many times, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression is slow for plans as wide as the model datasets.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Most jobs share the feature-building stages, so cache their generated code for reuse across plans.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

QUERY_SETTINGS = {
    # Adaptive query execution splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark renders the full plan for its listeners after each stage, and the default mode is verbose for wide plans.
    "spark.sql.ui.explainMode": "simple",
    # Use a shuffled hash join when partitions are this small at runtime, to avoid sorting the wide side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming queries never drop late rows, so their state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORES}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each task writes to only a few fold partitions, so it can keep their files open and skip the sort by fold.
    MAX_FILE_WRITERS_SETTING: "8",
    # Join tables co-partitioned by user without a shuffle, even when there are additional join keys.
    ALL_JOIN_KEYS_SETTING: "false",
    # The JVM won't JIT-compile larger methods, so the wide model stages run faster without whole-stage codegen.
    METHOD_SIZE_SETTING: "8000",
}

# Reference counts of active overrides per (session, setting), shared across threads.
_holders = Counter()
_holders_lock = threading.Lock()


def single_machine_settings(cores: int, memory: str = "8g") -> dict[str, str]:
    """Return additional settings for local mode, where tasks are much smaller than Spark's defaults assume."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.buffer.pageSize": "2m",
        "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower(),
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn768m -XX:ReservedCodeCacheSize=512m",
    }


def build_session(
    app_name: str = "redeemark", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` override the recommended defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_query_settings(builder.getOrCreate())


def apply_query_settings(spark: SparkSession) -> SparkSession:
    """Apply ``QUERY_SETTINGS`` to a running session, skipping any that the cluster or caller has already set."""
    for name, value in QUERY_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def use_recommended_setting(
    spark: SparkSession, name: str
) -> AbstractContextManager[None]:
    """Temporarily apply one of the ``QUERY_SETTINGS`` if the session doesn't already set it."""
    return unless_chosen(spark, name, QUERY_SETTINGS[name])


@contextmanager
def planned_as_recommended(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the recommended join and codegen settings, unless they are already set."""
    with use_recommended_setting(spark, ALL_JOIN_KEYS_SETTING), use_recommended_setting(
        spark, METHOD_SIZE_SETTING
    ):
        yield


@contextmanager
def unless_chosen(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a query setting to ``value``, unless the cluster or caller has already set it."""
    key = spark, name
    with _holders_lock:
        if should_override := key in _holders or spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
            _holders[key] += 1
    try:
        yield
    finally:
        if should_override:
            with _holders_lock:
                _holders[key] -= 1
                if not _holders[key]:
                    del _holders[key]
                    spark.conf.unset(name)
