"""Operators for pre-aggregated rows, whose ``copies`` column holds the number of log rows each one represents.

Counting duplicate rows first shrinks hot keys map-side and lets several aggregations share one scan of the log. It
also prevents undetected join skew: Spark measures skew in bytes, and duplicate rows compress to almost nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES = "copies"

MAX_COPIES_PER_CHUNK = 10_000


def count_copies(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Group by ``columns`` (all by default) and count the rows as ``copies``, or sum ``copies`` if already present."""
    if columns is None:
        columns = [name for name in df.columns if name != COPIES]
    copies = F.sum(COPIES) if COPIES in df.columns else F.count("*")
    return df.groupBy(*columns).agg(copies.alias(COPIES))


def expand_copies(counts: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times. Large counts are first split into chunks and repartitioned to avoid skew.

    Small and large counts are read in separate branches, so cache the input first if its last step is expensive.
    """
    copies = F.col(COPIES)
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    remaining = F.explode(F.sequence(copies, F.lit(1), F.lit(-MAX_COPIES_PER_CHUNK)))
    chunks = (
        counts.filter(copies > MAX_COPIES_PER_CHUNK)
        .withColumn(COPIES, remaining)
        .repartition(num_partitions)
    )
    all_chunks = counts.filter(copies <= MAX_COPIES_PER_CHUNK).unionByName(chunks)
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least(copies, F.lit(MAX_COPIES_PER_CHUNK)))
    )
    return all_chunks.withColumn(COPIES, copy_index).drop(COPIES)


def filter_without_pushdown(counts: DataFrame, condition: Column) -> DataFrame:
    """Filter pre-aggregated rows while preserving shuffle reuse.

    A plain filter would be pushed below the aggregation, making this branch scan the log separately. A predicate that
    references ``copies`` cannot be pushed down.
    """
    return counts.filter(F.col(COPIES) * condition.cast("int") > 0)


def drop_copy_counts(counts: DataFrame) -> DataFrame:
    """Return the distinct rows without ``copies``, reusing the same shuffle as other consumers of ``counts``."""
    return filter_without_pushdown(counts, F.lit(True)).drop(COPIES)


def count_where(condition: Column) -> Column:
    """Aggregate: count the rows that match ``condition``, weighted by ``copies``. Returns 0 if none match."""
    return F.sum(F.when(condition, F.col(COPIES)).otherwise(0))


def mean_of(value: Column) -> Column:
    """Aggregate: compute the mean of an integer column, weighted by ``copies`` and ignoring nulls."""
    return F.try_divide(F.sum(value * F.col(COPIES)), count_where(value.isNotNull()))


def median_of(value: Column) -> Column:
    """Aggregate: compute the exact median, weighted by ``copies`` and ignoring nulls.

    It keeps one counter per distinct value, so it suits low-cardinality columns such as distances and day counts.
    """
    return F.percentile(value, 0.5, F.col(COPIES))
