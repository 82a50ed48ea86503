"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemark.sources.literals import create_literal_df

# Target number of rows per salt bucket in a salted join. The value does not affect the result.
ROWS_PER_SHARE = 2048


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Iterable[str],
    how: str = "left",
    never_null: Collection[str] = (),
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` with one or a few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a hot key's partition across tasks and replicates the table's rows to each,
    but only when both sides come directly from a shuffle. A plain join to an aggregate reuses that aggregate's
    partitioning and so is never split. Null-safe keys are hashed as separate expressions, which forces a shuffle on
    both sides and keeps downstream steps from depending on it. No join hint is used: Spark broadcasts the table only
    if it is below the broadcast threshold.

    List the most selective key first, since the sort compares it before the others. Keys in ``never_null`` use plain
    equality, which avoids a shuffle when both sides are already partitioned by them.
    """
    aliases = {key: f"{key}_in_table" for key in keys}
    predicates = [
        f"`{key}` {'=' if key in never_null else '<=>'} `{alias}`"
        for key, alias in aliases.items()
    ]
    if not never_null:
        # This predicate is redundant, but joins on additional keys lack it and so cannot reuse this join's partitioning.
        null_flags = (
            ", ".join(f"`{name}` IS NULL" for name in side)
            for side in (aliases, aliases.values())
        )
        predicates.append(" = ".join(f"hash({flags})" for flags in null_flags))
    join_condition = F.expr(" AND ".join(predicates))
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def fan_out(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    sizes: DataFrame,
    spread_by: str,
    tasks: int | None = None,
) -> DataFrame:
    """Perform a salted, null-safe inner join of ``rows`` to a ``table`` with many rows per key.

    Spark detects skew from a join's input size, so a key stays in one task however large its output is. Here the rows
    of a hot key are salted by a hash of ``spread_by``, and the table's rows are replicated for each salt value.
    ``sizes`` has one row per key with its count in the ``rows`` column; only hot keys are broadcast. ``tasks`` sets
    the number of join partitions.
    """
    hot_keys = sizes.filter(F.col("rows") > ROWS_PER_SHARE)
    hot_keys = F.broadcast(
        hot_keys.select(*keys, F.ceil(F.col("rows") / ROWS_PER_SHARE).alias("shares"))
    )
    num_buckets = F.coalesce("shares", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = lookup(df, hot_keys, keys).withColumn("share", salt)
        salted = salted.withColumn("share", F.struct(*keys, "share")).drop(
            "shares", *keys
        )
        return salted.repartition(tasks, "share") if tasks else salted

    left = add_salt(rows, F.pmod(F.xxhash64(spread_by), num_buckets))
    right = add_salt(table, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return (
        left.join(right, "share")
        .withColumns({key: F.col("share")[key] for key in keys})
        .drop("share")
    )


def fill_missing_keys(report: DataFrame, key: str, values: Iterable) -> DataFrame:
    """Reindex a small report to the given ``values`` of ``key``, filling missing rows with nulls."""
    expected_keys = create_literal_df(
        report.sparkSession, {key: report.schema[key].dataType}, zip(values)
    )
    return expected_keys.join(report, key, "left")


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
