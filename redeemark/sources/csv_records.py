"""Read CSV files with multiline quoted fields in parallel, using multiple tasks per file.

Spark reads such a file in a single task, because a task starting mid-file can't tell whether it is inside quotes.
This module parses each block under both assumptions (Ge et al., "Speculative Distributed CSV Data Parsing for Big
Data Analytics", 2019), resolves the actual state from one summary row per block, and reassembles multiline records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from redeemark.operators.ordering import sum_preceding
from redeemark.sources.workspace import materialize

# Match any complete fields followed by one with an unclosed quote. A quote opens only at the start of a field.
_QUOTED_PREFIX_PATTERN = '"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PREFIX_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PREFIX_PATTERN}\z'
)

# Quote state after a run of lines (1 = open, 0 = closed), for each of the two possible start states.
_TRANSITION_COLUMNS = ("from_closed", "from_open")


def has_multiline_records(spark: SparkSession, patterns: Sequence[str]) -> bool:
    """Return whether any quoted field in these files spans multiple lines."""
    return (
        spark.read.text(patterns).filter(_has_unclosed_quote(F.col("value"))).count()
        > 0
    )


def read_records(
    spark: SparkSession, patterns: Sequence[str], line_sep: str
) -> DataFrame:
    """Return the text of each ``record``, with its source ``file`` and 1-based ``record_no`` within that file.

    Line breaks inside quotes are preserved. The job fails if a file ends with an unclosed quote.
    """
    lines = materialize(_read_lines_with_quote_states(spark, patterns, line_sep))
    resolved_parse = F.get("readings", F.col("starts_open"))
    numbered_df = lines.join(
        materialize(_compute_block_start_states(lines)), ["file", "block"]
    ).withColumns(
        {
            "record_no": F.col("records_before") + resolved_parse["records"],
            "is_whole": resolved_parse["is_whole"],
        }
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "place", "line")))[
        "line"
    ]
    multiline_df = (
        numbered_df.filter(~F.col("is_whole"))
        .groupBy("file", "record_no")
        .agg(F.array_join(sorted_lines, line_sep))
    )
    return (
        numbered_df.filter("is_whole")
        .select("file", "record_no", F.col("line").alias("record"))
        .union(multiline_df)
    )


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def _read_lines_with_quote_states(
    spark: SparkSession, patterns: Sequence[str], line_sep: str
) -> DataFrame:
    """Read lines with their cumulative quote states within the block, and one speculative parse per block start state.

    Each parse in ``readings`` counts the ``records`` started so far in the block; ``is_whole`` flags one-line records.
    """
    line = F.col("value")
    lines = spark.read.text(patterns, lineSep=line_sep).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        line.alias("line"),
        _has_unclosed_quote(line).cast("int").alias("from_closed"),
        (~line.contains('"') | _has_unclosed_quote(F.concat(F.lit('"'), line)))
        .cast("int")
        .alias("from_open"),
    )
    block_window = Window.partitionBy("file", "block").orderBy("place")

    def parse_from_state(start_state: int, state_col: str) -> Column:
        starts_record = F.lag(state_col, 1, start_state).over(block_window) == 0
        record_count = F.sum(starts_record.cast("int")).over(block_window)
        return F.struct(
            record_count.alias("records"),
            (starts_record & (F.col(state_col) == 0)).alias("is_whole"),
        )

    return _compose_transitions(lines, block_window).withColumn(
        "readings", F.array(*map(parse_from_state, (0, 1), _TRANSITION_COLUMNS))
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Compute ``starts_open`` and ``records_before`` for each block. The windows process only one row per block."""
    file_window = Window.partitionBy("file").orderBy("block")
    last_line = F.max_by(F.struct(*_TRANSITION_COLUMNS, "readings"), "place").alias(
        "last"
    )
    blocks = _compose_transitions(
        lines.groupBy("file", "block").agg(last_line).select("file", "block", "last.*"),
        file_window,
    )
    blocks = blocks.withColumn(
        "starts_open", F.lag("from_closed", 1, 0).over(file_window)
    )

    is_open_at_eof = F.lead("block").over(file_window).isNull() & (
        F.col("from_closed") == 1
    )
    quote_error = F.raise_error(F.concat(F.lit("A quote is never closed in "), "file"))
    record_count = F.when(is_open_at_eof, quote_error).otherwise(
        F.get("readings", F.col("starts_open"))["records"]
    )
    records_before = sum_preceding("records", file_window).alias("records_before")
    return blocks.withColumn("records", record_count).select(
        "file", "block", "starts_open", records_before
    )


def _compose_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's state transition with the composition of all transitions up to and including it.

    A transition preserves the state, toggles it, or resets it to a constant. The result therefore depends on the parity
    of the toggles since the last reset, or since the start if there has been no reset.
    """
    toggles_df = transitions.withColumn("turns", F.sum("from_closed").over(window))
    is_reset = F.col("from_closed") == F.col("from_open")
    toggles_df = toggles_df.withColumn(
        "void",
        F.max(F.when(is_reset, F.col("turns") - F.col("from_closed"))).over(window),
    )
    end_states = {
        name: ((F.col("turns") - F.coalesce("void", F.lit(-start_state))) % 2).cast(
            "int"
        )
        for start_state, name in enumerate(_TRANSITION_COLUMNS)
    }
    return toggles_df.withColumns(end_states).drop("turns", "void")
