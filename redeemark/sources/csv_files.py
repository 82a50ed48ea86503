"""Read and write plain CSV files for exchanging tables with other tools.

Columns are resolved by header name, so they may appear in any order. Empty fields and the literal ``null`` are read as
null. Integers and dates may end in ``.0``, as written by tools that store nullable columns as floats. A path is either
a single file or a directory of files with the same header.
"""

from __future__ import annotations

import csv
import posixpath
import re
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from redeemark.functions.fields import matches, read_day, read_text
from redeemark.schemas import (
    DAY,
    DOUBLE,
    FLAG,
    LONG,
    TEXT,
    Columns,
    from_struct_type,
    to_struct_type,
)
from redeemark.sources import files
from redeemark.sources.concatenation import concatenate_files
from redeemark.sources.csv_records import has_multiline_records, read_records
from redeemark.sources.formats import CSV, HEADERLESS_CSV, FileFormat
from redeemark.sources.literals import create_literal_df
from redeemark.sources.workspace import materialize

# Placeholder for the empty header name that some tools give to an index column.
UNNAMED = "unnamed"

# A leading zero indicates a code, and a double holds at most 15 digits exactly. Such columns remain strings.
_INTEGER_PATTERN = "0|-?[1-9][0-9]*"
_NUMBER_PATTERN = r"-?(?:(?:0|[1-9][0-9]{0,14})(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|inf|Infinity)|nan|NaN"


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or a directory's first non-empty file, or ``[]`` if there is no header."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is nothing at {path}.")
    first_file = _find_first_nonempty_file(spark, path)
    names = (
        next(
            csv.reader(
                [files.read_first_line(spark, first_file).removeprefix("\ufeff")]
            )
        )
        if first_file
        else []
    )
    return [name or UNNAMED for name in names]


def line_end(spark: SparkSession, path: str) -> str:
    """Detect a CSV table's line separator from its header line, which must be present."""
    first_file = _find_first_nonempty_file(spark, path)
    size = len(files.read_first_line(spark, first_file).encode())
    return (
        re.match(
            rb"\r\n|\r|", files.read_first_bytes(spark, first_file, size + 2)[size:]
        )[0].decode()
        or "\n"
    )


def resolve_header_columns(spark: SparkSession, path: str, columns: Columns) -> Columns:
    """Return the column types in header order. All ``columns`` are required, and extra columns are typed as strings."""
    header = read_csv_header(spark, path)
    if missing_columns := [name for name in columns if name not in header]:
        raise ValueError(
            f"The files in {path} lack the columns {', '.join(missing_columns)}."
        )
    return {name: columns.get(name, TEXT) for name in header}


def read_raw_fields(
    spark: SparkSession, paths: Collection[str], header: Sequence[str]
) -> DataFrame:
    """Read files that share ``header`` and a line separator as strings, failing on a header mismatch or malformed line.

    Large files are read in parallel. The files are first scanned for quoted fields containing line breaks, since
    reassembling those records requires a shuffle. In both cases ``_metadata.file_path`` holds each row's source file.
    """
    if len({name.lower() for name in header}) < len(header):
        raise ValueError(f"The header of {min(paths)} has a name twice.")
    patterns = list(map(files.literal, paths))
    schema = to_struct_type(dict.fromkeys(header, TEXT))
    is_multiline = has_multiline_records(spark, patterns)
    if is_multiline or UNNAMED in header:
        # Spark's built-in header validation doesn't cover reassembled records and can't match an empty column name.
        for file in (
            file for path in paths for file in files.list_data_files(spark, path)
        ):
            if read_csv_header(spark, file.path) not in ([], list(header)):
                raise ValueError(
                    f"The header of {file.path} differs from that of the first file."
                )
    if not is_multiline:
        return (
            CSV.reader(spark)
            .option("enforceSchema", UNNAMED in header)
            .schema(schema)
            .load(patterns)
        )

    records = read_records(spark, patterns, line_end(spark, min(paths))).filter(
        "record_no > 1 AND trim(record) != ''"
    )
    options = {
        name: str(value)
        for name, value in {**HEADERLESS_CSV.options, "multiLine": True}.items()
    }
    parsed_df = records.withColumn(
        "fields", F.from_csv("record", schema.toDDL(), options)
    )
    file_metadata = F.struct(
        F.col("file").alias("file_path"),
        F.substring_index("file", "/", -1).alias("file_name"),
    )
    return parsed_df.select("fields.*", file_metadata.alias("_metadata"))


def cast_fields(
    raw_df: DataFrame, columns: Columns, **extra_columns: Column
) -> DataFrame:
    """Select ``extra_columns``, followed by ``columns`` cast to their types, from :func:`read_raw_fields` output.

    An invalid value fails the job with an error naming its file. Each step is a separate projection, because one nested
    expression would repeat earlier steps at every use and generate code too large for the JVM to compile.
    """
    text_cols = {name: f"text_{i}" for i, name in enumerate(columns)}
    digit_cols = {name: f"digits_{i}" for i, name in enumerate(columns)}

    def cast_column(name: str, dtype: DataType) -> Column:
        text = F.col(text_cols[name])
        cast_error = F.raise_error(
            F.concat(F.lit(f"Bad {name} in "), "file", F.lit(": "), text)
        )
        value = F.when(
            text.isNotNull(),
            F.coalesce(_parse_field(text, F.col(digit_cols[name]), dtype), cast_error),
        )
        return (text if dtype == TEXT else value).alias(name)

    cleaned_df = raw_df.select(
        *(column.alias(name) for name, column in extra_columns.items()),
        F.col("_metadata.file_path").alias("file"),
        *(read_text(_quoted_col(name)).alias(col) for name, col in text_cols.items()),
    )
    trimmed_df = cleaned_df.withColumns(
        {
            digit_cols[name]: _strip_zero_fraction(F.col(col))
            for name, col in text_cols.items()
        }
    )
    return trimmed_df.select(
        *extra_columns, *(cast_column(name, dtype) for name, dtype in columns.items())
    )


def infer_column_types(raw_df: DataFrame, names: Sequence[str]) -> Columns:
    """Infer each named string column's type as the first to match all its values: date, long, double, boolean, string.

    Scans all rows in a single pass. Dates must be valid ``yyyyMMdd`` values and are never inferred for ID columns such
    as ``user_id``. All-null columns remain strings.
    """
    candidate_types = (DAY, LONG, DOUBLE, FLAG)

    def build_type_mask(name: str) -> Column:
        text = read_text(_quoted_col(name))
        type_checks = (
            _parse_field(text, _strip_zero_fraction(text), DAY).isNotNull()
            & F.lit(not re.search(r"(?i)(\A|_)id\Z", name)),
            matches(text, _INTEGER_PATTERN) & text.try_cast(LONG).isNotNull(),
            matches(text, _NUMBER_PATTERN),
            F.lower(text).isin("true", "false"),
        )
        return F.bit_and(
            sum(check.cast("int") * 2**bit for bit, check in enumerate(type_checks))
        )

    def resolve_type(mask: int | None) -> DataType:
        return next(
            (
                dtype
                for bit, dtype in enumerate(candidate_types)
                if (mask or 0) & 2**bit
            ),
            TEXT,
        )

    return (
        dict(
            zip(
                names,
                map(resolve_type, raw_df.agg(*map(build_type_mask, names)).first()),
            )
        )
        if names
        else {}
    )


def read_csv_table(
    spark: SparkSession, path: str, columns: Columns, whole: bool = False
) -> DataFrame:
    """Read ``columns`` from a CSV table. If ``whole`` is set, append the remaining columns with inferred types."""
    header = list(resolve_header_columns(spark, path, columns))
    raw_df = read_raw_fields(spark, [path], header)
    inferred_columns = infer_column_types(
        raw_df, [name for name in header if whole and name not in columns]
    )
    return cast_fields(raw_df, {**columns, **inferred_columns})


def write_csv_file(df: DataFrame, path: str, file_format: FileFormat = CSV) -> None:
    """Atomically write ``df`` to a single new file, preserving row order.

    Tasks sort and write their part files in parallel as usual, and the parts are then concatenated.
    """
    spark = df.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists already.")
    staging_dir = posixpath.join(
        posixpath.dirname(path), f"_joining-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = files.get_fs_and_path(spark, staging_dir)
    try:
        file_format.writer(df).option("header", False).save(staging_dir)
        parts = sorted(
            files.list_data_files(spark, staging_dir), key=_part_file_sort_key
        )
        if file_format.has_header:
            file_format.writer(
                create_literal_df(spark, from_struct_type(df.schema))
            ).mode("append").save(staging_dir)
            parts = [
                *set(files.list_data_files(spark, staging_dir)).difference(parts),
                *parts,
            ]
        files.rename(
            spark, concatenate_files(spark, parts, f"{staging_dir}/whole"), path
        )
    finally:
        file_system.delete(hadoop_path, True)


def read_numbered_lines(
    spark: SparkSession, path: str, columns: Columns, file_format: FileFormat
) -> DataFrame:
    """Read one file's blocks in parallel and add each row's 1-based position as ``line_no``."""
    df = (
        file_format.reader(spark)
        .schema(to_struct_type(columns))
        .load(files.literal(path))
    )
    position_cols = {
        "block": F.col("_metadata.file_block_start"),
        "line_no": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(df.withColumns(position_cols))
    blocks = indexed_df.groupBy("block").agg(
        F.count("*").alias("lines"), F.max("line_no").alias("last")
    )
    # The unpartitioned window is safe because it processes only one row per block.
    offsets = blocks.select(
        "block",
        (F.sum("lines").over(Window.orderBy("block")) - F.col("last")).alias("shift"),
    )
    return indexed_df.join(offsets, "block").select(
        (F.col("line_no") + F.col("shift")).alias("line_no"), *columns
    )


def _find_first_nonempty_file(spark: SparkSession, path: str) -> str | None:
    return next(
        (file.path for file in files.list_data_files(spark, path) if file.size), None
    )


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _strip_zero_fraction(text: Column) -> Column:
    return F.when(text.contains("."), F.regexp_replace(text, r"\.0+\z", "")).otherwise(
        text
    )


def _parse_field(text: Column, digits: Column, dtype: DataType) -> Column:
    if dtype == DOUBLE:
        return text.try_cast(dtype)
    return read_day(digits) if dtype == DAY else digits.try_cast(dtype)


def _part_file_sort_key(part: files.DataFile) -> tuple[int, int]:
    """Return a numeric sort key for a Spark part file, since name order breaks once a number exceeds its padding."""
    match = re.search(r"/part-([0-9]+)-[^/]*c([0-9]+)\.csv\Z", part.path)
    return int(match[1]), int(match[2])
