"""Readers for the input tables in a data directory.

Each table is stored as ``<name>.parquet``; the three logs may be ``<name>.csv`` instead. The logs store distances and
dates as the raw strings from their CSV exports. :func:`read_raw_table` returns those strings, while the per-table
readers return typed columns with unparseable values set to null.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemark import schemas
from redeemark.functions.days import DateRange
from redeemark.functions.fields import MIN_VALID_DATE, parse_field
from redeemark.functions.outcomes import has_coupon
from redeemark.schemas import DAY, INT, TEXT, from_struct_type, to_struct_type
from redeemark.sources import files
from redeemark.sources.formats import HEADERLESS_CSV

# Session config key that tells every job whether CSV logs have a header row.
HEADER_SETTING = "spark.redeemark.csv.header"
_HEADER_CHOICES = {"true": True, "false": False, "detect": None}

# Columns that may arrive as raw strings, mapped to their target types.
_TEXT_FIELDS = {
    "coupon_id": TEXT,
    "discount_rate": TEXT,
    "distance": INT,
    "date_received": DAY,
    "date": DAY,
}


def _to_raw_columns(columns: schemas.Columns) -> schemas.Columns:
    return {
        name: TEXT if name in ("distance", "date_received", "date") else dtype
        for name, dtype in columns.items()
    }


LOG_NAMES = ("offline_log", "scoring_log", "online_log")
RAW_COLUMNS = {
    "offline_log": _to_raw_columns(schemas.OFFLINE_LOG),
    "scoring_log": _to_raw_columns(schemas.SCORING_LOG),
    "online_log": _to_raw_columns(schemas.ONLINE_LOG),
    "offline_feed": _to_raw_columns(schemas.OFFLINE_FEED),
    "log_lines": schemas.LOG_LINES,
    "model_trees": schemas.MODEL_TREES,
}


def read_raw_table(
    spark: SparkSession, data_dir: str, name: str, header: bool | None = None
) -> DataFrame:
    """Read an input table as stored, from a file or directory. ``header`` overrides the session config."""
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    if files.exists(spark, parquet_path):
        return spark.read.schema(to_struct_type(RAW_COLUMNS[name])).parquet(
            parquet_path
        )
    if name in LOG_NAMES and files.exists(spark, csv_path):
        default_header = _HEADER_CHOICES[spark.conf.get(HEADER_SETTING, "detect")]
        return read_log_csv(
            spark, csv_path, name, default_header if header is None else header
        )
    raise FileNotFoundError(
        f"The input table {name} is absent: there is nothing at {parquet_path}."
    )


def read_log_csv(
    spark: SparkSession, path: str, name: str, header: bool | None = None
) -> DataFrame:
    """Read a well-formed CSV export of the log ``name``, matching columns by position. Malformed rows fail the job.

    ``header`` specifies that either all files have a header or none do. By default, header rows are detected by their
    first field, ``user_id`` (case-insensitive), so files with and without headers can be mixed.
    Exports that may be corrupt belong in a drop folder, where ingestion quarantines malformed rows.
    """
    files.check_no_hidden_csv(spark, path)
    columns = RAW_COLUMNS[name]
    reader = HEADERLESS_CSV.reader(spark).options(
        header=bool(header), enforceSchema=True
    )
    if header is not None:
        return reader.schema(to_struct_type(columns)).load(path)

    def cast_or_raise(column: str) -> Column:
        cast_error = F.raise_error(
            F.concat(F.lit(f"Malformed {column} in {path}: "), column)
        )
        return F.when(
            F.col(column) != "",
            F.coalesce(F.col(column).try_cast(columns[column]), cast_error),
        )

    raw_df = reader.schema(to_struct_type(dict.fromkeys(columns, TEXT))).load(path)
    is_header = F.col("user_id").rlike(r"(?i)\A\W*user_id\W*\z").eqNullSafe(True)
    return raw_df.filter(~is_header).withColumns(
        {
            column: cast_or_raise(column)
            for column, dtype in columns.items()
            if dtype != TEXT
        }
    )


def parse_log(log_df: DataFrame) -> DataFrame:
    """Parse the raw string columns of a batch or streaming log. Already typed values are unchanged."""
    dtypes = from_struct_type(log_df.schema)
    return log_df.withColumns(
        {
            name: parse_field(F.col(name), dtype)
            for name, dtype in _TEXT_FIELDS.items()
            if dtypes.get(name) == TEXT
        }
    )


def build_date_pushdown_filter(
    log_df: DataFrame, column: str, date_range: DateRange
) -> Column:
    """Build a predicate on a string or date column that lets Parquet skip row groups.

    Valid date strings sort chronologically, so the predicate keeps every date in the range. It may also keep
    unparseable strings, which must be removed by an exact filter after :func:`parse_log`.
    """
    if log_df.schema[column].dataType == TEXT:
        return F.col(column).between(
            f"{date_range.first:%Y%m%d}", f"{date_range.last:%Y%m%d}"
        )
    return date_range.holds(F.col(column))


def read_shop_logs(
    spark: SparkSession, data_dir: str, header: bool | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the offline and scoring logs in raw form, the preferred input for the fold operators."""
    return read_raw_table(spark, data_dir, "offline_log", header), read_raw_table(
        spark, data_dir, "scoring_log", header
    )


def offline_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read in-store coupon receipts and purchases."""
    return parse_log(read_raw_table(spark, data_dir, "offline_log"))


def read_receipts_until(
    spark: SparkSession, data_dir: str, end_date: date
) -> DataFrame:
    """Read the offline log rows with a coupon received on or before ``end_date``."""
    raw_df = read_raw_table(spark, data_dir, "offline_log")
    date_range = DateRange(MIN_VALID_DATE, end_date)
    prefiltered_df = raw_df.filter(
        has_coupon() & build_date_pushdown_filter(raw_df, "date_received", date_range)
    )
    return parse_log(prefiltered_df).filter(F.col("date_received").isNotNull())


def scoring_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the new coupon receipts to be scored."""
    return parse_log(read_raw_table(spark, data_dir, "scoring_log"))


def online_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read online click, purchase and coupon events."""
    return parse_log(read_raw_table(spark, data_dir, "online_log"))


def offline_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the point-of-sale messages sent after the offline log's cutoff, including duplicate deliveries."""
    return parse_log(read_raw_table(spark, data_dir, "offline_feed"))
