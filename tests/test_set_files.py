"""Tests for training and scoring from datasets assembled by an external tool."""

import csv
from dataclasses import replace
from datetime import date

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from redeemark.schemas import DAY, DOUBLE, LONG
from redeemark.sources.csv_files import read_csv_table
from redeemark.statements import statement
from tests.comparison import run_sql

COLUMNS = {"id": LONG, "day": DAY, "rate": DOUBLE}


def make_shuffled_pandas_df(statement_name, data_dir):
    """Return a SQL result in pandas with shuffled rows and reversed columns. Integers with nulls become floats."""
    columns, rows = run_sql(statement(statement_name), data_dir)
    return (
        pd.DataFrame(rows, columns=[column for column, _ in columns])
        .sample(frac=1, random_state=0)
        .iloc[:, ::-1]
    )


def test_parses_integers_and_dates_with_trailing_decimal_zero(spark, tmp_path):
    (tmp_path / "set.csv").write_text(
        'rate,day,id\r\n1e-05,20160701.0,9007199254740993.0\r\n"",null,\r\n'
    )
    expected = [(9007199254740993, date(2016, 7, 1), 0.00001), (None, None, None)]
    assert read_csv_table(spark, f"{tmp_path}/set.csv", COLUMNS).collect() == expected


@pytest.mark.parametrize(
    ("line", "column"),
    [("1.5,20160701,1", "id"), ("1,20160231,1", "day"), ("1,,x", "rate")],
)
def test_read_fails_on_invalid_value_for_column_type(spark, tmp_path, line, column):
    # The malformed values are synthetic test data.
    (tmp_path / "set.csv").write_text(f"id,day,rate\n{line}\n")
    with pytest.raises(PySparkException, match=f"Bad {column} in"):
        read_csv_table(spark, f"{tmp_path}/set.csv", COLUMNS).collect()
