"""Strict parsers for string fields in the exports. Malformed values become null."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from redeemark.schemas import DAY, INT, LONG, TEXT

# Null marker and date format used in the exports.
NULL_LITERAL = "null"
DATE_FORMAT = "yyyyMMdd"

MIN_VALID_DATE = date(1900, 1, 1)


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches ``pattern``. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def read_text(text: Column) -> Column:
    """Convert empty strings and ``NULL_LITERAL`` to null, leaving other values unchanged."""
    return F.when(~text.isin("", NULL_LITERAL), text)


def read_id(text: Column) -> Column:
    """Parse an ID of 1 to 18 digits."""
    return F.when(matches(text, "[0-9]{1,18}"), text.try_cast("bigint"))


def read_number(text: Column) -> Column:
    """Parse an integer of 1 to 9 digits with an optional minus sign."""
    return F.when(matches(text, "-?[0-9]{1,9}"), text.try_cast("int"))


def read_day(text: Column) -> Column:
    """Parse a valid ``yyyyMMdd`` date in the years 1900 to 2099.

    Casting an ISO date string is cheaper than ``to_date``, which converts via a timestamp and a time zone.
    """
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(matches(text, "(?:19|20)[0-9]{6}"), iso_date.try_cast("date"))


_PARSERS = {TEXT: read_text, LONG: read_id, INT: read_number, DAY: read_day}


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as the log column type ``data_type``."""
    return _PARSERS[data_type](text)


def date_to_int(date_col: Column) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
