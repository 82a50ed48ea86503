"""Parse discount strings: ``0.9`` is the fraction of the price paid, and ``20:5`` means spend 20, save 5."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from redeemark.functions.fields import matches


def is_threshold_offer(text: Column) -> Column:
    """Return whether the discount has the form ``X:Y``, where X and Y are non-negative integers."""
    return matches(text, "[0-9]{1,9}:[0-9]{1,9}")


def is_rate_offer(text: Column) -> Column:
    """Return whether the discount is a plain decimal."""
    return matches(text, r"[0-9]{1,9}(?:\.[0-9]{1,9})?")


def minimum_spend(text: Column) -> Column:
    """Return the minimum spend X from ``X:Y``, or null for any other format."""
    return F.when(
        is_threshold_offer(text), F.substring_index(text, ":", 1).try_cast("int")
    )


def saving(text: Column) -> Column:
    """Return the discount amount Y from ``X:Y``, or null for any other format."""
    return F.when(
        is_threshold_offer(text), F.substring_index(text, ":", -1).try_cast("int")
    )


def threshold_flag(text: Column) -> Column:
    """Return 1 for ``X:Y``, 0 for a plain decimal and null for malformed input."""
    return F.when(is_threshold_offer(text), 1).when(is_rate_offer(text), 0)


def price_share(text: Column) -> Column:
    """Return the fraction of the price paid: the decimal itself, or 1 - Y/X for ``X:Y`` (null when X is 0)."""
    effective_rate = 1.0 - F.try_divide(saving(text), minimum_spend(text))
    return F.when(is_rate_offer(text), text.try_cast("double")).otherwise(
        effective_rate
    )


def is_invalid_discount(text: Column) -> Column:
    """Return whether a parsed discount has a zero minimum spend, exceeds its minimum spend or raises the price."""
    return (minimum_spend(text) == 0) | ~price_share(text).between(0, 1)
