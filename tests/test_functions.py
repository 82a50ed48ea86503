"""Edge cases of the row-level column functions. Malformed inputs are synthetic."""

from datetime import date

from pyspark.sql import functions as F

from redeemark.functions import days, discounts, outcomes
from redeemark.functions.fields import read_day, read_id, read_number, read_text
from redeemark.schemas import DAY, TEXT
from redeemark.sources.literals import create_literal_df


def parse_texts(spark, texts, *parsers):
    df = create_literal_df(spark, {"text": TEXT}, zip(texts)).select(
        "text", *(parse(F.col("text")) for parse in parsers)
    )
    return {
        text: tuple(values) if len(values) > 1 else values[0]
        for text, *values in df.collect()
    }


def test_only_valid_dates_from_1900_to_2099_are_parsed(spark):
    expected = {
        "19000101": date(1900, 1, 1),
        "20160229": date(2016, 2, 29),
        "20991231": date(2099, 12, 31),
    }
    invalid_dates = [
        "18991231",
        "21000101",
        "19000229",
        "20161301",
        "20160100",
        "2016051",
        "20160420\n",
        " 20160420",
    ]
    expected |= dict.fromkeys(
        [*invalid_dates, "2016-05-03", "２０１６０４２０", "null", "", None]
    )
    assert parse_texts(spark, expected, read_day) == expected


def test_numbers_and_ids_are_ascii_digits_of_limited_length(spark):
    expected = {
        "007": (7, 7),
        "-1": (-1, None),
        "1234567890": (None, 1234567890),
        "9" * 18: (None, 10**18 - 1),
        **dict.fromkeys(["1" * 19, "+1", " 3", "2.0", "٣", "3\n", ""], (None, None)),
    }
    assert parse_texts(spark, expected, read_number, read_id) == expected


def test_only_lowercase_null_and_empty_string_parse_as_null(spark):
    expected = {"null": None, "": None, "NULL": "NULL", " ": " ", " null": " null"}
    assert parse_texts(spark, expected, read_text) == expected


def test_discount_parsing(spark):
    expected = {
        "20:5": (0.75, 20, 5, 1),
        "5:20": (-3.0, 5, 20, 1),
        "0:5": (None, 0, 5, 1),
        "0.9": (0.9, None, None, 0),
        "1": (1.0, None, None, 0),
        **dict.fromkeys(
            [
                ".9",
                "1.",
                "1e0",
                "NaN",
                "-0.5",
                "30:",
                "30:5:1",
                "19.9:5",
                "20：5",
                None,
            ],
            (None,) * 4,
        ),
    }
    parsers = (
        discounts.price_share,
        discounts.minimum_spend,
        discounts.saving,
        discounts.threshold_flag,
    )
    assert parse_texts(spark, expected, *parsers) == expected


def test_redemption_label_includes_day_15_and_purchases_before_receipt(spark):
    purchases = [
        date(2016, 4, 30),
        date(2016, 5, 1),
        date(2016, 5, 16),
        date(2016, 5, 17),
        None,
    ]
    df = create_literal_df(
        spark,
        {"date_received": DAY, "date": DAY},
        [(date(2016, 5, 1), day) for day in purchases],
    )
    label = outcomes.redemption_label()
    actual_df = df.select(
        label,
        outcomes.binary_label(label),
        outcomes.redeemed_in_time(),
        outcomes.redemption_label(16),
    )
    assert [tuple(row) for row in actual_df.collect()] == [(1, 1, True, 1)] * 3 + [
        (-1, 0, False, 1),
        (0, 0, False, 0),
    ]


def test_week_starts_on_monday(spark):
    week_df = create_literal_df(
        spark, {"day": DAY}, [(date(2016, 5, 2 + offset),) for offset in range(7)]
    )
    weekday = days.day_of_week(F.col("day"))
    rows = week_df.select(
        weekday,
        days.weekend_flag(weekday),
        F.array(*days.weekday_flags(weekday).values()),
    ).collect()
    assert [
        (day_number, is_weekend, flags.index(1), sum(flags))
        for day_number, is_weekend, flags in rows
    ] == [(offset + 1, int(offset >= 5), offset, 1) for offset in range(7)]
