"""Approximate aggregations stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from redeemark.plans.estimates import sketches
from redeemark.plans.evaluation.ranking_quality import approx_auc
from redeemark.sources.logs import RAW_COLUMNS
from tests.tables import read_table


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write logs far above sketch capacity: 100,000 users each, two rows per user, 50% overlap with the next log."""
    folder = tmp_path_factory.mktemp("crowded")
    for index, name in enumerate(["offline_log", "online_log", "scoring_log"]):
        values = {
            "user_id": F.floor(F.col("id") / 2) + 50_000 * index,
            "date_received": F.when(F.col("id") < 60_000, "20160105").otherwise(
                "20160205"
            ),
        }
        schema = RAW_COLUMNS[name]
        columns = (
            values.get(column, F.lit(1)).cast(dtype).alias(column)
            for column, dtype in schema.items()
        )
        spark.range(200_000).select(*columns).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


def test_high_cardinality_reach_is_within_tolerance(spark, crowded_dir):
    actual = {
        row.period: row.approx_users
        for row in sketches.approx_merchant_reach(spark, crowded_dir).collect()
    }
    assert actual == pytest.approx(
        {"2016-01": 30_000, "2016-02": 70_000, "all": 100_000}, rel=0.03
    )


def test_log_overlap_is_within_tolerance(spark, crowded_dir):
    actual = {
        row[:2]: row[2:]
        for row in sketches.approx_log_overlap(spark, crowded_dir).collect()
    }
    assert actual == {
        ("offline_log", "online_log"): pytest.approx(
            (100_000, 100_000, 150_000, 50_000), rel=0.03
        ),
        ("offline_log", "scoring_log"): pytest.approx(
            (100_000, 100_000, 200_000, 0), rel=0.03
        ),
        ("online_log", "scoring_log"): pytest.approx(
            (100_000, 100_000, 150_000, 50_000), rel=0.03
        ),
    }


def test_empty_logs_have_zero_overlap(spark, empty_dir):
    assert [
        row[2:] for row in sketches.approx_log_overlap(spark, empty_dir).collect()
    ] == [(0, 0, 0, 0)] * 3


def test_all_heavy_hitters_are_detected(spark, odd_dir):
    log = read_table(odd_dir, "offline_log")
    counts = Counter(
        (column, key)
        for row in log
        for column, key in zip(sketches.KEY_COLUMNS, row)
        if key is not None
    )
    expected = sorted(
        (*key, count, len(log))
        for key, count in counts.items()
        if 200 * count >= len(log)
    )
    assert sorted(sketches.approx_heavy_keys(spark, odd_dir).collect()) == expected


@pytest.mark.parametrize("job", [sketches.approx_heavy_keys, approx_auc])
def test_empty_logs_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
