"""Tests for writing keyed table snapshots."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from redeemark.schemas import LONG
from redeemark.session import MAX_FILE_WRITERS_SETTING
from redeemark.sources.keyed import SECTION, KeyedTable
from tests.plans import configured


@pytest.mark.parametrize(
    ("open_files", "order"), [(8, ("key",)), (0, (SECTION, "key"))]
)
def test_concurrent_writers_avoid_section_sort_and_preserve_key_order(
    spark, out_dir, monkeypatch, open_files, order
):
    input_df = spark.range(5000).selectExpr("id * 7919 % 5000 AS key")
    sort_calls = []
    sort = type(input_df).sortWithinPartitions
    monkeypatch.setattr(
        type(input_df),
        "sortWithinPartitions",
        lambda df, *by: sort_calls.append(by) or sort(df, *by),
    )
    with configured(spark, {MAX_FILE_WRITERS_SETTING: open_files}):
        KeyedTable(spark, out_dir, {"key": LONG}, ["key"]).load(input_df)
    keys_per_file = [
        pq.ParquetFile(path).read()["key"].to_pylist()
        for path in Path(out_dir).rglob("*.parquet")
    ]
    assert sort_calls == [order]
    assert len(keys_per_file) == 8 and all(
        keys == sorted(keys) for keys in keys_per_file
    )
    assert sorted(key for keys in keys_per_file for key in keys) == list(range(5000))
