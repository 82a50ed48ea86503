"""Tests for refreshing stage tables after corrections to the logs."""

from itertools import count

import pytest
from redeemark.plans.features.stages import SCORING_SET, TRAINING_SET, StageFolder
from redeemark.schemas import LONG
from redeemark.sources import files
from redeemark.sources.tables import PartitionedTable
from redeemark.statements import statement


def stop(*arguments):
    raise InterruptedError


@pytest.mark.parametrize(
    ("operation", "calls_before"), [("claim", 0), ("write_text", 0), ("rename", 0)]
)
def test_interrupted_partition_replacement_is_atomic(
    spark, out_dir, monkeypatch, operation, calls_before
):
    table = PartitionedTable(spark, out_dir, {"id": LONG})
    old_rows = [(0,), (1,)]
    new_rows = [(5,), (6,), (7,)]
    table.write(spark.range(2), 1)
    new_df = spark.range(5, 8).selectExpr("id", "1 AS version")
    calls = count()
    original = getattr(files, operation)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            files,
            operation,
            lambda *args: (original if next(calls) < calls_before else stop)(*args),
        )
        table.replace_parts(new_df, [1])
    assert sorted(table.read().collect()) in (old_rows, new_rows)
    assert sorted(spark.read.parquet(out_dir).select("id").collect()) in (
        old_rows,
        new_rows,
    )

    table.replace_parts(new_df, [1])
    assert sorted(spark.read.parquet(out_dir).select("id").collect()) == new_rows
