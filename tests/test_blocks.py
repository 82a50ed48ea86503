"""Per-task memory bounds when processing training blocks."""

import numpy as np
import pytest

from redeemark.models import blocks
from redeemark.models.blocks import ROWS_PER_BLOCK, BlockTable
from redeemark.models.trees import Ensemble, Node, TreeArrays
from redeemark.operators import score_series


@pytest.fixture(scope="module")
def table(spark):
    df = spark.range(12 * ROWS_PER_BLOCK).selectExpr(
        "id", "id % 200 AS x", "int(id % 200 > id % 301) AS label"
    )
    block_table = BlockTable.pack(df, {"x": np.arange(200.0)}, Ensemble())
    yield block_table
    block_table.release()


def test_exact_auc_splits_round_into_slices_of_target_size(table, monkeypatch):
    scored_rdd = table.current.map(
        lambda block: (*block[:3], block[2][:, 0].astype(float))
    )
    scored_table = BlockTable(table.spark, scored_rdd, scored_rdd, table.digest)
    trees = [TreeArrays([Node(0, 0, leaf_value=0.5)], ["x"])]
    expected_aucs = scored_table.exact_aucs(trees)
    original_sampled_cuts = score_series._sampled_cuts
    cuts = {}

    def spy_sampled_cuts(*args):
        cuts.update(original_sampled_cuts(*args))
        return cuts

    monkeypatch.setattr(blocks, "ROWS_PER_AUC_SLICE", ROWS_PER_BLOCK)
    monkeypatch.setattr(score_series, "_sampled_cuts", spy_sampled_cuts)
    assert scored_table.exact_aucs(trees) == pytest.approx(expected_aucs, rel=1e-12)
    assert 9 <= len(cuts[1]) <= 15 and np.diff([0, *cuts[1], 200]).max() < 2 * 200 / 12


def test_blocks_are_zipped_with_new_scores_without_batching(table, monkeypatch):
    original_zip = type(table.stored).zip
    record_counts = []

    def spy_zip(left, right):
        zipped_rdd = original_zip(left, right)
        record_counts.append(zipped_rdd._jrdd.count())
        return zipped_rdd

    monkeypatch.setattr(type(table.stored), "zip", spy_zip)
    updated_table = table.advanced([TreeArrays([Node(0, 0, leaf_value=0.5)], ["x"])])
    updated_blocks = updated_table.current.collect()
    updated_table.release()
    assert record_counts == [12]
    assert all(
        np.array_equal(scores, np.full(len(positive), 0.5))
        for _, positive, _, scores in updated_blocks
    )
